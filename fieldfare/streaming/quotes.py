"""Structured Streaming over the quote feed: ingest, cheapest fares and daily route statistics.

The feed lands as Parquet files in arrival order; the file source picks them up
in that order.  Every job keeps its progress in a checkpoint folder, so a stop
at any point and a restart with the same checkpoint neither loses nor repeats
a quote.

* :func:`start_fare_ingest` appends each new quote to the fares table once.
  Copies are dropped against the set of quote ids already seen, held in the
  state store, which RocksDB holds on local disk: copies can arrive
  arbitrarily late, so there is no watermark and late rows are never dropped.
  The file sink commits each micro-batch atomically through its log.
* :func:`start_daily_cheapest_fare` keeps the cheapest economy fare per search
  date and route.  A minimum is unaffected by copies, so no de-duplication is
  needed; the state holds one row per date and route.
* :func:`start_route_daily_stats` keeps count, mean and minimum per route,
  cabin and search date, with copies dropped before counting.

Each micro-batch of the two result tables publishes only the rows it changed, and readers
take the newest row of each group (:func:`read_daily_cheapest_fare`, :func:`read_route_daily_stats`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldfare.functions.exact import exact_mean, money
from fieldfare.jobs.tables import path_is_file, read_changes, write_changes
from fieldfare.session import new_run_folder
from fieldfare.sources.quotes import is_economy, route_label
from fieldfare.sources.readers import table_path
from fieldfare.sources.schemas import FARE_QUOTES_SCHEMA


def stream_source(spark: SparkSession, path: str) -> str:
    """The path to hand to the file source: a folder as is, a single file as a glob matching only it."""
    if path_is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_quote_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The quote feed at ``source`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(FARE_QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def keep_state_on_disk(spark: SparkSession) -> None:
    """Hold the state of streams started from now on in RocksDB instead of executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def trigger(writer, available_now: bool, interval: str):
    """Run through what is there and stop, or look for new files at every interval."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_fare_ingest(spark: SparkSession, source: str, fares_path: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int | None = None, files_per_day: int = 1) -> StreamingQuery:
    """Append every new quote to the fares table (Parquet, partitioned by search date) exactly once.

    A micro-batch writes ``files_per_day`` files at most for each search date; raise it where days are heavy.
    """
    keep_state_on_disk(spark)
    quotes = read_quote_stream(spark, source, max_files_per_trigger)
    part = F.pmod(F.xxhash64("quote_id"), F.lit(files_per_day))
    unique = quotes.dropDuplicates(["quote_id"]).repartition("search_date", part)
    writer = (
        unique.writeStream.format("parquet").outputMode("append").partitionBy("search_date")
        .option("checkpointLocation", checkpoint)
    )
    return trigger(writer, available_now, interval).start(fares_path)


def read_ingested_fares(spark: SparkSession, fares_path: str) -> DataFrame:
    """The fares table written by :func:`start_fare_ingest` (committed files only), in declared column order."""
    df = spark.read.parquet(fares_path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in FARE_QUOTES_SCHEMA.fields])


CHEAPEST_KEYS = ("search_date", "route")
STATS_KEYS = ("route", "cabin_class", "search_date")


def _publish_changes(result_root: str, keys: tuple[str, ...]):
    def publish(batch: DataFrame, epoch: int) -> None:
        write_changes(batch, result_root, keys, epoch)

    return publish


def _cheapest(fare: str, airline: str) -> Column:
    ranked = F.struct(F.col(fare).alias("fare"), F.col(airline).isNull().alias("missing"), F.col(airline).alias("airline"))
    return F.min(F.when(F.col(fare).isNotNull(), ranked))


def daily_cheapest_fare_state(quotes: DataFrame) -> DataFrame:
    """Cheapest economy fare and its airline per search date and route (stream or batch)."""
    economy = quotes.filter(is_economy()).select(
        "search_date", route_label().alias("route"), "airline_name", "base_fare"
    )
    best = economy.groupBy("search_date", "route").agg(_cheapest("base_fare", "airline_name").alias("_b"))
    return best.select(
        "search_date", "route", F.lit("economy").alias("cabin_class"),
        F.col("_b.fare").alias("cheapest_fare"), F.col("_b.airline").alias("airline_name"),
    )


def start_daily_cheapest_fare(spark: SparkSession, source: str, result_root: str, checkpoint: str,
                              available_now: bool = True, interval: str = "1 minute",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the cheapest economy fare per search date and route current as quotes arrive."""
    keep_state_on_disk(spark)
    state = daily_cheapest_fare_state(read_quote_stream(spark, source, max_files_per_trigger))
    writer = (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_changes(result_root, CHEAPEST_KEYS))
    )
    return trigger(writer, available_now, interval).start()


def route_daily_stats_state(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Quote count, mean and lowest fare per route, cabin and search date (stream or batch)."""
    q = quotes.dropDuplicates(["quote_id"]) if copies else quotes
    q = q.select(route_label().alias("route"), "cabin_class", "search_date", "base_fare")
    g = q.groupBy("route", "cabin_class", "search_date").agg(
        F.count(F.lit(1)).alias("num_quotes"), exact_mean("base_fare").alias("_m"), F.min("base_fare").alias("min_fare")
    )
    return g.select("route", "cabin_class", "search_date", "num_quotes", money("_m").alias("avg_fare"), "min_fare")


def start_route_daily_stats(spark: SparkSession, source: str, result_root: str, checkpoint: str,
                            available_now: bool = True, interval: str = "1 minute",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per route, cabin and search day the quote count, mean and lowest fare current."""
    keep_state_on_disk(spark)
    state = route_daily_stats_state(read_quote_stream(spark, source, max_files_per_trigger))
    writer = (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_changes(result_root, STATS_KEYS))
    )
    return trigger(writer, available_now, interval).start()


def read_daily_cheapest_fare(spark: SparkSession, result_root: str) -> DataFrame:
    """The table that :func:`start_daily_cheapest_fare` keeps."""
    return read_changes(spark, result_root, CHEAPEST_KEYS)


def read_route_daily_stats(spark: SparkSession, result_root: str) -> DataFrame:
    """The table that :func:`start_route_daily_stats` keeps."""
    return read_changes(spark, result_root, STATS_KEYS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream to stop, and fail if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_fare_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``fare_quotes`` from ``tables_dir`` as a stream into a fresh folder; return the fares table."""
    run = new_run_folder(spark, "stream-fare-ingest")
    fares_path = os.path.join(run, "fares")
    run_to_end(start_fare_ingest(spark, table_path(tables_dir, "fare_quotes"), fares_path,
                                  os.path.join(run, "checkpoint")))
    return read_ingested_fares(spark, fares_path)


def stream_daily_cheapest_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cheapest-fare stream over ``fare_quotes`` in ``tables_dir``; return the current result."""
    run = new_run_folder(spark, "stream-daily-cheapest-fare")
    result_root = os.path.join(run, "result")
    run_to_end(start_daily_cheapest_fare(spark, table_path(tables_dir, "fare_quotes"), result_root,
                                          os.path.join(run, "checkpoint")))
    return read_daily_cheapest_fare(spark, result_root)


def stream_route_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily route statistics stream over ``fare_quotes`` in ``tables_dir``; return the current result."""
    run = new_run_folder(spark, "stream-route-daily-stats")
    result_root = os.path.join(run, "result")
    run_to_end(start_route_daily_stats(spark, table_path(tables_dir, "fare_quotes"), result_root,
                                        os.path.join(run, "checkpoint")))
    return read_route_daily_stats(spark, result_root)
