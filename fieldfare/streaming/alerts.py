"""Fare drop alerts as quotes arrive.

Each arriving quote is compared with the fares of its route and cabin from the 30 search days before,
as far as they were known when it was received.  So an alert is final: quotes received later never change it.

Every micro-batch stores its new quotes and then its alerts, each in a folder named after the batch.  A batch
that is repeated after a stop publishes the same rows again, and readers take one copy of each batch.
Should files be read out of order, quotes received after a latecomer are judged again, and the newest
judgement holds; so the table does not depend on how the feed was cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldfare.jobs.tables import child_folders, latest_snapshot, write_snapshot
from fieldfare.operators.arrivals import cheap_on_arrival
from fieldfare.session import new_run_folder
from fieldfare.sources.quotes import route_label
from fieldfare.sources.readers import table_path
from fieldfare.streaming.quotes import keep_state_on_disk, read_quote_stream, run_to_end, trigger

GROUP = ["origin", "destination", "cabin_class"]
COLUMNS = ["quote_id", *GROUP, "search_date", "received_at", "base_fare"]
ALERTS = """quote_id long, route string, cabin_class string, search_date date, base_fare decimal(12,2),
    p20_fare decimal(12,2), num_reference long"""


def drop_alerts(quotes: DataFrame, since: int) -> DataFrame:
    """Alerts among the ``quotes`` received from ``since`` on (microseconds), judged by all of them; quotes are unique.

    Returned are ``ALERTS`` columns and ``received_at``.  A quote needs a fare, a search date and 20 reference fares.
    """
    priced = quotes.filter(F.col("base_fare").isNotNull() & F.col("search_date").isNotNull()).select(
        F.col("quote_id").alias("id"), *GROUP, F.unix_date("search_date").cast("long").alias("day"),
        F.unix_micros("received_at").alias("arrived"), (F.col("base_fare") * 100).cast("long").alias("value"))

    def fare(cents: str) -> Column:
        return (F.col(cents).cast("decimal(12,0)") / 100).cast("decimal(12,2)")

    return cheap_on_arrival(priced, since, GROUP).select(
        F.col("id").alias("quote_id"), route_label().alias("route"), "cabin_class",
        F.date_from_unix_date(F.col("day").cast("int")).alias("search_date"), fare("value").alias("base_fare"),
        fare("quantile").alias("p20_fare"), "num_reference", F.timestamp_micros("arrived").alias("received_at"))


def start_fare_drop_alerts(spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True,
                           interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the alerts of newly arrived quotes to the table below ``root``; read it with :func:`read_alerts`."""
    keep_state_on_disk(spark)
    quotes_root, alerts_root = os.path.join(root, "quotes"), os.path.join(root, "alerts")

    def publish(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        stored = Observation()
        first = F.min(F.unix_micros("received_at")).alias("since")
        write_snapshot(batch.select(COLUMNS).observe(stored, first), os.path.join(quotes_root, f"batch-{epoch:012d}"))
        since = stored.get["since"]
        if since is None:
            return
        paths = [latest_snapshot(session, path) for path in child_folders(session, quotes_root) if path.rsplit("-", 1)[1] <= f"{epoch:012d}"]
        history = session.read.parquet(*filter(None, paths))
        # The first moment of the batch is part of the name: from there on, it replaces what earlier batches said.
        write_snapshot(drop_alerts(history, since), os.path.join(alerts_root, f"batch-{epoch:012d}-{since}"))

    writer = (read_quote_stream(spark, source, max_files_per_trigger).select(COLUMNS).dropDuplicates(["quote_id"])
              .writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish))
    return trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts below ``root`` that hold."""
    tables, replaced_from = [], None
    for path in sorted(child_folders(spark, os.path.join(root, "alerts")), reverse=True):
        since = int(path.rsplit("-", 1)[1])
        snapshot = latest_snapshot(spark, path)
        if snapshot is None:
            continue
        tables.append((snapshot, replaced_from))
        replaced_from = since if replaced_from is None else min(since, replaced_from)
    result = spark.createDataFrame([], ALERTS)
    # Batches read in order replace nothing, so nearly all share one scan.
    for limit in {limit for _, limit in tables}:
        found = spark.read.parquet(*(path for path, other in tables if other == limit))
        result = result.union((found if limit is None else found.filter(F.unix_micros("received_at") < limit)).select(result.columns))
    return result


def fare_drop_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the alert stream over ``fare_quotes`` in ``tables_dir``; return all alerts."""
    run = new_run_folder(spark, "fare-drop-alerts")
    run_to_end(start_fare_drop_alerts(spark, table_path(tables_dir, "fare_quotes"), run, os.path.join(run, "checkpoint")))
    return read_alerts(spark, run)
