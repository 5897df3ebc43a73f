"""Fare jobs: load the feed into the fares table, quarantine bad quotes, write the full report.

Each job takes its input and output locations as arguments.  The
``*_into_run_folder`` variants pick a fresh folder under the session's output
root, for callers that only know where the input tables are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.jobs.tables import publish_tables, read_snapshot, stored_bytes, write_snapshot
from fieldfare.plans import fares, quality
from fieldfare.session import new_run_folder
from fieldfare.sources.readers import read_csv, table_path
from fieldfare.sources.schemas import FARE_QUOTES_SCHEMA

FARES_PARTITION = "search_date"

#: Bytes of the stored feed whose quotes one task takes to find copies; Parquet grows about fourfold when its rows move.
BYTES_PER_TASK = 16 << 20

# The thirty fare statements of the report, in reading order.
REPORT_STATEMENTS = (
    "fare_overview", "cabin_mix", "route_coverage", "fare_null_audit",
    "fares_by_lead_time", "lead_time_percentiles", "route_lead_time", "lead_time_savings",
    "fares_by_weekday", "route_weekday_rank", "weekday_lead_time_grid",
    "fares_by_month", "route_month_rank", "fares_by_season",
    "fares_by_airline", "nonstop_premium", "airline_lead_time",
    "fares_by_hour", "daypart_rank",
    "cabin_stops_grid", "business_premium", "stop_cost",
    "route_rolling_fare", "deal_labels", "daily_cheapest_fare", "route_volatility",
    "refundable_fares", "seat_scarcity",
    "best_booking_windows", "booking_summary",
)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """The raw feed at ``source`` (a Parquet file or folder), read with its declared schema."""
    return spark.read.schema(FARE_QUOTES_SCHEMA).parquet(source)


def _once(quotes: DataFrame, source: str) -> DataFrame:
    """One row per ``quote_id``, with every column, of quotes from the feed at ``source``.

    Rows meet by their id first.  Otherwise each task would sort all it reads of the feed, whole rows, to
    find the few copies that lie in the same part of it.  A large feed is dealt to more tasks than the
    session's usual number, so that a task's share does not grow with the feed.
    """
    spark = quotes.sparkSession
    tasks = -(-stored_bytes(spark, source) // BYTES_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        met = quotes.repartition(tasks, "quote_id")
    else:
        met = quotes.repartition("quote_id")
    return met.dropDuplicates(["quote_id"])


def load_fare_quotes(spark: SparkSession, source: str, fares_root: str) -> DataFrame:
    """Collapse re-delivered copies and publish the fares table, partitioned by search date.

    One row per ``quote_id`` with every column unchanged; nothing else is
    dropped or altered.  Returns the published table.
    """
    return _publish_fares(read_feed(spark, source), source, fares_root)


def load_fare_csv(spark: SparkSession, source: str, fares_root: str) -> DataFrame:
    """Publish the fares table from CSV files with a header row; otherwise like :func:`load_fare_quotes`.

    Timestamps in the files name their offset from UTC, so the machine's time zone does not matter.
    """
    return _publish_fares(read_csv(spark, source, FARE_QUOTES_SCHEMA), source, fares_root)


def _publish_fares(feed: DataFrame, source: str, fares_root: str) -> DataFrame:
    # Rebalancing on the partition column lets adaptive execution size the
    # files: a day's rows share files, and a heavy day is split across tasks.
    unique = _once(feed, source).hint("rebalance", FARES_PARTITION)
    write_snapshot(unique, fares_root, partition_by=[FARES_PARTITION])
    return read_snapshot(feed.sparkSession, fares_root, FARE_QUOTES_SCHEMA)


def validate_fare_quotes(spark: SparkSession, source: str, quarantine_root: str) -> DataFrame:
    """Publish the quarantine table (failing quotes with their reasons); return ``quote_id, reasons``."""
    feed = read_feed(spark, source)
    # Copies fail alike, so only failing quotes are shuffled to collapse them.
    failing = _once(feed.withColumn("reasons", quality.failed_checks()).filter(F.size("reasons") > 0), source)
    write_snapshot(failing, quarantine_root)
    return read_snapshot(spark, quarantine_root).select("quote_id", "reasons")


def split_fare_outliers(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Publish outlying quotes as ``quarantine`` and all others, unchanged and once each, as ``fares``; return the outliers."""
    feed = read_feed(spark, source)
    quarantine = os.path.join(output_root, "quarantine")
    write_snapshot(quality.fare_outliers(feed), quarantine)
    outliers = read_snapshot(spark, quarantine)
    clean = feed.join(outliers.select("quote_id"), "quote_id", "left_anti").select(FARE_QUOTES_SCHEMA.names)
    write_snapshot(_once(clean, source), os.path.join(output_root, "fares"))
    return outliers


def fare_analysis_report(spark: SparkSession, source: str, output_root: str, concurrency: int = 8) -> DataFrame:
    """Load the fares table once, run the thirty statements over it and publish each result.

    The statements read the de-duplicated table, so none repeats the
    de-duplicating shuffle.  They are independent, so up to ``concurrency`` of
    them are submitted at once from driver threads and the scheduler runs their
    stages side by side; each still scans only the columns it needs.  Returns
    one row per statement, in reading order: ``statement, num_rows, path``.
    """
    loaded = load_fare_quotes(spark, source, os.path.join(output_root, "fares"))
    statements = {name: getattr(fares, name)(loaded, copies=False) for name in REPORT_STATEMENTS}
    index = publish_tables(spark, statements, output_root, concurrency)
    return spark.createDataFrame(index, "statement string, num_rows bigint, path string")


def load_fare_quotes_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`load_fare_quotes` from ``tables_dir`` into a fresh folder under the output root."""
    return load_fare_quotes(spark, table_path(tables_dir, "fare_quotes"), new_run_folder(spark, "fares"))


def validate_fare_quotes_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`validate_fare_quotes` from ``tables_dir`` into a fresh folder under the output root."""
    return validate_fare_quotes(spark, table_path(tables_dir, "fare_quotes"), new_run_folder(spark, "quarantine"))


def fare_analysis_report_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`fare_analysis_report` from ``tables_dir`` into a fresh folder under the output root."""
    return fare_analysis_report(spark, table_path(tables_dir, "fare_quotes"), new_run_folder(spark, "fare-report"))


def split_fare_outliers_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`split_fare_outliers` from ``tables_dir`` into a fresh folder under the output root."""
    return split_fare_outliers(spark, table_path(tables_dir, "fare_quotes"), new_run_folder(spark, "fare-outliers"))
