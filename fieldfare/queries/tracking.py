"""Analyses of watched flights as ``(spark, tables_dir)`` entry points over ``flight_checks`` and ``tracked_flights``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldfare.plans import advice, tracking
from fieldfare.sources.readers import read_table


def flight_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.tracking.flight_price_history`."""
    return tracking.flight_price_history(read_table(spark, tables_dir, "flight_checks"))


def buy_or_wait_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.tracking.buy_or_wait_backtest`."""
    return tracking.buy_or_wait_backtest(read_table(spark, tables_dir, "flight_checks"),
                                         read_table(spark, tables_dir, "tracked_flights"))


def best_day_to_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.tracking.best_day_to_book`."""
    return tracking.best_day_to_book(read_table(spark, tables_dir, "flight_checks"))


def buy_or_wait_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.advice.buy_or_wait_advice`."""
    return advice.buy_or_wait_advice(read_table(spark, tables_dir, "flight_checks"), read_table(spark, tables_dir, "tracked_flights"))
