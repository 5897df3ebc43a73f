"""How economy fares move as time passes: a weekly index, and how long a day's cheapest fares take to settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfare.functions.buckets import LEAD5, bucket_ranges
from fieldfare.functions.exact import exact_mean, money, percent_of
from fieldfare.sources.quotes import is_economy, unique_quotes

FARE = "base_fare"
MICROSECONDS_PER_DAY = 86_400_000_000


def weekly_fare_index(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """A chained price index: 100 in the first week, then moved by the fares of cells seen in both weeks.

    A cell is a route and booking window, so a changing mix of them does not move the index.  Each week's
    step is the geometric mean of the shared cells' fare ratios; without shared cells the index stays.
    Quotes are reduced to one row per cell and week before anything is compared.
    """
    q = unique_quotes(quotes, ["origin", "destination", "days_until_flight", "search_date", FARE], copies=copies,
                      where=is_economy() & (F.col(FARE) > 0) & F.col("search_date").isNotNull())
    week = F.to_date(F.date_trunc("week", "search_date"))
    cells = q.groupBy("origin", "destination", bucket_ranges("days_until_flight", LEAD5).alias("_window"),
                      week.alias("week_start")).agg((F.sum(FARE).cast("double") / F.count(FARE)).alias("_fare"))
    history = Window.partitionBy("origin", "destination", "_window").orderBy("week_start")
    steps = cells.select("week_start", F.lag("week_start").over(history).alias("_before"),
                         F.log(F.col("_fare") / F.lag("_fare").over(history)).alias("_step"))
    # From here on there is at most one row per week and week before it.
    by_week = steps.groupBy("week_start", "_before").agg(F.count("_step").alias("_n"), F.avg("_step").alias("_step"))
    in_order = Window.orderBy("week_start")
    weeks = by_week.select("week_start").distinct().withColumn("_previous", F.lag("week_start").over(in_order))
    shared = by_week.select(F.col("week_start").alias("_week"), "_before", "_n", "_step")
    joined = weeks.join(shared, (F.col("week_start") == F.col("_week")) & (F.col("_previous") == F.col("_before")), "left")
    return joined.select(
        "week_start", F.coalesce("_n", F.lit(0)).cast("long").alias("shared_cells"),
        (F.lit(100.0) * F.exp(F.sum(F.coalesce("_step", F.lit(0.0))).over(in_order))).alias("fare_index"),
    ).orderBy("week_start")


def _utc_day(timestamp: str) -> Column:
    """The day of a timestamp as days since 1970, in UTC whatever the session's time zone."""
    return F.floor(F.unix_micros(timestamp) / F.lit(MICROSECONDS_PER_DAY)).cast("int")


def cheapest_fare_settling(quotes: DataFrame) -> DataFrame:
    """How many days after a search day its cheapest fare per route was known, and by how much late quotes lowered it.

    Re-delivered copies change no minimum, so they need not be removed.
    """
    economy = quotes.filter(is_economy() & F.col("search_date").isNotNull() & F.col(FARE).isNotNull())
    day = F.unix_date("search_date")
    received = _utc_day("received_at")
    days = economy.groupBy("origin", "destination", "search_date").agg(
        F.min(F.struct(F.col(FARE), received.alias("day"))).alias("_final"),
        F.min(F.when(received <= day, F.col(FARE))).alias("_first"),
    )
    waits = days.groupBy(F.greatest(F.lit(0), F.col("_final.day") - day).cast("int").alias("wait_days")).agg(
        F.count(F.lit(1)).alias("num_route_days"),
        money(exact_mean(F.col("_first") - F.col("_final")[FARE])).alias("avg_correction"),
    )
    so_far = F.sum("num_route_days").over(Window.orderBy("wait_days"))
    total = F.sum("num_route_days").over(Window.partitionBy())
    return waits.select("wait_days", "num_route_days", percent_of(so_far, total, 2).alias("pct_final"),
                        "avg_correction").orderBy("wait_days")
