"""Watched flights: the price history of each, and what it says about when to book.

``checks`` holds one row per check of a flight's price and ``flights`` one row per
watched flight.  A flight has some dozens of checks, so everything that follows one
flight through time runs as windows over ``flight_id``, which one shuffle serves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fieldfare.functions.buckets import LEAD5, bucket_position, bucket_ranges
from fieldfare.functions.exact import exact_mean, money, percent_of

FARE = "base_fare"


def _by_day() -> WindowSpec:
    """A flight's rows by date, with ranges counted in days."""
    return Window.partitionBy("flight_id").orderBy(F.unix_date("checked_on"))


def flight_price_history(checks: DataFrame) -> DataFrame:
    """One row per spell: neighbouring checks of a flight at one fare.

    Checks follow each other by date, then ``check_id``.  Days without a check and checks
    without a fare do not end a spell; a fare that returns later starts a new one.
    ``fare_change`` is the step from the spell before, null for a flight's first.
    """
    in_order = Window.partitionBy("flight_id").orderBy("checked_on", "check_id")
    before = F.lag(FARE).over(in_order)
    steps = checks.filter(F.col(FARE).isNotNull()).select(
        "flight_id", "checked_on", "check_id", FARE, before.alias("_before"))
    starts = F.col("_before").isNull() | (F.col("_before") != F.col(FARE))
    spells = steps.withColumn("spell_no", F.sum(starts.cast("int")).over(in_order).cast("int"))
    return spells.groupBy("flight_id", "spell_no").agg(
        F.min(FARE).alias(FARE),
        F.min("checked_on").alias("first_seen"),
        F.max("checked_on").alias("last_seen"),
        F.count(F.lit(1)).alias("num_checks"),
        F.max(F.when(starts, F.col(FARE) - F.col("_before"))).cast("decimal(13,2)").alias("fare_change"),
    )


def priced_checks(checks: DataFrame, flights: DataFrame) -> DataFrame:
    """Checks with a fare above 0 of watched flights, up to their departure, with ``days_left`` to it."""
    known = flights.select("flight_id", "departure_date")
    joined = checks.filter(F.col(FARE) > 0).join(known, "flight_id").filter(F.col("checked_on") <= F.col("departure_date"))
    return joined.withColumn("days_left", F.datediff("departure_date", "checked_on"))


def lowest_later_fare() -> Column:
    """The lowest fare among a flight's checks on later dates; null if there are none."""
    later = _by_day().rangeBetween(1, Window.unboundedFollowing)
    return F.min(FARE).over(later)


def buy_or_wait_backtest(checks: DataFrame, flights: DataFrame) -> DataFrame:
    """Per booking window: how often a lower fare came later, what it saved, and what waiting to the end cost.

    Every check with a later one is a moment at which someone could have bought.  A flight's
    final fare is the lowest of its last checked date.
    """
    last = F.max(F.struct("checked_on", (-F.col(FARE)).alias("fare"))).over(Window.partitionBy("flight_id"))
    moments = priced_checks(checks, flights).select(
        bucket_ranges("days_left", LEAD5).alias("booking_window"), F.col(FARE),
        lowest_later_fare().alias("_later"), (-last["fare"]).alias("_final"),
    ).filter(F.col("_later").isNotNull())
    cheaper = F.col("_later") < F.col(FARE)
    return moments.groupBy("booking_window").agg(
        F.count(F.lit(1)).alias("num_checks"),
        percent_of(F.count(F.when(cheaper, 1)), F.count(F.lit(1))).alias("pct_cheaper_later"),
        money(exact_mean(F.when(cheaper, F.col(FARE) - F.col("_later")))).alias("avg_saving"),
        money(exact_mean(F.col("_final") - F.col(FARE))).alias("avg_cost_of_waiting"),
    ).orderBy(bucket_position("booking_window", LEAD5))


def best_day_to_book(checks: DataFrame) -> DataFrame:
    """Per weekday, a flight's fare against its own mean over the week centred on that day; below 100 is cheaper.

    A day counts if the flight also has a fare on each of the three days before and after.
    """
    days = checks.filter(F.col(FARE) > 0).groupBy("flight_id", "checked_on").agg(F.min(FARE).cast("double").alias("_fare"))
    week = _by_day().rangeBetween(-3, 3)
    index = F.lit(700.0) * F.col("_fare") / F.sum("_fare").over(week)
    full = days.select("checked_on", F.count("_fare").over(week).alias("_days"), index.alias("_index")).filter("_days = 7")
    return full.groupBy(F.date_format("checked_on", "EEEE").alias("weekday"), F.weekday("checked_on").alias("_no")).agg(
        F.count(F.lit(1)).alias("num_days"), F.avg("_index").alias("fare_index"),
    ).orderBy("_no").select("weekday", "num_days", "fare_index")
