"""Buy now or wait?  Advice for every check of a watched flight, learned from flights that have departed.

A check is described by the days left and by its fare against the flight's own mean so far.  From departed flights
we learn, for each such situation, how low the fare still fell on average.  The advice is to buy once that is close
enough to today's fare; how close is chosen by following the rule through the same flights and taking what saved most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfare.plans.tracking import FARE, priced_checks
from fieldfare.session import cut_lineage

CUT_OFF = dt.date(2022, 8, 1)
#: Lower bounds of the steps in days left, and of those in fare against the flight's mean so far.
DAYS_LEFT = (3, 5, 8, 11, 15, 19, 24, 31, 41, 56, 76, 101)
LEVELS = (0.7, 0.8, 0.87, 0.93, 0.98, 1.02, 1.1, 1.25)
#: Shares of today's fare that the lowest later one may be expected to reach before it is time to buy.
CLOSE_ENOUGH = (0.8, 0.84, 0.87, 0.9, 0.92, 0.94, 0.95, 0.96, 0.97, 0.98, 0.99)
#: Assumed where nothing was learned.
UNKNOWN = 0.9


def _step(value: Column, bounds: tuple[float, ...]) -> Column:
    """How many of ``bounds`` a value reaches."""
    return sum((value >= b).cast("int") for b in bounds)


def _situations(checks: DataFrame, flights: DataFrame) -> DataFrame:
    """Usable checks with ``_days`` and ``_level``, which depend on the flight's own checks up to each."""
    so_far = Window.partitionBy("flight_id").orderBy("checked_on", "check_id").rowsBetween(Window.unboundedPreceding, 0)
    fare = F.col(FARE).cast("double")
    return priced_checks(checks, flights).select(
        "check_id", "flight_id", "checked_on", "departure_date", fare.alias("_fare"), _step(F.col("days_left"), DAYS_LEFT).alias("_days"),
        _step(fare / F.avg(fare).over(so_far), LEVELS).alias("_level"))


def _with_hope(situations: DataFrame, learned: DataFrame) -> DataFrame:
    """``_hope``: the share of today's fare that the lowest fare from then on came to in such situations."""
    by_days = learned.groupBy("_days").agg((F.sum("_total") / F.sum("_n")).alias("_by_days"))
    exact = learned.select("_days", "_level", (F.col("_total") / F.col("_n")).alias("_exact"))
    return situations.join(exact, ["_days", "_level"], "left").join(by_days, "_days", "left").withColumn(
        "_hope", F.coalesce("_exact", "_by_days", F.lit(UNKNOWN)))


def _best_limit(known: DataFrame) -> float:
    """The member of ``CLOSE_ENOUGH`` at which following the advice would have cost least."""
    moment = F.struct("checked_on", "check_id", "_fare")
    paid = known.groupBy("flight_id").agg(F.max(moment)["_fare"].alias("_last"), *(
        F.min(F.when(F.col("_hope") >= limit, moment))["_fare"].alias(f"_{i}") for i, limit in enumerate(CLOSE_ENOUGH)))
    sums = paid.agg(*(F.sum(F.coalesce(f"_{i}", "_last")) for i in range(len(CLOSE_ENOUGH)))).first()
    return min(zip(sums, CLOSE_ENOUGH))[1]


def buy_or_wait_advice(checks: DataFrame, flights: DataFrame, cut_off: dt.date = CUT_OFF) -> DataFrame:
    """``check_id, flight_id, advice`` ('buy' or 'wait') for every usable check from ``cut_off`` on.

    Learned only from checks before ``cut_off``: from flights that had departed by then or, if there are none, from all.
    Without such checks there are no rows.
    """
    all_checks = _situations(checks, flights)
    known = all_checks.filter(F.col("checked_on") < F.lit(cut_off))
    departed = known.filter(F.col("departure_date") < F.lit(cut_off))
    if departed.isEmpty():
        departed = known
    rest = Window.partitionBy("flight_id").orderBy("checked_on", "check_id").rowsBetween(0, Window.unboundedFollowing)
    departed = cut_lineage(departed.withColumn("_lowest", F.min("_fare").over(rest) / F.col("_fare")))
    later = all_checks.filter(F.col("checked_on") >= F.lit(cut_off))
    if departed.isEmpty():
        return later.select("check_id", "flight_id", F.lit("wait").alias("advice")).filter("false")
    learned = cut_lineage(departed.groupBy("_days", "_level").agg(F.sum("_lowest").alias("_total"), F.count("_lowest").alias("_n")))
    limit = _best_limit(_with_hope(departed, learned))
    return _with_hope(later, learned).select(
        "check_id", "flight_id", F.when(F.col("_hope") >= limit, "buy").otherwise("wait").alias("advice"))
