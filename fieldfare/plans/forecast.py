"""Forecasts learned from what is known at a given day: fares of later quotes, and players' second half of a season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.buckets import LEAD9, bucket_ranges
from fieldfare.plans.backtests import MINUTES_PER_GAME, role_statistic
from fieldfare.session import cut_lineage
from fieldfare.sources.quotes import unique_quotes

FARE = "base_fare"
CUT_OFF = dt.date(2022, 9, 1)
#: What moves a fare, each learned on what those before it leave unexplained.
EFFECTS = (("cabin_class",), ("origin", "destination", "cabin_class"), ("cabin_class", "_window"), ("num_stops",), ("departure_month",))
#: Quotes without any effect that each level of an effect is mixed with, so that rare levels say little.
PRIOR_QUOTES = 5.0


def _level(columns: tuple[str, ...]) -> Column:
    """One text for each combination of values, nulls included."""
    return F.concat_ws("\u0001", *(F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in columns))


def fare_forecast(quotes: DataFrame, cut_off: dt.date = CUT_OFF, copies: bool = True) -> DataFrame:
    """A fare for every quote searched from ``cut_off`` on, learned from the fares of quotes searched before.

    A fare is the product of effects of its cabin, route, booking window, stops and month.  The known quotes are first
    reduced to one row for each combination of these, so learning costs one pass over them.  A level
    that was not seen has no effect, which leaves the forecast of the coarser ones.  Without known fares there are no rows.
    """
    factors = ["origin", "destination", "cabin_class", "num_stops", "departure_month"]
    window = bucket_ranges("days_until_flight", LEAD9).alias("_window")
    known = unique_quotes(quotes, [*factors, "days_until_flight", FARE], copies=copies,
                          where=(F.col("search_date") < F.lit(cut_off)) & F.col(FARE).isNotNull())
    cells = cut_lineage(known.groupBy(*factors, window).agg(
        F.count(F.when(F.col(FARE) > 0, 1)).alias("_n"), F.coalesce(F.sum(F.when(F.col(FARE) > 0, F.log(FARE))), F.lit(0.0)).alias("_left")))
    later = unique_quotes(quotes, [*factors, "days_until_flight"], copies=copies, where=F.col("search_date") >= F.lit(cut_off))
    if cells.isEmpty():
        return later.select("quote_id", F.lit(0.0).alias("predicted_fare")).filter("false")
    forecast = later.select("quote_id", *factors, window, F.lit(0.0).alias("_log"))
    for i, columns in enumerate(EFFECTS):
        prior = PRIOR_QUOTES if i else 0.0  # the cabin's level is where the others start from
        effect = cells.groupBy(_level(columns).alias("_level")).agg(
            (F.sum("_left") / F.greatest(F.sum("_n") + prior, F.lit(1.0))).alias("_effect"))
        effect = cut_lineage(effect)
        own = _level(columns)
        cells = cells.withColumn("_level", own).join(effect, "_level").withColumn(
            "_left", F.col("_left") - F.col("_n") * F.col("_effect")).drop("_level", "_effect")
        missing = effect.agg(F.avg("_effect")).first()[0] if i == 0 else 0.0
        forecast = forecast.withColumn("_level", own).join(effect, "_level", "left").withColumn(
            "_log", F.col("_log") + F.coalesce("_effect", F.lit(missing))).drop("_level", "_effect")
    return forecast.select("quote_id", F.exp("_log").alias("predicted_fare"))


#: The first round of the half to forecast.
SECOND_HALF = 20
#: How much a minute of last season counts against one of this season, and minutes at the role's rate added to both.
LAST_SEASON, PRIOR_MINUTES = 0.5, 200.0


def player_forecast(players: DataFrame, games: DataFrame, first_round: int = SECOND_HALF) -> DataFrame:
    """What each player with a position will bring per 90 minutes from ``first_round`` on.

    Their games so far and, at half weight, their last season are mixed with the role's rate so far, so players seen for few minutes stay
    near it.  Nothing from ``first_round`` on is read.
    """
    roles = players.filter(F.col("position").isNotNull()).withColumnRenamed("position", "role").select(
        "player_id", "role", F.col("minutes").cast("double").alias("_minutes"), role_statistic().alias("_stat"))
    usable = F.col("_minutes").isNotNull() & F.col("_stat").isNotNull()
    stat = role_statistic()
    so_far = (games.filter(F.col("round") < first_round).join(roles.select("player_id", "role").hint("shuffle_hash"), "player_id")
              .filter(F.col("minutes").isNotNull() & stat.isNotNull())
              .groupBy("player_id").agg(F.sum("minutes").alias("_minutes_now"), F.sum(stat).alias("_stat_now")))

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("double")

    seen = roles.join(so_far, "player_id", "left").select(
        "player_id", "role", zero("_minutes_now").alias("now"), zero("_stat_now").alias("stat_now"),
        F.when(usable, F.greatest("_minutes", F.lit(0.0))).otherwise(0.0).alias("before"), F.when(usable, F.col("_stat")).otherwise(0).alias("stat_before"))
    rates = seen.groupBy("role").agg(F.coalesce(
        F.when(F.sum("now") > 0, F.sum("stat_now") / F.sum("now")), F.when(F.sum("before") > 0, F.sum("stat_before") / F.sum("before")),
        F.lit(0.0)).alias("_rate"))
    total = F.col("stat_now") + LAST_SEASON * F.col("stat_before") + PRIOR_MINUTES * F.col("_rate")
    minutes = F.col("now") + LAST_SEASON * F.col("before") + PRIOR_MINUTES
    return seen.join(rates, "role").select(
        "player_id", "role", F.greatest(F.lit(0.0), MINUTES_PER_GAME * total / minutes).alias("forecast_rate"))
