"""Approximate fare statistics for very large inputs.

Quantiles use mergeable Greenwald-Khanna summaries and distinct counts use
HyperLogLog sketches.  Both aggregate map-side into bounded state, so the
shuffle and the memory per group do not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.buckets import LEAD5, bucket_position, bucket_ranges
from fieldfare.operators.quantiles import approx_quantiles
from fieldfare.sources.quotes import is_economy, route_label, unique_quotes

# Rank error 1/10000 of the group size, well inside a 1% tolerance.
QUANTILE_ACCURACY = 10000
# Log2 of the distinct-count sketch's registers: 2^16 registers give a relative
# standard error of about 0.4% on large counts, so 2% is about five of them.
DISTINCT_LG_K = 16

QUARTILE_POINTS = {"p25_fare": 0.25, "p50_fare": 0.5, "p75_fare": 0.75}


def approx_lead_time_quartiles(quotes: DataFrame, copies: bool = True, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartile fares of economy quotes per five-step booking window, exact counts."""
    q = unique_quotes(quotes, ["days_until_flight", "base_fare"], where=is_economy(), copies=copies)
    q = q.select(bucket_ranges("days_until_flight", LEAD5).alias("booking_window"), "base_fare")
    points = F.percentile_approx("base_fare", list(QUARTILE_POINTS.values()), accuracy)
    return (
        q.groupBy("booking_window").agg(F.count(F.lit(1)).alias("num_records"), points.alias("_points"))
        .select("booking_window", "num_records",
                *[F.col("_points")[i].alias(name) for i, name in enumerate(QUARTILE_POINTS)])
        .orderBy(bucket_position("booking_window", LEAD5))
    )


def approx_route_median_fare(quotes: DataFrame, copies: bool = True, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median fare per route and cabin class, with the exact count of fares."""
    q = unique_quotes(quotes, ["origin", "destination", "cabin_class", "base_fare"],
                      where=F.col("cabin_class").isNotNull(), copies=copies)
    q = q.select(route_label().alias("route"), "cabin_class", "base_fare")
    return (
        q.groupBy("route", "cabin_class")
        .agg(
            F.count("base_fare").alias("num_fares"),
            F.percentile_approx("base_fare", 0.5, accuracy).alias("median_fare"),
        )
        .orderBy("route", "cabin_class")
    )


def approx_daily_distinct_quotes(quotes: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct quotes per search day, next to the exact row count (copies included).

    No de-duplicating shuffle at all: each day's HyperLogLog sketch absorbs the
    copies.  The sketch keeps a short list of hashes while a day is small and
    grows to ``2^lg_k`` registers only for large days, so small groups cost
    little and their estimates are close to exact.
    """
    g = quotes.select("search_date", "quote_id").groupBy("search_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("quote_id", lg_k)).alias("_est"),
        F.count(F.lit(1)).alias("num_rows"),
    )
    return g.select(
        "search_date", F.least(F.col("_est"), F.col("num_rows")).alias("distinct_quotes"), "num_rows"
    ).orderBy(F.asc_nulls_first("search_date"))
