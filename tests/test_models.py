"""Regression against a dense least-squares fit; approximate statistics within their error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fieldfare.functions.buckets import LEAD5, bucket_ranges
from fieldfare.plans import approx, regression
from fieldfare.sources.quotes import is_economy, read_fare_quotes


def test_regression_matches_dense_least_squares(spark, small):
    quotes = read_fare_quotes(spark, small)
    got = {r.term: r.coefficient for r in regression.fare_factor_regression(spark, quotes).collect()}
    rows = (
        quotes.dropDuplicates(["quote_id"]).filter(is_economy())
        .filter("base_fare IS NOT NULL AND num_stops IS NOT NULL AND departure_dow IS NOT NULL AND is_refundable IS NOT NULL")
        .select(bucket_ranges("days_until_flight", LEAD5).alias("w"), "num_stops", "departure_dow", "is_refundable",
                F.col("base_fare").cast("double").alias("y"))
        .collect()
    )
    terms = list(got)
    x = np.zeros((len(rows), len(terms)))
    for i, r in enumerate(rows):
        on = {"intercept", f"window {r.w}", f"dow {r.departure_dow}"}
        on.add({1: "stops 1", 2: "stops 2"}.get(r.num_stops, "stops 3+" if r.num_stops >= 3 else ""))
        if r.is_refundable == 1:
            on.add("refundable")
        x[i] = [1.0 if t in on else 0.0 for t in terms]
    beta, *_ = np.linalg.lstsq(x, np.array([r.y for r in rows]), rcond=None)
    assert np.allclose(beta, [got[t] for t in terms], rtol=1e-6, atol=1e-6)
    assert "dow Monday" not in got and "window 0-7 days" not in got


def test_regression_with_dependent_terms_gives_no_rows(spark, tiny):
    quotes = read_fare_quotes(spark, tiny).filter("days_until_flight BETWEEN 0 AND 7")
    assert regression.fare_factor_regression(spark, quotes).count() == 0


def test_approx_quartiles_within_rank_error(spark, small):
    quotes = read_fare_quotes(spark, small)
    got = approx.approx_lead_time_quartiles(quotes).collect()
    unique = quotes.dropDuplicates(["quote_id"]).filter(is_economy()).select(
        bucket_ranges("days_until_flight", LEAD5).alias("w"), "base_fare").collect()
    for r in got:
        fares = sorted(x.base_fare for x in unique if x.w == r.booking_window and x.base_fare is not None)
        n = len(fares)
        assert r.num_records == sum(1 for x in unique if x.w == r.booking_window)
        for q, v in ((0.25, r.p25_fare), (0.5, r.p50_fare), (0.75, r.p75_fare)):
            assert v in fares
            below = sum(1 for f in fares if f < v)
            at_most = sum(1 for f in fares if f <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_approx_distinct_within_two_percent(spark, small):
    quotes = read_fare_quotes(spark, small)
    exact = {r.search_date: (r.n, r.rows) for r in quotes.groupBy("search_date").agg(
        F.countDistinct("quote_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in approx.approx_daily_distinct_quotes(quotes).collect():
        n, rows = exact[r.search_date]
        assert abs(r.distinct_quotes - n) <= 0.02 * n and r.num_rows == rows and r.distinct_quotes <= rows
