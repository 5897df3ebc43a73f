"""Advice to buy or wait: what it saves on flights it has not seen, and what it may depend on."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from fieldfare.plans import advice
from fieldfare.queries import tracking as tracking_queries
from test_tracking import checks_df, flights_df


def test_following_the_advice_saves_money(spark, small):
    found = {r.check_id: r.advice for r in tracking_queries.buy_or_wait_advice(spark, small).collect()}
    departure = {r.flight_id: r.departure_date for r in spark.read.parquet(os.path.join(small, "tracked_flights.parquet")).collect()}
    checks = spark.read.parquet(os.path.join(small, "flight_checks.parquet"))
    later = defaultdict(list)
    for r in checks.filter(F.col("checked_on") >= F.lit(advice.CUT_OFF)).filter("base_fare > 0").collect():
        if r.flight_id in departure and r.checked_on <= departure[r.flight_id]:
            later[r.flight_id].append((r.checked_on, r.check_id, r.base_fare))
    assert {check for rows in later.values() for _, check, _ in rows} == set(found) and set(found.values()) == {"buy", "wait"}
    saved = possible = 0
    for rows in later.values():
        rows.sort()
        paid = next((fare for _, check, fare in rows if found[check] == "buy"), rows[-1][2])
        saved += rows[0][2] - paid
        possible += rows[0][2] - min(fare for _, _, fare in rows)
    assert len(later) >= 100 and saved >= possible * 4 / 10


def test_advice_rests_on_nothing_that_comes_later(spark, small):
    checks = spark.read.parquet(os.path.join(small, "flight_checks.parquet"))
    flights = spark.read.parquet(os.path.join(small, "tracked_flights.parquet"))
    day = "2022-08-20"
    want = advice.buy_or_wait_advice(checks, flights).join(checks.filter(F.col("checked_on") <= day).select("check_id"), "check_id")
    changed = checks.withColumn("base_fare", F.when(F.col("checked_on") > day, F.lit(1)).otherwise(F.col("base_fare")).cast("decimal(12,2)"))
    got = advice.buy_or_wait_advice(changed, flights).join(checks.filter(F.col("checked_on") <= day).select("check_id"), "check_id")
    assert sorted(map(tuple, want.collect())) == sorted(map(tuple, got.collect()))


def test_advice_without_departed_or_known_flights(spark):
    rows = [(1, 80, 100), (1, 100, 90), (1, 101, 0), (2, 100, 5)]
    flights = flights_df(spark, {1: 120})
    assert [r.check_id for r in advice.buy_or_wait_advice(checks_df(spark, rows), flights).collect()] == [1]
    assert advice.buy_or_wait_advice(checks_df(spark, rows[1:]), flights).count() == 0
