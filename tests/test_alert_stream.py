"""Alerts on arriving quotes against plain Python, whatever the batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from builders import BASE_DAY, quote, quotes_df
from fieldfare.operators.arrivals import below_quantile
from fieldfare.session import new_run_folder
from fieldfare.streaming import alerts
from fieldfare.streaming.quotes import run_to_end


def expected(rows):
    """Every quote against all fares of its route and cabin known before it."""
    unique = {row["quote_id"]: row for row in rows}.values()
    found = set()
    for q in unique:
        if q["base_fare"] is None or q["search_date"] is None:
            continue
        known = sorted(r["base_fare"] for r in unique if r["base_fare"] is not None and r["search_date"] is not None
                       and all(r[c] == q[c] for c in alerts.GROUP) and r["received_at"] < q["received_at"]
                       and 1 <= (q["search_date"] - r["search_date"]).days <= 30)
        if len(known) >= 20:
            p20 = known[-(-len(known) // 5) - 1]
            if q["base_fare"] < p20:
                found.add((q["quote_id"], f"{q['origin']} → {q['destination']}", q["cabin_class"], q["search_date"], q["base_fare"], p20, len(known)))
    return found


@pytest.fixture(scope="module")
def feed():
    """Made-up quotes in order of arrival: some late, without fare, date or cabin, and some delivered twice."""
    rng = random.Random(8)
    rows = []
    for i in range(700):
        day = BASE_DAY + dt.timedelta(days=rng.randrange(45))
        late = rng.choice([0, 0, 0, 0, 5, 18])
        rows.append(quote(quote_id=i, search_date=rng.choice([day] * 30 + [None]), base_fare=rng.choice([rng.randrange(50, 90)] * 30 + [None]),
                          origin=rng.choice("AAAB") * 3, cabin_class=rng.choice(["economy"] * 5 + [None]),
                          received_at=dt.datetime.combine(day, dt.time(rng.randrange(8, 12))) + dt.timedelta(days=late)))
    rows.sort(key=lambda r: r["received_at"])
    return rows + rng.sample(rows, 20)


def land(spark, folder, rows):
    quotes_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def run(spark, source, root, **options):
    run_to_end(alerts.start_fare_drop_alerts(spark, source, root, os.path.join(root, "checkpoint"), **options))
    return [tuple(row) for row in alerts.read_alerts(spark, root).collect()]


def test_alerts_do_not_depend_on_batches_order_or_restarts(spark, feed):
    want = expected(feed)
    assert len(want) > 20
    source, root = new_run_folder(spark, "feed"), new_run_folder(spark, "alerts")
    seen = []
    for part in (feed[:300], feed[300:500], feed[500:]):  # a restart before each part
        land(spark, source, part)
        found = run(spark, source, root)
        assert len(set(found)) == len(found) and set(found) >= set(seen)
        seen = found
    assert set(seen) == want
    source = new_run_folder(spark, "feed")
    for part in (feed[400:], feed[:400]):  # files out of order, one to a batch
        land(spark, source, part)
        last = run(spark, source, source + "-alerts")
    assert len(last) == len(want) and set(last) == want


def test_quantiles_over_many_arrivals(monkeypatch):
    rng = np.random.default_rng(2)
    values, references = rng.integers(0, 50, 3000), rng.integers(0, 60, 5000)
    arrived, before = np.sort(rng.integers(0, 2000, 3000)), np.sort(rng.integers(0, 2000, 5000))
    place, quantile, known = below_quantile(values, arrived, references, before, 20, 20)
    want = []
    for i, (value, at) in enumerate(zip(values, arrived)):
        earlier = np.sort(references[before < at])
        if len(earlier) >= 20 and value < (p := earlier[-(-len(earlier) * 20 // 100) - 1]):
            want.append((i, p, len(earlier)))
    assert list(zip(place, quantile, known)) == want


def test_stored_quotes_are_read_twice_and_dealt_out_once(spark, feed):
    folder = new_run_folder(spark, "quotes")
    land(spark, folder, list({row["quote_id"]: row for row in feed}.values()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = alerts.drop_alerts(spark.read.parquet(folder), 0)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {tuple(row)[:-1] for row in found.collect()} == expected(feed)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Once for the groups that have quotes to judge, and once for the quotes themselves.
    assert plan.count("FileScan parquet") == 2 and plan.count("Exchange ") == 2, plan


def test_batches_of_copies_or_without_times_add_nothing(spark, feed):
    source, root = new_run_folder(spark, "feed"), new_run_folder(spark, "alerts")
    land(spark, source, feed)
    before = run(spark, source, root)
    land(spark, source, feed[:50])
    assert sorted(run(spark, source, root), key=str) == sorted(before, key=str)
    land(spark, source, [quote(quote_id=-1, received_at=None)])
    assert sorted(run(spark, source, root), key=str) == sorted(before, key=str)
