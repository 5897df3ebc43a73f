"""Fare drop alerts and trailing quantiles: hand-made edge cases and a plain-Python computation."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from builders import BASE_DAY, quote, quotes_df
from fieldfare.operators.quantiles import trailing_quantiles
from fieldfare.plans import fares
from fieldfare.sources.quotes import read_fare_quotes


def _unique(quotes) -> list:
    seen, rows = set(), []
    for q in quotes.collect():
        if q.quote_id not in seen:
            seen.add(q.quote_id)
            rows.append(q)
    return rows


def _references(rows, days: int) -> dict:
    """(origin, destination, cabin, day) -> sorted fares of the ``days`` days before, for days with fares."""
    by_day = defaultdict(list)
    for q in rows:
        if q.base_fare is not None and q.search_date is not None and q.cabin_class is not None:
            by_day[(q.origin, q.destination, q.cabin_class, q.search_date)].append(q.base_fare)
    out = {}
    for (o, d, c, day) in by_day:
        ref = []
        for back in range(1, days + 1):
            ref.extend(by_day.get((o, d, c, day - dt.timedelta(days=back)), []))
        if ref:
            out[(o, d, c, day)] = sorted(ref)
    return out


def _nearest_rank(ref: list, p: float):
    return ref[max(1, math.ceil(p * len(ref))) - 1]


def test_trailing_quantiles_by_calendar_days(spark):
    # Made-up values on days 0, 1, 2 and 5 of one group; the frame counts days, not rows.
    rows = [(1, BASE_DAY + dt.timedelta(days=d), v) for d, vs in ((0, range(10)), (1, range(10, 20)),
                                                                 (2, range(20, 30)), (5, [99])) for v in vs]
    df = spark.createDataFrame(rows, "g int, day date, v long")
    got = {r.day: (r.n, r.q20, r.q50) for r in
           trailing_quantiles(df, ["g"], "day", "v", {"q20": 0.2, "q50": 0.5}, 2, count_name="n").collect()}
    assert got == {
        BASE_DAY + dt.timedelta(days=1): (10, 1, 4),
        BASE_DAY + dt.timedelta(days=2): (20, 3, 9),
    }


def test_alert_edges(spark):
    day = BASE_DAY
    rows = []
    # Twenty made-up reference fares 101..120 on the day before; the 20th percentile is 104.
    for i in range(20):
        rows.append(quote(search_date=day - dt.timedelta(days=1), base_fare=101 + i))
    rows += [
        quote(quote_id=1, search_date=day, base_fare=103),  # below: flagged once despite its copy
        quote(quote_id=1, search_date=day, base_fare=103),
        quote(quote_id=2, search_date=day, base_fare=104),  # equal to the reference: not flagged
        quote(quote_id=3, search_date=day, base_fare=None),  # no fare
        quote(quote_id=4, search_date=day, base_fare=50, cabin_class="business"),  # no business reference
        quote(quote_id=5, search_date=day, base_fare=50, cabin_class=None),  # no cabin
        quote(quote_id=6, search_date=day + dt.timedelta(days=40), base_fare=1),  # reference too old
    ]
    got = [tuple(r) for r in fares.fare_drop_alerts(quotes_df(spark, rows)).select(
        "quote_id", "base_fare", "reference_fare", "reference_quotes", "pct_below_reference").collect()]
    assert got == [(1, Decimal("103.00"), Decimal("104.00"), 20, 1.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_references_match_plain_python(spark, data_root, scale):
    quotes = read_fare_quotes(spark, os.path.join(data_root, scale))
    rows = _unique(quotes)
    want = _references(rows, fares.ALERT_LOOKBACK_DAYS)
    got = fares.fare_reference_lows(quotes).collect()
    assert len(got) == len(want)
    for r in got:
        ref = want[(r.origin, r.destination, r.cabin_class, r.search_date)]
        assert r.reference_quotes == len(ref)
        assert r.reference_fare == _nearest_rank(ref, fares.ALERT_POINT)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_alerts_match_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    quotes = read_fare_quotes(spark, path)
    rows = _unique(quotes)
    refs = _references(rows, fares.ALERT_LOOKBACK_DAYS)
    want = set()
    for q in rows:
        ref = refs.get((q.origin, q.destination, q.cabin_class, q.search_date))
        if q.base_fare is not None and ref and len(ref) >= fares.ALERT_MIN_REFERENCE:
            if q.base_fare < _nearest_rank(ref, fares.ALERT_POINT):
                want.add(q.quote_id)
    got = [r.quote_id for r in fares.fare_drop_alerts(quotes).select("quote_id").collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert want or folder == "odd"
