"""Route fare trajectory: hand-made edge cases and a plain-Python computation over a scale folder."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from builders import BASE_DAY, quote, quotes_df
from fieldfare.plans import fares
from fieldfare.sources.quotes import read_fare_quotes


def _window(days: int) -> str:
    for lo, hi, label in ((0, 7, "0-7 days"), (8, 21, "8-21 days"), (22, 45, "22-45 days"), (46, 90, "46-90 days")):
        if lo <= days <= hi:
            return label
    return "91+ days"


def _round(x: Fraction, places: int) -> Decimal:
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def _expected(rows) -> dict:
    """Plain-Python trajectory over ``(route, departure_date, days, fare)`` rows of unique economy quotes."""
    cheapest: dict = {}
    for route, dep, days, fare in rows:
        if fare is None or dep is None or days is None or days < 0:
            continue
        key = (route, dep, _window(days))
        cheapest[key] = min(cheapest.get(key, fare), fare)
    groups = defaultdict(list)
    for (route, dep, w), m in cheapest.items():
        last = cheapest.get((route, dep, "0-7 days"))
        if w != "0-7 days" and last is not None and last > 0:
            groups[(route, w)].append((Fraction(m) / Fraction(last), m < last))
    out = {}
    for key, vals in groups.items():
        mean = sum(r for r, _ in vals) / len(vals)
        pct = Fraction(100 * sum(1 for _, b in vals if b), len(vals))
        out[key] = (len(vals), _round(mean, 3), float(_round(pct, 1)))
    return out


def test_trajectory_edges(spark):
    later = BASE_DAY + dt.timedelta(days=40)
    rows = [
        # One departure seen at every distance; the last week is the baseline.
        quote(departure_date=later, days_until_flight=3, base_fare=200),
        quote(departure_date=later, days_until_flight=5, base_fare=150),
        quote(departure_date=later, days_until_flight=10, base_fare=120),
        quote(departure_date=later, days_until_flight=30, base_fare=180),
        quote(departure_date=later, days_until_flight=100, base_fare=150),
        # A re-delivered copy counts once; a null fare and a negative lead day are skipped.
        quote(quote_id=1, departure_date=later, days_until_flight=12, base_fare=90),
        quote(quote_id=1, departure_date=later, days_until_flight=12, base_fare=90),
        quote(departure_date=later, days_until_flight=15, base_fare=None),
        quote(departure_date=later, days_until_flight=-1, base_fare=10),
        # A departure with no last-week quote, and one whose last-week fare is 0, add nothing.
        quote(departure_date=later + dt.timedelta(days=1), days_until_flight=20, base_fare=50),
        quote(departure_date=later + dt.timedelta(days=2), days_until_flight=2, base_fare=0),
        quote(departure_date=later + dt.timedelta(days=2), days_until_flight=20, base_fare=50),
        # Business quotes are not economy.
        quote(departure_date=later, days_until_flight=10, base_fare=1, cabin_class="business"),
    ]
    got = [tuple(r) for r in fares.route_fare_trajectory(quotes_df(spark, rows)).collect()]
    assert got == [
        ("AAA → BBB", "8-21 days", 1, Decimal("0.600"), 100.0),
        ("AAA → BBB", "22-45 days", 1, Decimal("1.200"), 0.0),
        ("AAA → BBB", "91+ days", 1, Decimal("1.000"), 0.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trajectory_matches_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    quotes = read_fare_quotes(spark, path)
    got = {(r.route, r.booking_window): (r.num_departures, r.avg_fare_ratio, r.pct_below_last_week)
           for r in fares.route_fare_trajectory(quotes).collect()}
    seen, rows = set(), []
    for q in quotes.filter("cabin_class = 'economy'").collect():
        if q.quote_id not in seen:
            seen.add(q.quote_id)
            rows.append((f"{q.origin} → {q.destination}", q.departure_date, q.days_until_flight, q.base_fare))
    assert got == _expected(rows)
    assert got or folder == "odd"
