"""Route distance bands against a plain-Python computation over the same quotes."""

from __future__ import annotations

import math
from collections import defaultdict

from fieldfare.plans import network
from fieldfare.sources.quotes import read_fare_quotes
from fieldfare.sources.readers import read_table


def _miles(lat1, lon1, lat2, lon2):
    r = math.pi / 180
    a = math.sin((lat2 - lat1) * r / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lon2 - lon1) * r / 2) ** 2
    return 2 * network.EARTH_RADIUS_MILES * math.asin(min(1.0, math.sqrt(a)))


def _band(m):
    if m is None:
        return network.UNKNOWN_DISTANCE
    for bound, label in network.DISTANCE_BANDS:
        if m <= bound:
            return label
    return network.DISTANCE_DEFAULT


def test_distance_bands_match_plain_python(spark, small):
    quotes = read_fare_quotes(spark, small)
    airports = read_table(spark, small, "airports")
    got = {r.distance_band: r for r in network.fares_by_distance(quotes, airports).collect()}
    pos = {a.airport_code: (a.latitude, a.longitude) for a in airports.collect()}
    seen, rows = set(), []
    for q in quotes.filter("cabin_class = 'economy'").collect():
        if q.quote_id not in seen:
            seen.add(q.quote_id)
            rows.append(q)
    bands = defaultdict(lambda: {"routes": set(), "n": 0, "fares": [], "miles": 0.0, "fare_miles": 0.0})
    for q in rows:
        m = _miles(*pos[q.origin], *pos[q.destination]) if q.origin in pos and q.destination in pos else None
        b = bands[_band(m)]
        b["routes"].add((q.origin, q.destination))
        b["n"] += 1
        b["miles"] += m or 0.0
        if q.base_fare is not None:
            b["fares"].append(q.base_fare)
            b["fare_miles"] += m or 0.0
    assert set(got) == set(bands)
    for name, b in bands.items():
        r = got[name]
        assert (r.num_routes, r.num_records) == (len(b["routes"]), b["n"])
        assert abs(float(r.avg_fare) - float(sum(b["fares"])) / len(b["fares"])) <= 0.005 + 1e-9
        assert abs(r.mean_distance_miles - b["miles"] / b["n"]) <= 0.05 + 1e-6
        assert abs(r.fare_per_100_miles - 100 * float(sum(b["fares"])) / b["fare_miles"]) <= 0.005 + 1e-6
