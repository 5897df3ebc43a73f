"""Pool cost efficiency: hand-made edge cases and a plain-Python computation over a scale folder."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from builders import player, players_df
from fieldfare.plans import squads
from fieldfare.sources.players import normalize_positions, read_players

STAT = {"FWD": ("goals_scored", 1), "MID": ("assists", 1), "DEF": ("goals_conceded", -1), "GKP": ("saves", 1)}
ROLE_ORDER = ["GKP", "DEF", "MID", "FWD"]


def _eligible(p) -> bool:
    yellow = p.yellow_cards is not None and p.yellow_cards >= 2
    red = p.red_cards is not None and p.red_cards >= 1
    low = p.ict is not None and p.ict <= Decimal("100.0")
    return not (yellow or red or low)


def _expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for p in rows:
        if p.position not in STAT or not _eligible(p) or p.cost is None:
            continue
        stat, sign = STAT[p.position]
        value = getattr(p, stat)
        if value is None:
            continue
        groups[(p.pool_id, p.position)].append((p.player_id, p.name, sign * value, p.cost))
    out = []
    for (pool, role), members in groups.items():
        cost = sum(m[3] for m in members)
        score = sum(m[2] for m in members)
        rate = None
        if cost != 0:
            x = Fraction(100 * score, cost)
            mag = (Decimal(abs(x.numerator)) / Decimal(x.denominator)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            rate = float(mag if x >= 0 else -mag)
        priced = [m for m in members if m[3] > 0]
        best = max(priced, key=lambda m: (Fraction(m[2], m[3]), -m[3], -m[0])) if priced else (None,) * 4
        out.append((pool, role, len(members), cost, score, rate, best[0], best[1], best[2], best[3]))
    return sorted(out, key=lambda r: (r[0], ROLE_ORDER.index(r[1])))


def test_efficiency_edges(spark):
    rows = [
        # Forwards: 3 goals at 60 and 2 goals at 40 have the same value; the cheaper wins.
        player(player_id=1, name="Made Up A", position="FWD", cost=60, goals_scored=3),
        player(player_id=2, name="Made Up B", position="FWD", cost=40, goals_scored=2),
        # Excluded by cards, and an unknown position, count nowhere.
        player(player_id=3, name="Made Up C", position="FWD", cost=10, goals_scored=9, red_cards=1),
        player(player_id=4, name="Made Up D", position="Coach", cost=10),
        # Defenders score minus goals conceded; a free defender has no value ratio.
        player(player_id=5, name="Made Up E", position="DEF", cost=0, goals_conceded=5),
        player(player_id=6, name="Made Up F", position="DEF", cost=50, goals_conceded=20),
        # A null score leaves the candidate out.
        player(player_id=7, name="Made Up G", position="MID", cost=50, assists=None),
    ]
    got = [tuple(r) for r in squads.pool_cost_efficiency(normalize_positions(players_df(spark, rows))).collect()]
    assert got == [
        (1, "DEF", 2, 50, -25, -50.0, 6, "Made Up F", -20, 50),
        (1, "FWD", 2, 100, 5, 5.0, 2, "Made Up B", 2, 40),
    ]


def test_efficiency_matches_plain_python(spark, small):
    table = read_players(spark, small)
    got = [tuple(r) for r in squads.pool_cost_efficiency(table).collect()]
    assert got == _expected(table.collect())
    assert got


def test_efficiency_on_odd_tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    table = read_players(spark, path)
    assert [tuple(r) for r in squads.pool_cost_efficiency(table).collect()] == _expected(table.collect())
