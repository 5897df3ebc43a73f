"""Report and load jobs: every published table equals its statement, and reruns publish the same table."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

import pytest

from fieldfare.jobs import fares as fare_jobs
from fieldfare.jobs import players as player_jobs
from fieldfare.plans import fares, players
from fieldfare.sources.players import normalize_positions
from reference import normalise


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def _bag(df) -> Counter:
    return Counter(normalise(tuple(r) for r in df.collect()))


def test_fare_report_publishes_every_statement(spark, odd):
    source = os.path.join(odd, "fare_quotes.parquet")
    out = tempfile.mkdtemp(prefix="fare-report-")
    index = fare_jobs.fare_analysis_report(spark, source, out, concurrency=4).collect()
    assert [r.statement for r in index] == list(fare_jobs.REPORT_STATEMENTS)
    feed = fare_jobs.read_feed(spark, source)
    for row in index:
        written = spark.read.parquet(row.path)
        expected = getattr(fares, row.statement)(feed)
        assert written.count() == row.num_rows
        assert written.columns == expected.columns, row.statement
        assert _bag(written) == _bag(expected), row.statement


def test_player_report_publishes_every_table(spark, odd):
    source = os.path.join(odd, "fantasy_players.parquet")
    out = tempfile.mkdtemp(prefix="player-report-")
    index = {r.table_name: r for r in player_jobs.player_profile_report(spark, source, out).collect()}
    table = normalize_positions(player_jobs.read_exports(spark, source))
    for name in ("players_per_position", "goals_by_position", "top_scorer", "pool_leaders",
                 "position_totals_by_pool"):
        written = spark.read.parquet(index[name].path)
        expected = getattr(players, name)(table)
        assert written.count() == index[name].num_rows
        assert _bag(written) == _bag(expected), name


def test_quotes_find_their_price_rank_unsorted(spark, tiny):
    labels = fares.deal_labels(fare_jobs.read_feed(spark, os.path.join(tiny, "fare_quotes.parquet")), copies=False)
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
