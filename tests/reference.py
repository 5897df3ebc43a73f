"""Helpers to compare a Spark result with its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from fieldfare.jobs import fares as fare_jobs
from fieldfare.jobs import players as player_jobs
from fieldfare.queries import fares as fare_queries
from fieldfare.queries import players as player_queries
from fieldfare.streaming import quotes as quote_streams

TABLES = ("fare_quotes", "fantasy_players", "airports", "carriers")

JOB_QUERIES = {
    "load_fare_quotes": fare_jobs.load_fare_quotes_into_run_folder,
    "validate_fare_quotes": fare_jobs.validate_fare_quotes_into_run_folder,
    "load_player_exports": player_jobs.load_player_exports_into_run_folder,
    "squad_selection_run": player_jobs.squad_selection_run_into_run_folder,
    "stream_fare_ingest": quote_streams.stream_fare_ingest,
    "stream_daily_cheapest_fare": quote_streams.stream_daily_cheapest_fare,
    "stream_route_daily_stats": quote_streams.stream_route_daily_stats,
}


def query_function(name: str):
    if name in JOB_QUERIES:
        return JOB_QUERIES[name]
    for module in (fare_queries, player_queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int | float):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, list | tuple):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("z", "")
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(spark, tables_dir: str, name: str, sql: str):
    """(spark columns, duckdb columns, rows only in Spark, rows only in DuckDB)."""
    df = query_function(name)(spark, tables_dir)
    got = normalise(tuple(r) for r in df.collect())
    cols, rows = duckdb_rows(tables_dir, sql)
    want = normalise(rows)
    from collections import Counter
    a, b = Counter(got), Counter(want)
    return df.columns, cols, list((a - b).elements()), list((b - a).elements())
