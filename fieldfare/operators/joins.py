"""Joins: attribute lookups and membership filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_by_key(df: DataFrame, dim: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fetch ``columns`` of ``dim`` for each row of ``df`` by an inner equi-join on ``keys``.

    The planner picks the strategy from statistics; adaptive execution turns it
    into a broadcast join at run time when one side turns out to be small.
    """
    return df.join(dim.select(*keys, *columns), list(keys), "inner")


def keep_members(df: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``members`` (a semi-join; never duplicates rows)."""
    return df.join(members.select(*keys), list(keys), "left_semi")
