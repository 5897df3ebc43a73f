"""Window operators over already-aggregated rows.

These run after a ``groupBy`` has reduced the data to one row per group, so a
window with few or no partition keys stays small.  For row-level order
statistics over raw data see :mod:`fieldfare.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from fieldfare.functions.exact import narrow


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_of_means(mean: str | Column, keys: Sequence[str] = ()) -> Column:
    """Unweighted mean of the non-null group means within ``keys``, kept exact (``decimal(38,18)``)."""
    w = Window.partitionBy(*keys)
    m = _col(mean)
    return F.when(F.count(m).over(w) > 0, F.sum(m).over(w) / F.count(m).over(w))


def deviation_from_mean(mean: str | Column, keys: Sequence[str] = ()) -> Column:
    """Gap between a group's mean and the unweighted mean of all group means, exact."""
    return narrow(mean) - narrow(mean_of_means(mean, keys))


def rank_within(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """Rank with gaps (1 + rows strictly ahead), partitioned by ``keys`` or global."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")


def rolling_mean(value: str | Column, keys: Sequence[str], order: Sequence[Column], rows: int) -> Column:
    """Mean of the non-null values over this row and up to ``rows - 1`` rows before it, exact."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - rows, 0)
    v = _col(value)
    return F.when(F.count(v).over(w) > 0, F.sum(v).over(w) / F.count(v).over(w))
