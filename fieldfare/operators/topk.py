"""Leaders and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_row(df: DataFrame, value: str, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """The row with the largest non-null ``value``; ties go to the smallest ``tiebreak`` values.

    Planned as a per-partition top-1 followed by a final top-1
    (``TakeOrderedAndProject``): nothing is sorted in full.
    """
    order = [F.col(value).desc()] + [F.col(t).asc() if isinstance(t, str) else t for t in tiebreak]
    return df.filter(F.col(value).isNotNull()).orderBy(*order).limit(1)


def leaders_by(df: DataFrame, keys: Sequence[str], value: str, carry: Sequence[str],
               tiebreak: Sequence[str]) -> DataFrame:
    """Per group, the carried columns of the row with the largest non-null ``value``.

    Ties go to the smallest ``tiebreak`` values.  One aggregate with a partial
    step: ``max`` over a struct whose tie-breakers are negated.
    """
    rank_key = F.struct(F.col(value).alias("v"), *[(-F.col(t)).alias(f"t{i}") for i, t in enumerate(tiebreak)])
    payload = F.struct(*[F.col(c).alias(c) for c in carry], F.col(value).alias(value))
    best = F.max_by(payload, rank_key)
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(carry) + [value]])
