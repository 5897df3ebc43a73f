"""Numbering rows in order without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldfare.llm.storage import stored

#: Bits of a row's place inside its partition in Spark's increasing ids.
ROW_BITS = 33


def numbered(df: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``at``, a row's place from 0 among those with equal ``by``, and ``size``, their number.

    Places follow ``order``, nulls first and texts byte by byte; a null in ``by`` is a group like any other.
    The rows are sorted by ranges, so a group of any size spreads over many tasks, and stored under
    ``name``; only one count for each group and range is added up.  Rows equal in
    ``order`` are numbered in any order.
    """
    rows = stored(df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
                  .withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("_id", ROW_BITS)
    counts = rows.groupBy(*(F.col(c).alias(f"_{c}") for c in by), part.alias("_part")).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*(f"_{c}" for c in by))
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*(f"_{c}" for c in by), "_part", (before - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(group).alias("size"))
    same = part == F.col("_part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(counts, same).select(*df.columns, (F.col("_id") + F.col("_shift")).alias("at"), "size")
