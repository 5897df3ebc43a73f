"""Describe a table: one row per column with its type and non-null count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(df: DataFrame) -> DataFrame:
    """``column_name, data_type, non_null, num_rows, num_columns`` for every column of ``df``.

    One scan with one aggregate per column, then an unpivot of that single row.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.lit(i).alias("_ord"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries), F.col("_rows").alias("num_rows")).select(
        "column_name",
        "data_type",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("num_rows").cast("long").alias("num_rows"),
        F.lit(len(fields)).cast("int").alias("num_columns"),
    )
