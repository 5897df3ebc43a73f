"""Intermediate tables of long jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldfare.session import new_run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again.

    A lost executor then costs no more than reading a part of the table again.  The
    shuffle files of the write are given back as soon as it ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        path = new_run_folder(spark, name)
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
