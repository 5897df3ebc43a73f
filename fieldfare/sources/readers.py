"""Readers for stored tables and CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldfare.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table lazily.

    With a schema the scan is checked against it: a missing column or a
    changed type fails at read time rather than deep inside a query.
    """
    df = spark.read.parquet(path)
    if schema is not None:
        actual = {f.name: f.dataType for f in df.schema.fields}
        problems = [
            f"{f.name}: expected {f.dataType.simpleString()}, found "
            f"{actual[f.name].simpleString() if f.name in actual else 'nothing'}"
            for f in schema.fields
            if actual.get(f.name) != f.dataType
        ]
        if problems:
            raise ValueError(f"{path} does not match its declared schema: " + "; ".join(problems))
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder, checked against its schema."""
    return scan_table(spark, table_path(tables_dir, name), SCHEMAS.get(name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header row into the declared columns, matched by name in any order.

    A header that lacks a declared column, repeats one or has an unknown one fails and
    names it.  Quoted text comes back exactly, with its quotes (doubled in the file), line
    breaks and outer spaces; an empty quoted text is empty, an empty unquoted one is null.
    Because of these line breaks one task reads a whole file, so large exports should come in several.
    """
    reader = (spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", True)
              .option("escape", '"').option("nullValue", "\u0001null").option("enforceSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    header = reader.csv(path).columns
    declared = {field.name: field for field in schema.fields}
    problems = [f"missing column {name}" for name in declared if name not in header]
    problems += [f"unknown column {name}" for name in header if name not in declared]
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))
    return reader.schema(T.StructType([declared[name] for name in header])).csv(path).select(*declared)
