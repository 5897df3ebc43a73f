"""The fare quote feed: reading it and collapsing re-delivered copies.

The feed re-delivers some quotes later as exact copies of the first delivery
(same ``quote_id``, same values).  Every analysis counts a quote once.

Because copies are identical rows, ``distinct()`` over ``quote_id`` plus the
columns an analysis needs removes them exactly, and it keeps the needed columns
as grouping keys.  That matters at scale: Catalyst pushes a filter on those
columns (``cabin_class = 'economy'``) below the de-duplicating shuffle and into
the Parquet scan, prunes every other column before the shuffle, and the partial
aggregate drops copies that share a partition before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.sources.readers import read_table

ECONOMY = "economy"

# The documented cabin classes, exactly as they are spelled in the feed.
CABIN_CLASSES = ("economy", "premium economy", "business", "first")


def read_fare_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw quote feed, copies included, checked against its declared schema."""
    return read_table(spark, tables_dir, "fare_quotes")


def is_economy() -> Column:
    """Economy rows: ``cabin_class`` exactly 'economy' (a null cabin is not economy)."""
    return F.col("cabin_class") == F.lit(ECONOMY)


def unique_quotes(quotes: DataFrame, columns: list[str] | tuple[str, ...], where: Column | None = None,
                  copies: bool = True) -> DataFrame:
    """One row per quote over ``quote_id`` and ``columns``, optionally filtered.

    ``copies=False`` states that the input is already de-duplicated (such as the
    loaded fares table) and skips the shuffle.
    """
    df = quotes if where is None else quotes.filter(where)
    cols = ["quote_id"] + [c for c in columns if c != "quote_id"]
    df = df.select(*cols)
    return df.distinct() if copies else df


def route_label(origin: str = "origin", destination: str = "destination") -> Column:
    """'ORG → DST'; null when either side is null."""
    return F.concat(F.col(origin), F.lit(" → "), F.col(destination))
