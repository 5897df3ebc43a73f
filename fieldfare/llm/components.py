"""Connected components of links between documents, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfare.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id it is connected with, for every end of the links.

    ``links`` has ``a`` and ``b``.  Each round hangs every node's larger neighbours, then its smaller ones,
    on the smallest; the number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.filter("u > v").distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum("v"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select("v").distinct().select(F.col("v").alias("u"), "v")
    return edges.union(tops).groupBy(F.col("u").alias("doc_id")).agg(F.min("v").alias("component_id"))
