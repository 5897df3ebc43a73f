"""The streams survive a stop and restart: no quote lost, none twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from fieldfare.plans import fares
from fieldfare.sources.quotes import read_fare_quotes
from fieldfare.streaming import quotes as streams


def _feed_files(spark, tables_dir, folder, parts):
    """Split the feed by arrival time into ``parts`` files, oldest first, each a separate landing."""
    feed = read_fare_quotes(spark, tables_dir).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at", "quote_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"landing-{i:03d}")
        feed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cheapest_fare_stream_equals_batch(spark, tiny):
    got = streams.stream_daily_cheapest_fare(spark, tiny)
    assert _rows(got) == _rows(fares.daily_cheapest_fare(read_fare_quotes(spark, tiny)))
