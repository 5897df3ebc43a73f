"""Judging rows by what was known when they arrived: an exact quantile of earlier arrivals over the days before."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Days of judged rows that one task handles together.  Each reference is sent to the blocks it can serve.
BLOCK_DAYS = 10
#: References that arrive while a run of targets does are compared one by one; runs are cut to hold at most so many.
NEAR = 512


def below_quantile(values: np.ndarray, arrived: np.ndarray, references: np.ndarray, reference_arrived: np.ndarray,
                   percent: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which values lie below the quantile of all references that arrived before them.

    ``arrived`` and ``reference_arrived`` ascend.  The quantile is the smallest reference with at least ``percent``
    percent of them no higher.  Returns places in ``values``, their quantiles and how many references each had.
    """
    known = np.searchsorted(reference_arrived, arrived, side="left")
    wanted = -(-known * percent // 100)
    places, quantiles = [], []
    start = 0
    while start < len(values):
        first = int(known[start])
        stop = min(int(np.searchsorted(known, first + NEAR, side="right")), start + 8 * NEAR)
        before = np.sort(references[:first])
        near = references[first : known[stop - 1]]
        late = known[start:stop] - first
        value = values[start:stop]
        lower = np.searchsorted(before, value, side="right")
        lower = lower + ((near <= value[:, None]) & (np.arange(len(near)) < late[:, None])).sum(axis=1)
        for i in np.flatnonzero((known[start:stop] >= least) & (lower < wanted[start:stop])):
            rank = int(wanted[start + i])
            skipped = max(0, rank - 1 - int(late[i]))  # references certain to rank lower
            around = np.concatenate([before[skipped:rank], near[: late[i]]])
            places.append(start + i)
            quantiles.append(np.partition(around, rank - skipped - 1)[rank - skipped - 1])
        start = stop
    found = np.array(places, np.int64)
    return found, np.array(quantiles, np.int64), known[found]


def _judge(days: int, percent: int, least: int) -> Callable[[pa.Table], pa.Table]:
    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("arrived")
        day, arrived, value = (table[name].to_numpy() for name in ("day", "arrived", "value"))
        judged = pc.is_valid(table["id"]).to_numpy()
        found = [(np.zeros(0, np.int64),) * 3]
        for own_day in np.unique(day[judged]):
            own, near = np.flatnonzero(judged & (day == own_day)), (day < own_day) & (day >= own_day - days)
            place, quantile, known = below_quantile(value[own], arrived[own], value[near], arrived[near], percent, least)
            found.append((own[place], quantile, known))
        places, quantiles, known = map(np.concatenate, zip(*found))
        return table.take(places).append_column("quantile", pa.array(quantiles)).append_column("num_reference", pa.array(known))

    return judge


def cheap_on_arrival(rows: DataFrame, since: int, keys: list[str], days: int = 30, percent: int = 20,
                     least: int = 20) -> DataFrame:
    """Rows arrived from ``since`` on whose value lies below a quantile of what their group's days before had brought by then.

    ``rows`` has ``id``, ``keys``, ``day`` (a whole number), ``arrived`` and ``value`` (longs).
    References have the same keys (null is a value like any other), a day 1 to ``days`` before the judged row's and
    an earlier arrival; at least ``least`` are needed.  Returns the rows found with ``quantile`` and ``num_reference``.

    The rows of a group are dealt out by blocks of days, so a busy group is many tasks, and
    references go only where there are rows to judge.  A row is sent to its own block once, to be judged and as a reference.
    """
    def block(day: Column) -> Column:
        return F.floor(day / BLOCK_DAYS).cast("long")

    # In a struct nulls are equal, so the join and the grouping below share one shuffle.
    group = F.struct(*keys).alias("group")
    own, is_new = block(F.col("day")), F.col("arrived") >= since
    wanted = rows.filter(is_new).select(group, own.alias("block")).distinct()
    dealt = rows.select("id", group, "day", "arrived", "value", F.explode(F.sequence(own, block(F.col("day") + days))).alias("block"))
    dealt = dealt.withColumn("id", F.when(is_new & (F.col("block") == own), F.col("id")))
    near = dealt.join(wanted, ["group", "block"], "left_semi").select("group", "block", "id", "day", "arrived", "value")
    result = T.StructType([*near.schema, T.StructField("quantile", T.LongType()), T.StructField("num_reference", T.LongType())])
    found = near.groupBy("group", "block").applyInArrow(_judge(days, percent, least), result)
    return found.select("id", "group.*", "day", "arrived", "value", "quantile", "num_reference")
