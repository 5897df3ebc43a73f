"""Order statistics that stay exact and scale: banded percentiles, quantiles, ranks.

Numbering every row of a group with a window sorts the whole group in one
task, which fails when a group holds a large share of a huge table.  These
operators first count rows per ``(group, value)`` -- a partial aggregate -- and
then take running totals over the distinct values only.  A group of a billion
fares with a few million distinct prices sorts a few million rows.  The results
equal the row-numbering definitions exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Values are banded by size, so many bands to each doubling, to find quantiles over sliding windows.
BANDS_PER_DOUBLING = 32


def _value_counts(df: DataFrame, keys: Sequence[str], value: str, nulls: bool) -> DataFrame:
    src = df if nulls else df.filter(F.col(value).isNotNull())
    return src.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def _with_positions(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Adds ``_end`` (rows up to and including this value), ``_start`` (1-based first row) and ``_n``."""
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_first())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (
        counts.withColumn("_end", F.sum("_c").over(running))
        .withColumn("_start", F.col("_end") - F.col("_c") + 1)
        .withColumn("_n", F.sum("_c").over(whole))
    )


def _sum_type(df: DataFrame, value: str) -> str:
    """Type for an exact sum of ``value``: a decimal as wide as ``sum`` gives, so division keeps 18 places."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, T.DecimalType):
        return f"decimal({min(38, dtype.precision + 10)},{dtype.scale})"
    return dtype.simpleString() if isinstance(dtype, T.DoubleType | T.FloatType) else "long"


def band_means(df: DataFrame, keys: Sequence[str], value: str, bands: dict[str, tuple[int, int]],
               count_name: str = "num_records", mean_name: str | None = None) -> DataFrame:
    """Per group: row count and, per band, the mean of values numbered inside the band.

    Rows of a group of ``n`` are numbered 1..n by ``value`` ascending, nulls
    first.  Band ``(lo, hi)`` covers the numbers r with ``lo% * n <= r <= hi% * n``
    and its result is the exact mean of the non-null values so numbered, or
    null when there are none.  Ties among equal values do not matter, since
    they carry the same value.  ``mean_name`` adds the exact mean of all
    non-null values.
    """
    pos = _with_positions(_value_counts(df, keys, value, nulls=True), keys, value)
    total_type = _sum_type(df, value)
    aggs = [F.max("_n").alias(count_name)]
    if mean_name is not None:
        present = F.sum(F.when(F.col(value).isNotNull(), F.col("_c")))
        total = F.sum(F.col(value) * F.col("_c")).cast(total_type)
        aggs.append(F.when(present > 0, total / present).alias(mean_name))
    for name, (lo, hi) in bands.items():
        first = F.call_function("div", F.col("_n") * lo + 99, F.lit(100))
        last = F.call_function("div", F.col("_n") * hi, F.lit(100))
        overlap = F.greatest(F.least(F.col("_end"), last) - F.greatest(F.col("_start"), first) + 1, F.lit(0))
        weight = F.when(F.col(value).isNotNull(), overlap).otherwise(F.lit(0))
        total = F.sum(F.col(value) * weight).cast(total_type)
        rows = F.sum(weight)
        aggs.append(F.when(rows > 0, total / rows).alias(name))
    return pos.groupBy(*keys).agg(*aggs)


def _fraction(p: float) -> Fraction:
    f = Fraction(str(p))
    if not 0 <= f <= 1:
        raise ValueError(f"quantile {p} is outside [0, 1]")
    return f


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, points: dict[str, float],
                    count_name: str = "num_values", rows_name: str | None = None) -> DataFrame:
    """Per group: count of non-null values and each interpolated quantile, exactly.

    With the non-null values sorted as ``x0..x(n-1)``, quantile ``p`` is the
    linear interpolation at position ``(n-1)p``.  Computed in decimal
    arithmetic, so the result is exact for decimal input.  ``rows_name`` adds the
    number of all rows, and then groups without any value appear too, with null quantiles.
    """
    counts = _value_counts(df, keys, value, nulls=rows_name is not None)
    pos = _with_positions(counts, keys, value)
    if rows_name is None:
        aggs = [F.max("_n").alias(count_name)]
    else:  # nulls come first, so values are counted from behind them
        nulls = F.sum(F.when(F.col(value).isNull(), F.col("_c")).otherwise(0)).over(Window.partitionBy(*keys))
        pos = pos.withColumn("_nulls", nulls).withColumn("_rows", F.col("_n"))
        for name in ("_start", "_end", "_n"):
            pos = pos.withColumn(name, F.col(name) - F.col("_nulls"))
        aggs = [F.max("_n").alias(count_name), F.max("_rows").alias(rows_name)]
    # 0-based positions: this value occupies _start-1 .. _end-1.
    lo0 = F.col("_start") - 1
    hi0 = F.col("_end") - 1
    for name, p in points.items():
        frac = _fraction(p)
        h = (F.col("_n") - 1) * frac.numerator
        k = F.call_function("div", h, F.lit(frac.denominator))
        rem = h - k * frac.denominator
        at_k = F.max(F.when((lo0 <= k) & (k <= hi0), F.col(value)))
        at_next = F.max(F.when((lo0 <= k + 1) & (k + 1 <= hi0), F.col(value)))
        rem_any = F.max(rem)
        step = (at_next - at_k) * rem_any / F.lit(frac.denominator)
        aggs.append(F.when(rem_any == 0, at_k).otherwise(at_k + step).alias(name))
    return pos.groupBy(*keys).agg(*aggs)


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per ``(group, value)``: ``rank`` (1 + rows strictly before, nulls first) and group size ``n``."""
    pos = _with_positions(_value_counts(df, keys, value, nulls=True), keys, value)
    return pos.select(*keys, value, F.col("_start").alias("rank"), F.col("_n").alias("n"))


def percent_rank_within(df: DataFrame, keys: Sequence[str], value: str, name: str = "percent_rank") -> DataFrame:
    """Adds ``(rank - 1) / (n - 1)`` within each group (0 for a lone row), ordered by value, nulls first.

    Equal to ``percent_rank()`` over the group, but ranks are computed on the
    distinct values and joined back on ``(keys, value)``: nulls match nulls.
    The ranks, few beside the rows, are held in a hash table, so rows pass unsorted.
    """
    ranks = value_ranks(df, keys, value).hint("shuffle_hash")
    cols = list(keys) + [value]
    left = df.alias("_l")
    right = ranks.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    joined = left.join(right, cond, "inner")
    pct = F.when(F.col("_r.n") > 1, (F.col("_r.rank") - 1) / (F.col("_r.n") - 1)).otherwise(F.lit(0.0))
    return joined.select("_l.*", pct.alias(name), F.col("_r.rank").alias(f"{name}_rank"), F.col("_r.n").alias(f"{name}_n"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, points: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: approximate quantiles of the non-null values (Greenwald-Khanna summaries).

    Each result is a value that occurs in the group, with rank error at most
    ``n / accuracy``.  Summaries merge map-side, so memory per group is bounded
    by the accuracy, not the group size.
    """
    names = list(points)
    arr = F.percentile_approx(F.col(value), [points[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(arr.alias("_q"))
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _band_at(bands: Column, rank: Column) -> Column:
    """The band that holds a rank, and how many values lie in lower bands; ``bands`` are sorted ``(_band, _n)``."""
    none = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(-1).cast("long").alias("band"),
                    F.lit(0).cast("long").alias("lower"))

    def step(at: Column, band: Column) -> Column:
        lower = F.when(band["_band"] == at["band"], at["lower"]).otherwise(at["seen"])
        further = F.struct((at["seen"] + band["_n"]).alias("seen"), band["_band"].alias("band"), lower.alias("lower"))
        return F.when(at["seen"] >= rank, at).otherwise(further)

    return F.aggregate(bands, none, step)


def trailing_quantiles(df: DataFrame, keys: Sequence[str], day: str, value: str, points: dict[str, float],
                       days: int, count_name: str = "num_values") -> DataFrame:
    """Per group and day: exact quantiles of the bigint ``value`` seen on the ``days`` days before it.

    For day ``d`` of a group the reference values are the group's non-null
    values on days ``d - days`` to ``d - 1`` (the day itself excluded, so a
    value is never compared with itself).  One row per group and day that has
    values of its own and at least one reference value: ``keys, day,
    count_name`` (the number of reference values) and one column per point.
    Quantile ``p`` is the value at 1-based position ``max(1, ceil(p * n))`` in
    ascending order.

    Each day is summarised by how many values lie in each band of similar size, and
    a window over the group's days adds these counts up to find the band that
    holds the position.  Only that band's distinct values are then looked up on the days
    before, so a day's values are never copied whole into every window that covers them.
    """
    src = df.filter(F.col(value).isNotNull() & F.col(day).isNotNull())
    band = F.floor(F.log2(F.greatest(F.col(value), F.lit(0)) + 1) * BANDS_PER_DOUBLING).cast("long")
    counts = _value_counts(src, [*keys, day], value, nulls=True).withColumn("_band", band)
    daily = (counts.groupBy(*keys, day, "_band").agg(F.sum("_c").alias("_n"))
             .groupBy(*keys, day).agg(F.collect_list(F.struct("_band", "_n")).alias("_bands")))
    frame = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-days, -1)
    trailing = (
        daily.select(*keys, day, F.array_sort(F.flatten(F.collect_list("_bands").over(frame))).alias("_bands"))
        .withColumn(count_name, F.aggregate("_bands", F.lit(0).cast("long"), lambda total, b: total + b["_n"]))
        .filter(F.col(count_name) > 0)
    )
    places = []
    for name, p in points.items():
        share = _fraction(p)
        up = F.col(count_name) * share.numerator + (share.denominator - 1)
        rank = F.greatest(F.call_function("div", up, F.lit(share.denominator)), F.lit(1).cast("long"))
        places.append(F.struct(F.lit(name).alias("_point"), rank.alias("_rank"), _band_at(F.col("_bands"), rank).alias("_at")))
    wanted = trailing.select(*keys, day, count_name, F.inline(F.array(*places))).select(
        *keys, day, count_name, "_point", (F.col("_rank") - F.col("_at.lower")).alias("_rank"),
        F.col("_at.band").alias("_band"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_back"))

    left, right = wanted.alias("_l"), counts.alias("_r")
    same = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    same += [F.date_sub(F.col(f"_l.{day}"), F.col("_l._back")) == F.col(f"_r.{day}"), F.col("_l._band") == F.col("_r._band")]
    target = [*keys, day, count_name, "_point", "_rank"]
    inside = left.join(right, same).select("_l.*", f"_r.{value}", "_r._c").groupBy(*target, value).agg(F.sum("_c").alias("_c"))
    running = Window.partitionBy(*target).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = inside.withColumn("_end", F.sum("_c").over(running)).filter(
        (F.col("_end") >= F.col("_rank")) & (F.col("_end") - F.col("_c") < F.col("_rank")))
    return hit.groupBy(*keys, day, count_name).agg(
        *[F.max(F.when(F.col("_point") == name, F.col(value))).alias(name) for name in points])
