"""Reproducible random draws and per-period rates, as JVM-side column expressions.

A draw is a pure function of ``(seed, metric, key, index)``: the first 32 bits
of the MD5 of ``'<seed>:<metric>:<key>:<index>'`` divided by 2**32, in the
manner of counter-based generators.  Unlike ``rand()`` it does not depend on
how the data is partitioned, so results survive repartitioning and retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0
# Poisson draws are refused above this rate: exp(-rate) approaches underflow.


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_per_period(total: str | Column, exposure: str | Column, period: float) -> Column:
    """``total * period / exposure`` when exposure > 0, else 0; null when either input is null."""
    t, e = _col(total), _col(exposure)
    rate = F.when(e > 0, t * F.lit(period) / e).otherwise(F.lit(0.0))
    return F.when(t.isNotNull() & e.isNotNull(), rate.cast("double"))


def uniform_draw(seed: int, metric: str, key: str | Column, index: Column) -> Column:
    """A uniform number in [0, 1) keyed by seed, metric, key and index."""
    text = F.concat(F.lit(f"{seed}:{metric}:"), _col(key).cast("string"), F.lit(":"), index.cast("string"))
    top32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return top32 / F.lit(TWO_POW_32)


def bernoulli_count(rate: str | Column, key: str | Column, seed: int, metric: str, trials: int) -> Column:
    """Number of trials 1..n whose draw falls below ``rate`` (at most ``trials``); null when rate is null."""
    r = _col(rate)
    hits = F.aggregate(
        F.sequence(F.lit(1), F.lit(trials)),
        F.lit(0),
        lambda acc, g: acc + F.when(uniform_draw(seed, metric, key, g) < r, 1).otherwise(0),
    )
    return F.when(r.isNotNull(), hits)


def _poisson_upper(mean: Column) -> Column:
    return F.ceil(mean + F.sqrt(mean) * 10 + 10).cast("int")


def poisson_cdf(mean: Column) -> Column:
    """Cumulative Poisson(mean) probabilities for k = 0..K, K = mean + 10*sqrt(mean) + 10.

    Built by the recurrence log p(k) = log p(k-1) + log(mean / k), far into the tail.
    Logarithms keep the first probabilities of a large mean from vanishing.
    """
    start = F.struct((-mean).alias("log_pmf"), F.array(F.exp(-mean)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log_pmf = F.when(mean > 0, acc["log_pmf"] + F.log(mean / k)).otherwise(F.lit(float("-inf")))
        reached = F.element_at(acc["cdf"], -1) + F.exp(log_pmf)
        return F.struct(log_pmf.alias("log_pmf"), F.concat(acc["cdf"], F.array(reached)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), _poisson_upper(mean)), start, step)["cdf"]


def poisson_quantile(cdf: Column, u: Column) -> Column:
    """Smallest k whose cumulative probability in ``cdf`` reaches ``u`` (the last k if none does).

    The cumulative probabilities never decrease, so that k is the number of
    entries still below ``u``.
    """
    below = F.size(F.filter(cdf, lambda c: c < u))
    return F.least(below, F.size(cdf) - 1)


def uniform_draws(seed: int, metric: str, key: str | Column, trials: int) -> Column:
    """The draws for indexes 1..trials as one array column."""
    return F.transform(F.sequence(F.lit(1), F.lit(trials)), lambda g: uniform_draw(seed, metric, key, g))


def poisson_draw_total(cdf: str | Column, draws: str | Column) -> Column:
    """Sum of the Poisson draws read off a cumulative distribution, one per uniform draw (long).

    Pass both as columns already computed (see :func:`poisson_cdf` and
    :func:`uniform_draws`) so each is evaluated once per row; null when
    ``cdf`` is null.
    """
    c, d = _col(cdf), _col(draws)
    total = F.aggregate(d, F.lit(0).cast("long"), lambda acc, u: acc + poisson_quantile(c, u).cast("long"))
    return F.when(c.isNotNull(), total)

