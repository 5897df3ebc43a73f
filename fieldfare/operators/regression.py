"""Least squares on indicator (0/1) terms, from grouped sufficient statistics.

When every term is an indicator of categorical levels, the rows that share
their levels are interchangeable for the normal equations: X'X needs only how
many rows each combination holds and X'y only the sum of the target there.  So
one grouped aggregate (partial, map-side) reduces any number of rows to one row
per level combination, and the small system is solved exactly in rational
arithmetic, which also detects exact linear dependence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cell = dict
Term = tuple[str, Callable[[Cell], bool]]


def level_cells(df: DataFrame, levels: dict[str, Column], target: str) -> list[Cell]:
    """One entry per combination of levels: the levels, the row count ``_n`` and target sum ``_sum``.

    The combinations are few (a product of small level sets), so only they reach the driver.
    """
    g = df.select(*[c.alias(k) for k, c in levels.items()], F.col(target).alias("_y")).groupBy(*levels).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_sum")
    )
    return [r.asDict() for r in g.collect()]


def _to_fraction(x) -> Fraction:
    if isinstance(x, Decimal):
        return Fraction(x)
    return Fraction(str(x)) if isinstance(x, float) else Fraction(x)


def solve_exact(a: list[list[Fraction]], b: list[Fraction]) -> list[Fraction] | None:
    """Solve ``a x = b`` by Gauss-Jordan elimination over the rationals; None if ``a`` is singular."""
    n = len(a)
    m = [row[:] + [b[i]] for i, row in enumerate(a)]
    for col in range(n):
        pivot = next((r for r in range(col, n) if m[r][col] != 0), None)
        if pivot is None:
            return None
        m[col], m[pivot] = m[pivot], m[col]
        inv = 1 / m[col][col]
        m[col] = [v * inv for v in m[col]]
        for r in range(n):
            if r != col and m[r][col] != 0:
                factor = m[r][col]
                m[r] = [v - factor * p for v, p in zip(m[r], m[col])]
    return [m[i][n] for i in range(n)]


def indicator_least_squares(cells: Sequence[Cell], terms: Sequence[Term]) -> list[tuple[str, float]] | None:
    """Coefficients minimising squared error for indicator ``terms`` over grouped ``cells``.

    Each term is ``(name, predicate)`` where the predicate says whether the
    term is 1 for a cell's levels.  Returns None when the terms are linearly
    dependent over the rows (including when there are no rows).
    """
    p = len(terms)
    xtx = [[Fraction(0)] * p for _ in range(p)]
    xty = [Fraction(0)] * p
    for cell in cells:
        n = _to_fraction(cell["_n"])
        s = _to_fraction(cell["_sum"])
        on = [i for i, (_, pred) in enumerate(terms) if pred(cell)]
        for i in on:
            xty[i] += s
            for j in on:
                xtx[i][j] += n
    solution = solve_exact(xtx, xty)
    if solution is None:
        return None
    return [(name, float(v)) for (name, _), v in zip(terms, solution)]
