"""Exact arithmetic for money, means and ratios.

Fares are ``decimal(12,2)``.  Means are taken as ``sum / count`` in decimal,
which Spark carries at 18 decimal places (``decimal(38,18)``) -- unlike
``avg``, which rounds to 6 places first and can then round a second time in
the wrong direction on very large groups.  Every output is rounded half away
from zero from that exact value.

Ratios (percentages, multiples) use an exact integral quotient instead of
decimal division, so a value that lies exactly on a rounding boundary is
rounded away from zero and one just below it never creeps over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
# Ten digits before the point, as fares of decimal(12,2) have, with all 18 places of a mean.
EXACT = "decimal(28,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(col: str | Column) -> Column:
    """Aggregate: mean of the non-null values as ``decimal(38,18)``; null when there are none."""
    c = _col(col)
    return F.when(F.count(c) > 0, F.sum(c) / F.count(c))


def narrow(col: str | Column) -> Column:
    """Cast an exact value to ``decimal(28,18)`` so further arithmetic keeps all places."""
    return _col(col).cast(EXACT)


def money(col: str | Column) -> Column:
    """Round half away from zero to cents, as ``decimal(16,2)``."""
    return F.round(_col(col), 2).cast(MONEY)


def half_away_quotient(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (long).

    Exact for integer and decimal inputs; null when ``den`` is 0 or null.
    """
    n, d = _col(num), _col(den)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def scaled_ratio(num: str | Column, den: str | Column, factor: int, places: int) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals, as double.

    For example ``scaled_ratio(part, whole, 100, 1)`` is a percentage to one
    place.  Null when ``den`` is 0 or null.
    """
    scale = factor * 10**places
    n, d = _col(num), _col(den)
    units = half_away_quotient(n * F.lit(scale), d)
    return units / F.lit(float(10**places))


def exact_scaled_ratio(num: str | Column, den: str | Column, factor: int, places: int) -> Column:
    """Like :func:`scaled_ratio` for decimal inputs (means, differences), kept exact."""
    return scaled_ratio(narrow(num), narrow(den), factor, places)


def money_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half away from zero to 2 places, as ``decimal(16,2)``."""
    cents = half_away_quotient(narrow(num) * F.lit(100), narrow(den))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def percent_of(part: str | Column, whole: str | Column, places: int = 1) -> Column:
    """``100 * part / whole`` for counts, rounded half away from zero, as double."""
    return scaled_ratio(part, whole, 100, places)
