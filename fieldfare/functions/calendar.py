"""Calendar fields derived from the search and departure dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lead_days(searched: str | Column, departs: str | Column) -> Column:
    """Days from the search to the departure; null if either date is null."""
    return F.datediff(_col(departs), _col(searched))


def weekday_name(day: str | Column) -> Column:
    """Full English weekday name ('Monday')."""
    return F.date_format(_col(day), "EEEE")


def month_name(day: str | Column) -> Column:
    """Full English month name ('September')."""
    return F.date_format(_col(day), "MMMM")


def derive_calendar(searched: str | Column = "search_date", departs: str | Column = "departure_date") -> dict[str, Column]:
    """Lead days, weekday, month number and month name from the two dates."""
    d = _col(departs)
    return {
        "lead_days": lead_days(searched, d),
        "dow": weekday_name(d),
        "month_num": F.month(d),
        "month_name": month_name(d),
    }


def differs(stored: str | Column, derived: str | Column) -> Column:
    """True when two values differ, a null on exactly one side counting as different."""
    return ~_col(stored).eqNullSafe(_col(derived))
