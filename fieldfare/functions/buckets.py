"""Bucketing and labelling columns, and the bucket schemes of the fare analyses.

Labels are plain ASCII and carry their position in the scheme separately, so
reports sort buckets in scheme order rather than as text ('8-21 days' before
'46-90 days').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class RangeScheme:
    """Inclusive ``(low, high, label)`` ranges tried in order, and a catch-all label."""

    ranges: tuple[tuple[int, int, str], ...]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(r[2] for r in self.ranges) + (self.default,)


@dataclass(frozen=True)
class ThresholdScheme:
    """``(upper_bound, label)`` pairs: the first bound not exceeded wins.

    ``null_label`` names null values; anything above the last bound is ``default``.
    """

    bounds: tuple[tuple[float, str], ...]
    default: str
    null_label: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        head = (self.null_label,) if self.null_label is not None else ()
        return head + tuple(b[1] for b in self.bounds) + (self.default,)


# Booking windows in nine steps over days_until_flight (bounds inclusive).
LEAD9 = RangeScheme(
    ranges=(
        (0, 7, "0-7 days"),
        (8, 14, "8-14 days"),
        (15, 21, "15-21 days"),
        (22, 30, "22-30 days"),
        (31, 45, "31-45 days"),
        (46, 60, "46-60 days"),
        (61, 90, "61-90 days"),
        (91, 120, "91-120 days"),
    ),
    default="121+ days",
)

# Booking windows in five steps over days_until_flight (bounds inclusive).
LEAD5 = RangeScheme(
    ranges=((0, 7, "0-7 days"), (8, 21, "8-21 days"), (22, 45, "22-45 days"), (46, 90, "46-90 days")),
    default="91+ days",
)

# Booking windows in three steps over days_until_flight (bounds inclusive).
LEAD3 = RangeScheme(ranges=((0, 21, "short notice"), (22, 60, "sweet spot")), default="far ahead")

# Time of day over departure_hour (bounds inclusive).
DAYPART = RangeScheme(
    ranges=(
        (6, 8, "early morning"),
        (9, 11, "morning"),
        (12, 14, "midday"),
        (15, 17, "afternoon"),
        (18, 20, "evening"),
    ),
    default="night",
)

# Season over departure_month.
SEASONS = {12: "winter", 1: "winter", 2: "winter", 3: "spring", 4: "spring", 5: "spring",
           6: "summer", 7: "summer", 8: "summer"}
SEASON_DEFAULT = "fall"

# Deal label over an unrounded percent rank in [0, 1].
DEAL = ThresholdScheme(bounds=((0.20, "great deal"), (0.40, "good price"), (0.70, "average")),
                       default="expensive")

# Seat availability over seats_remaining.
SEATS = ThresholdScheme(bounds=((3, "very scarce"), (6, "limited")), default="available",
                        null_label="not disclosed")

# Ticket type over is_refundable.
TICKET = {1: "refundable"}
TICKET_DEFAULT = "non-refundable"


def bucket_ranges(col: str | Column, scheme: RangeScheme) -> Column:
    """Label of the first inclusive range holding the value; anything else, null included, is the default."""
    c = _col(col)
    expr = None
    for low, high, label in scheme.ranges:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(scheme.default))


def bucket_position(label: str | Column, scheme: RangeScheme | ThresholdScheme) -> Column:
    """1-based position of a label within its scheme, for sorting reports."""
    return F.array_position(F.array(*[F.lit(x) for x in scheme.labels]), _col(label)).cast("int")


def map_values(col: str | Column, mapping: dict, default: str) -> Column:
    """Label for an exact value; any other value, null included, gets ``default``."""
    c = _col(col)
    by_label: dict[str, list] = {}
    for value, label in mapping.items():
        by_label.setdefault(label, []).append(value)
    expr = None
    for label, values in by_label.items():
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def label_thresholds(col: str | Column, scheme: ThresholdScheme) -> Column:
    """Label of the first upper bound not exceeded, with an optional label for null."""
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(scheme.null_label)) if scheme.null_label is not None else None
    for bound, label in scheme.bounds:
        cond = c <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(scheme.default))


def season_of(month: str | Column) -> Column:
    """Season of a departure month; null and out-of-range months are fall."""
    return map_values(month, SEASONS, SEASON_DEFAULT)


def ticket_type(flag: str | Column) -> Column:
    """'refundable' when the flag is 1, else 'non-refundable' (null included)."""
    return map_values(flag, TICKET, TICKET_DEFAULT)
