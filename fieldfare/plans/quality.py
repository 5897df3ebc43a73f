"""Feed quality: profiling the raw quotes, checking them, and re-deriving calendar fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.calendar import derive_calendar, differs
from fieldfare.operators.profile import table_profile
from fieldfare.operators.quantiles import exact_quantiles
from fieldfare.sources.quotes import CABIN_CLASSES, unique_quotes

CHECK_NAMES = (
    "null_fare", "bad_fare", "null_search_date", "null_departure_date", "lead_mismatch", "null_airline",
    "bad_cabin", "stops_mismatch", "bad_seats",
)


def quote_checks() -> dict[str, Column]:
    """Check names, each with the condition under which a quote fails it."""
    return {
        "null_fare": F.col("base_fare").isNull(),
        "bad_fare": F.col("base_fare") <= 0,
        "null_search_date": F.col("search_date").isNull(),
        "null_departure_date": F.col("departure_date").isNull(),
        "lead_mismatch": (
            F.col("days_until_flight").isNull()
            | (F.col("days_until_flight") < 0)
            | (F.col("departure_date").isNotNull() & F.col("search_date").isNotNull()
               & (F.col("days_until_flight") != F.datediff("departure_date", "search_date")))
        ),
        "null_airline": F.col("airline_name").isNull(),
        "bad_cabin": F.col("cabin_class").isNull() | ~F.col("cabin_class").isin(*CABIN_CLASSES),
        "stops_mismatch": (
            F.col("num_stops").isNull()
            | (F.coalesce(F.col("is_nonstop") == 1, F.lit(False)) != (F.col("num_stops") == 0))
        ),
        "bad_seats": F.col("seats_remaining").isNotNull() & ~F.col("seats_remaining").between(1, 9),
    }


CHECKED_COLUMNS = [
    "base_fare", "search_date", "departure_date", "days_until_flight", "airline_name", "cabin_class",
    "num_stops", "is_nonstop", "seats_remaining",
]


def failed_checks() -> Column:
    """Sorted names of the checks a quote fails (empty when it passes them all)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in quote_checks().items()]
    return F.array_sort(F.array_compact(F.array(*names)))


def validate_quotes(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """One row per failing quote: ``quote_id`` and the sorted list of checks it fails."""
    q = unique_quotes(quotes, CHECKED_COLUMNS, copies=copies)
    return q.select("quote_id", failed_checks().alias("reasons")).filter(F.size("reasons") > 0)


def derive_calendar_fields(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Lead days, weekday and month re-derived from the dates, flagging quotes whose stored values disagree."""
    stored = ["search_date", "departure_date", "days_until_flight", "departure_dow", "departure_month",
              "departure_month_name"]
    q = unique_quotes(quotes, stored, copies=copies)
    derived = derive_calendar("search_date", "departure_date")
    q = q.select("quote_id", *stored, *[v.alias(k) for k, v in derived.items()])
    mismatch = (
        differs("days_until_flight", "lead_days")
        | differs("departure_dow", "dow")
        | differs("departure_month", "month_num")
        | differs("departure_month_name", "month_name")
    )
    return q.select(
        "quote_id", F.col("lead_days").cast("int").alias("lead_days"), "dow",
        F.col("month_num").cast("int").alias("month_num"), "month_name", mismatch.alias("calendar_mismatch"),
    )


def fare_table_profile(quotes: DataFrame) -> DataFrame:
    """Every column of the raw feed with its type and non-null count; copies are counted as rows."""
    return table_profile(quotes)


OUTLIER_FACTOR = 10
LEAST_FARES = 50


def fare_outliers(quotes: DataFrame, factor: int = OUTLIER_FACTOR, least: int = LEAST_FARES) -> DataFrame:
    """Quotes whose fare is over ``factor`` times the median of their route and cabin, or under a ``factor``-th of it.

    Returns ``quote_id, base_fare, typical_fare``.  Only groups with ``least`` fares or more are judged; a null cabin is a
    group of its own.  The median is exact and comes from counts per fare, so a busy route is not sorted row by row.
    """
    group = ["origin", "destination", "cabin_class"]
    priced = unique_quotes(quotes, [*group, "base_fare"], where=F.col("base_fare").isNotNull())
    typical = exact_quantiles(priced, group, "base_fare", {"_median": 0.5}, count_name="_n").filter(F.col("_n") >= least)
    typical = typical.select(*(F.col(c).alias(f"_{c}") for c in group), F.col("_median").cast("decimal(16,3)").alias("typical_fare"))
    same = (F.col("origin") == F.col("_origin")) & (F.col("destination") == F.col("_destination")) & F.col("cabin_class").eqNullSafe(
        F.col("_cabin_class"))
    far = (F.col("base_fare") > F.col("typical_fare") * factor) | (F.col("base_fare") * factor < F.col("typical_fare"))
    return priced.join(typical, same).filter(far).select("quote_id", "base_fare", "typical_fare")
