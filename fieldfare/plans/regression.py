"""A linear model of economy fares on booking window, stops, weekday and refundability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.functions.buckets import LEAD5, bucket_ranges
from fieldfare.operators.regression import indicator_least_squares, level_cells
from fieldfare.sources.quotes import is_economy, unique_quotes

BASELINE_WEEKDAY = "Monday"
RESULT_SCHEMA = "term string, coefficient double"


def fare_factor_regression(spark: SparkSession, quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Coefficients of one least-squares fit of economy fare on indicator terms.

    Terms: an intercept; each five-step window but '0-7 days'; 'stops 1',
    'stops 2' and 'stops 3+' against nonstop; each departure weekday present
    but Monday; and refundability.  Rows need a fare, stops, weekday and
    refundability flag.  No rows when the terms are linearly dependent.
    """
    fare = "base_fare"
    needed = F.col(fare).isNotNull() & F.col("num_stops").isNotNull() & F.col("departure_dow").isNotNull() \
        & F.col("is_refundable").isNotNull()
    q = unique_quotes(quotes, ["days_until_flight", "num_stops", "departure_dow", "is_refundable", fare],
                      where=is_economy() & needed, copies=copies)
    levels = {
        "window": bucket_ranges("days_until_flight", LEAD5),
        "stops": F.when(F.col("num_stops") >= 3, F.lit(3)).otherwise(F.col("num_stops")),
        "dow": F.col("departure_dow"),
        "refundable": F.col("is_refundable") == 1,
    }
    cells = level_cells(q, levels, fare)
    weekdays = sorted({c["dow"] for c in cells} - {BASELINE_WEEKDAY})
    terms = [("intercept", lambda c: True)]
    terms += [(f"window {w}", lambda c, w=w: c["window"] == w) for w in LEAD5.labels[1:]]
    terms += [("stops 1", lambda c: c["stops"] == 1), ("stops 2", lambda c: c["stops"] == 2),
              ("stops 3+", lambda c: c["stops"] == 3)]
    terms += [(f"dow {d}", lambda c, d=d: c["dow"] == d) for d in weekdays]
    terms += [("refundable", lambda c: bool(c["refundable"]))]
    fitted = indicator_least_squares(cells, terms)
    return spark.createDataFrame(fitted or [], RESULT_SCHEMA)
