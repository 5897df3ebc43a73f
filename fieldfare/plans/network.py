"""Fares by carrier alliance, by hub status of the route, and by route distance.

These analyses bring in the two lookup tables.  Each first reduces the quotes
to one row per carrier code or per route (a partial aggregate holding exact
sums and counts) and only then joins the lookup table, so the join touches a
few hundred rows whatever the size of the feed, and the planner can broadcast
the small side from its measured size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.exact import money
from fieldfare.sources.quotes import is_economy, unique_quotes

MULTI_CARRIER_SEPARATOR = "||"
UNKNOWN_CARRIER = "unknown carrier"
MULTIPLE_CARRIERS = "multiple carriers"
UNALIGNED = "unaligned"

# Mean Earth radius in statute miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8

# Route distance bands in miles (upper bounds inclusive), and the label beyond the last.
DISTANCE_BANDS = ((500, "0-500 miles"), (1000, "501-1000 miles"), (2000, "1001-2000 miles"),
                  (4000, "2001-4000 miles"))
DISTANCE_DEFAULT = "4001+ miles"
UNKNOWN_DISTANCE = "unknown distance"


def _partial_fares(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact pieces of fare statistics per key, to be re-aggregated after a join."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("base_fare").alias("_sum"),
        F.count("base_fare").alias("_fares"),
        F.min("base_fare").alias("_min"),
        F.max("base_fare").alias("_max"),
    )


def _combine(df: DataFrame, keys: list[str], extra: list[Column] = ()) -> DataFrame:
    total = F.sum("_sum")
    fares = F.sum("_fares")
    return df.groupBy(*keys).agg(
        *extra,
        F.sum("_rows").alias("num_records"),
        money(F.when(fares > 0, total.cast("decimal(22,2)") / fares)).alias("avg_fare"),
        money(F.min("_min")).alias("min_fare"),
        money(F.max("_max")).alias("max_fare"),
    )


def alliance_of(code: Column, alliance: Column, known: Column) -> Column:
    """Alliance label of an itinerary's carrier code(s)."""
    return (
        F.when(code.isNull(), F.lit(UNKNOWN_CARRIER))
        .when(F.instr(code, MULTI_CARRIER_SEPARATOR) > 0, F.lit(MULTIPLE_CARRIERS))
        .when(~known, F.lit(UNKNOWN_CARRIER))
        .when(alliance.isNull(), F.lit(UNALIGNED))
        .otherwise(alliance)
    )


def fares_by_alliance(quotes: DataFrame, carriers: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per carrier alliance.

    Single-carrier itineraries take their carrier's alliance ('unaligned' when it
    has none); itineraries on several carriers form 'multiple carriers'; codes
    missing from the carrier table, and missing codes, form 'unknown carrier'.
    """
    q = unique_quotes(quotes, ["airline_code", "base_fare"], where=is_economy(), copies=copies)
    per_code = _partial_fares(q, ["airline_code"])
    dim = carriers.select(F.col("airline_code"), F.col("alliance"), F.lit(True).alias("_known"))
    joined = per_code.join(dim, "airline_code", "left")
    labelled = joined.withColumn(
        "alliance", alliance_of(F.col("airline_code"), F.col("alliance"), F.coalesce(F.col("_known"), F.lit(False)))
    )
    out = _combine(labelled, ["alliance"], [F.count(F.col("airline_code")).alias("num_carrier_codes")])
    return out.select("alliance", "num_carrier_codes", "num_records", "avg_fare", "min_fare", "max_fare").orderBy(
        F.asc_nulls_first("avg_fare"), "alliance"
    )


def _hub_label(is_hub: Column) -> Column:
    return F.when(is_hub.isNull(), F.lit("unknown")).when(is_hub, F.lit("hub")).otherwise(F.lit("non-hub"))


def hub_route_fares(quotes: DataFrame, airports: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares by whether each end of the route is a hub airport ('hub to non-hub', ...)."""
    q = unique_quotes(quotes, ["origin", "destination", "base_fare"], where=is_economy(), copies=copies)
    per_route = _partial_fares(q, ["origin", "destination"])
    hubs = airports.select("airport_code", "is_hub")
    with_ends = (
        per_route.join(hubs.withColumnRenamed("airport_code", "origin").withColumnRenamed("is_hub", "_o"), "origin", "left")
        .join(hubs.withColumnRenamed("airport_code", "destination").withColumnRenamed("is_hub", "_d"), "destination", "left")
    )
    labelled = with_ends.withColumn("route_type", F.concat(_hub_label(F.col("_o")), F.lit(" to "), _hub_label(F.col("_d"))))
    out = _combine(labelled, ["route_type"], [F.count(F.lit(1)).alias("num_routes")])
    return out.select("route_type", "num_routes", "num_records", "avg_fare", "min_fare", "max_fare").orderBy("route_type")


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in statute miles between two points given in degrees."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def distance_band(miles: Column) -> Column:
    """Band label of a route distance; routes with an unknown end are 'unknown distance'."""
    expr = F.when(miles.isNull(), F.lit(UNKNOWN_DISTANCE))
    for bound, label in DISTANCE_BANDS:
        expr = expr.when(miles <= bound, F.lit(label))
    return expr.otherwise(F.lit(DISTANCE_DEFAULT))


def fares_by_distance(quotes: DataFrame, airports: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per route-distance band, with the mean distance and the fare per 100 miles.

    ``fare_per_100_miles`` is 100 x total fare / total distance over quotes with
    a fare (a distance-weighted rate), rounded to 2 places; null where no distance is covered.
    """
    q = unique_quotes(quotes, ["origin", "destination", "base_fare"], where=is_economy(), copies=copies)
    per_route = _partial_fares(q, ["origin", "destination"])
    pos = airports.select("airport_code", "latitude", "longitude")
    o = pos.select(F.col("airport_code").alias("origin"), F.col("latitude").alias("_olat"), F.col("longitude").alias("_olon"))
    d = pos.select(F.col("airport_code").alias("destination"), F.col("latitude").alias("_dlat"),
                   F.col("longitude").alias("_dlon"))
    routes = per_route.join(o, "origin", "left").join(d, "destination", "left").withColumn(
        "_miles", great_circle_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    ).withColumn("distance_band", distance_band(F.col("_miles")))
    out = _combine(routes, ["distance_band"], [
        F.count(F.lit(1)).alias("num_routes"),
        (F.sum(F.col("_miles") * F.col("_rows")) / F.sum("_rows")).alias("_mean_miles"),
        F.try_divide(F.sum(F.col("_sum").cast("double")), F.sum(F.col("_miles") * F.col("_fares"))).alias("_per_mile"),
    ])
    order = F.array_position(F.array(*[F.lit(b[1]) for b in DISTANCE_BANDS], F.lit(DISTANCE_DEFAULT),
                                     F.lit(UNKNOWN_DISTANCE)), F.col("distance_band"))
    return out.select(
        "distance_band", "num_routes", "num_records", "avg_fare",
        F.round("_mean_miles", 1).alias("mean_distance_miles"),
        F.round(F.col("_per_mile") * 100, 2).alias("fare_per_100_miles"),
    ).orderBy(order)
