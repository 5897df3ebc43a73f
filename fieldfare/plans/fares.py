"""The thirty fare statements: how fares move with lead time, calendar, carrier, cabin and seats.

Every function takes the quote feed and returns one result table.  With
``copies=True`` (the default) the input may hold re-delivered copies and each
quote is counted once; pass ``copies=False`` for the loaded, de-duplicated
fares table to skip that shuffle.

Conventions shared by all statements:

* "economy" means ``cabin_class`` exactly 'economy'; a null cabin is not economy;
* a null grouping value is its own group;
* row counts include null fares, while means, minima and maxima skip them;
* money is the exact decimal value rounded half away from zero to cents
  (``decimal(16,2)``), percentages are rounded half away from zero to one
  place (``double``);
* results are small, so each is returned sorted in its reading order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldfare.functions.buckets import (
    DAYPART,
    DEAL,
    LEAD3,
    LEAD5,
    LEAD9,
    SEATS,
    bucket_position,
    bucket_ranges,
    label_thresholds,
    season_of,
    ticket_type,
)
from fieldfare.functions.exact import (
    exact_mean,
    exact_scaled_ratio,
    half_away_quotient,
    money,
    money_ratio,
    narrow,
    percent_of,
)
from fieldfare.operators.aggregates import arg_min_by, conditional_mean, count_nulls
from fieldfare.operators.quantiles import band_means, exact_quantiles, percent_rank_within, trailing_quantiles
from fieldfare.operators.windows import deviation_from_mean, mean_of_means, rank_within, rolling_mean
from fieldfare.sources.quotes import is_economy, route_label, unique_quotes

FARE = "base_fare"
DAYS = "days_until_flight"
LAST_MINUTE = LEAD5.ranges[0][2]


def _quotes(quotes: DataFrame, columns: list[str], economy: bool, copies: bool, where: Column | None = None) -> DataFrame:
    cond = is_economy() if economy else None
    if where is not None:
        cond = where if cond is None else cond & where
    return unique_quotes(quotes, columns, where=cond, copies=copies)


def _with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", route_label())


def _fare_stats(prefix: str = "") -> list[Column]:
    return [
        money(exact_mean(FARE)).alias(f"{prefix}avg_fare"),
        money(F.min(FARE)).alias(f"{prefix}min_fare"),
        money(F.max(FARE)).alias(f"{prefix}max_fare"),
    ]


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


# 0. Data exploration and quality


def fare_overview(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Size, date spans and fare range of all quotes; exactly one row."""
    q = _quotes(quotes, ["search_date", "departure_date", FARE], economy=False, copies=copies)
    return q.agg(
        _count("total_records"),
        F.min("search_date").alias("earliest_search"),
        F.max("search_date").alias("latest_search"),
        F.min("departure_date").alias("earliest_departure"),
        F.max("departure_date").alias("latest_departure"),
        money(F.min(FARE)).alias("min_fare"),
        money(F.max(FARE)).alias("max_fare"),
        money(exact_mean(FARE)).alias("avg_fare"),
    )


def cabin_mix(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Volume, share of all quotes and fares per cabin class, cheapest first."""
    q = _quotes(quotes, ["cabin_class", FARE], economy=False, copies=copies)
    g = q.groupBy("cabin_class").agg(_count("num_records"), *_fare_stats())
    total = F.sum("num_records").over(Window.partitionBy())
    return g.select(
        "cabin_class", "num_records", percent_of(F.col("num_records"), total).alias("pct_of_total"),
        "avg_fare", "min_fare", "max_fare",
    ).orderBy(F.asc_nulls_first("avg_fare"), F.asc_nulls_first("cabin_class"))


def route_coverage(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Volume and mean fare per airport pair and city pair, cheapest first."""
    q = _quotes(quotes, ["origin", "destination", "origin_city", "destination_city", FARE], economy=False, copies=copies)
    q = q.select(
        route_label().alias("route"),
        route_label("origin_city", "destination_city").alias("route_cities"),
        FARE,
    )
    return (
        q.groupBy("route", "route_cities")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy(F.asc_nulls_first("avg_fare"), "route", F.asc_nulls_first("route_cities"))
    )


def fare_null_audit(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Quotes missing a fare, either date, the lead days or the airline; exactly one row."""
    cols = {
        "null_fares": FARE,
        "null_dep_dates": "departure_date",
        "null_search_dates": "search_date",
        "null_days_ahead": DAYS,
        "null_airline": "airline_name",
    }
    q = _quotes(quotes, list(cols.values()), economy=False, copies=copies)
    return count_nulls(q, cols)


# 1. Advance booking window


def _by_window(q: DataFrame, scheme, name: str) -> DataFrame:
    return q.withColumn(name, bucket_ranges(DAYS, scheme))


def fares_by_lead_time(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Headline: economy fares per nine-step booking window, in window order."""
    q = _by_window(_quotes(quotes, [DAYS, FARE], economy=True, copies=copies), LEAD9, "booking_window")
    return (
        q.groupBy("booking_window")
        .agg(_count("num_flights"), *_fare_stats())
        .orderBy(bucket_position("booking_window", LEAD9))
    )


# Percentile bands: rows numbered within 24-26%, 49-51% and 74-76% of the window.
PERCENTILE_BANDS = {"p25_fare": (24, 26), "p50_fare": (49, 51), "p75_fare": (74, 76)}


def lead_time_percentiles(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Banded quartile fares of economy quotes per five-step booking window."""
    q = _by_window(_quotes(quotes, [DAYS, FARE], economy=True, copies=copies), LEAD5, "window_bucket")
    b = band_means(q.select("window_bucket", FARE), ["window_bucket"], FARE, PERCENTILE_BANDS,
                   count_name="num_records", mean_name="avg_fare")
    return b.select(
        "window_bucket",
        F.col("num_records").cast("long").alias("num_records"),
        money("avg_fare").alias("avg_fare"),
        *[money(name).alias(name) for name in PERCENTILE_BANDS],
    ).orderBy(bucket_position("window_bucket", LEAD5))


def route_lead_time(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare per route and five-step booking window."""
    q = _quotes(quotes, ["origin", "destination", DAYS, FARE], economy=True, copies=copies)
    q = q.select(route_label().alias("route"), bucket_ranges(DAYS, LEAD5).alias("booking_window"), FARE)
    return (
        q.groupBy("route", "booking_window")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy("route", bucket_position("booking_window", LEAD5))
    )


def lead_time_savings(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """How much cheaper each five-step window is than booking within a week, economy.

    Works on the rounded window means.  No rows when nobody booked within a week.
    """
    q = _by_window(_quotes(quotes, [DAYS, FARE], economy=True, copies=copies), LEAD5, "booking_window")
    g = q.groupBy("booking_window").agg(money(exact_mean(FARE)).alias("avg_fare"))
    everything = Window.partitionBy()
    is_last = F.col("booking_window") == F.lit(LAST_MINUTE)
    g = g.withColumn("_has_last", F.max(is_last).over(everything)).withColumn(
        "last_minute_avg", F.max(F.when(is_last, F.col("avg_fare"))).over(everything)
    )
    savings = (F.col("last_minute_avg") - F.col("avg_fare")).cast("decimal(16,2)")
    return (
        g.filter(F.col("_has_last"))
        .select(
            "booking_window",
            "avg_fare",
            "last_minute_avg",
            savings.alias("savings_vs_last_minute"),
            exact_scaled_ratio(savings, F.col("last_minute_avg"), 100, 1).alias("pct_cheaper"),
        )
        .orderBy(bucket_position("booking_window", LEAD5))
    )


# 2. Day of week


def fares_by_weekday(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per departure weekday and the gap to the plain mean of weekday means."""
    q = _quotes(quotes, ["departure_dow", FARE], economy=True, copies=copies)
    g = q.groupBy("departure_dow").agg(_count("num_flights"), exact_mean(FARE).alias("_m"), *_fare_stats())
    return g.select(
        F.col("departure_dow").alias("day_of_week"),
        "num_flights", "avg_fare", "min_fare", "max_fare",
        money(deviation_from_mean("_m")).alias("diff_from_weekly_avg"),
    ).orderBy(F.asc_nulls_first("avg_fare"), F.asc_nulls_first("day_of_week"))


def route_weekday_rank(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Departure weekdays ranked within each route by exact economy mean fare (null mean ranks first)."""
    q = _quotes(quotes, ["origin", "destination", "departure_dow", FARE], economy=True, copies=copies)
    g = q.select(route_label().alias("route"), "departure_dow", FARE).groupBy("route", "departure_dow").agg(
        exact_mean(FARE).alias("_m")
    )
    return g.select(
        "route", "departure_dow", money("_m").alias("avg_fare"),
        rank_within(["route"], [F.asc_nulls_first("_m")]).alias("price_rank"),
    ).orderBy("route", "price_rank", F.asc_nulls_first("departure_dow"))


def weekday_lead_time_grid(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare per departure weekday and five-step window, in long form."""
    q = _quotes(quotes, ["departure_dow", DAYS, FARE], economy=True, copies=copies)
    q = q.select("departure_dow", bucket_ranges(DAYS, LEAD5).alias("booking_window"), FARE)
    return (
        q.groupBy("departure_dow", "booking_window")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy(F.asc_nulls_first("departure_dow"), bucket_position("booking_window", LEAD5))
    )


# 3. Month and season


def fares_by_month(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per departure month (years pooled) against the plain mean of month means."""
    q = _quotes(quotes, ["departure_month", "departure_month_name", FARE], economy=True, copies=copies)
    g = q.groupBy("departure_month", "departure_month_name").agg(_count("num_flights"), exact_mean(FARE).alias("_m"))
    annual = mean_of_means("_m")
    gap = narrow("_m") - narrow(annual)
    return g.select(
        F.col("departure_month").alias("month_num"),
        F.col("departure_month_name").alias("month"),
        "num_flights",
        money("_m").alias("avg_fare"),
        money(gap).alias("diff_from_annual_avg"),
        exact_scaled_ratio(gap, annual, 100, 1).alias("pct_vs_annual_avg"),
    ).orderBy(F.asc_nulls_first("month_num"), F.asc_nulls_first("month"))


def route_month_rank(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Departure months ranked within each route by exact economy mean fare (null mean ranks first)."""
    q = _quotes(quotes, ["origin", "destination", "departure_month", "departure_month_name", FARE],
                economy=True, copies=copies)
    g = q.select(route_label().alias("route"), "departure_month", "departure_month_name", FARE).groupBy(
        "route", "departure_month_name", "departure_month"
    ).agg(exact_mean(FARE).alias("_m"))
    return g.select(
        "route",
        F.col("departure_month_name").alias("month"),
        money("_m").alias("avg_fare"),
        rank_within(["route"], [F.asc_nulls_first("_m")]).alias("cheapest_month_rank"),
        "departure_month",
    ).orderBy("route", F.asc_nulls_first("departure_month"), F.asc_nulls_first("month")).drop("departure_month")


def fares_by_season(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per departure season (a null month counts as fall), cheapest first."""
    q = _quotes(quotes, ["departure_month", FARE], economy=True, copies=copies)
    q = q.select(season_of("departure_month").alias("season"), FARE)
    return (
        q.groupBy("season")
        .agg(_count("num_flights"), money(exact_mean(FARE)).alias("avg_fare"), money(F.min(FARE)).alias("min_fare"))
        .orderBy(F.asc_nulls_first("avg_fare"), "season")
    )


# 4. Airline and stops


def fares_by_airline(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy fares per airline, with its nonstop and connecting means, cheapest first."""
    q = _quotes(quotes, ["airline_name", "is_nonstop", FARE], economy=True, copies=copies)
    return (
        q.groupBy("airline_name")
        .agg(
            _count("num_records"),
            *_fare_stats(),
            money(conditional_mean(FARE, F.col("is_nonstop") == 1)).alias("avg_nonstop_fare"),
            money(conditional_mean(FARE, F.col("is_nonstop") == 0)).alias("avg_connecting_fare"),
        )
        .orderBy(F.asc_nulls_first("avg_fare"), F.asc_nulls_first("airline_name"))
    )


def nonstop_premium(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per airline with both kinds, how much more economy nonstop fares cost than connecting ones."""
    q = _quotes(quotes, ["airline_name", "is_nonstop", FARE], economy=True, copies=copies)
    g = q.groupBy("airline_name").agg(
        conditional_mean(FARE, F.col("is_nonstop") == 1).alias("_n"),
        conditional_mean(FARE, F.col("is_nonstop") == 0).alias("_k"),
    ).filter(F.col("_n").isNotNull() & F.col("_k").isNotNull())
    gap = narrow("_n") - narrow("_k")
    return g.select(
        "airline_name",
        money("_n").alias("avg_nonstop"),
        money("_k").alias("avg_connecting"),
        money(gap).alias("nonstop_premium"),
        exact_scaled_ratio(gap, F.col("_k"), 100, 1).alias("nonstop_pct_more_expensive"),
    ).orderBy(F.desc("nonstop_premium"), F.asc_nulls_first("airline_name"))


def airline_lead_time(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare per airline and three-step booking window."""
    q = _quotes(quotes, ["airline_name", DAYS, FARE], economy=True, copies=copies)
    q = q.select("airline_name", bucket_ranges(DAYS, LEAD3).alias("booking_window"), FARE)
    return (
        q.groupBy("airline_name", "booking_window")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy(F.asc_nulls_first("airline_name"), bucket_position("booking_window", LEAD3))
    )


# 5. Time of day


def fares_by_hour(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare per departure hour, tagged with its time of day."""
    q = _quotes(quotes, ["departure_hour", FARE], economy=True, copies=copies)
    g = q.groupBy("departure_hour").agg(_count("num_flights"), money(exact_mean(FARE)).alias("avg_fare"))
    return g.select(
        "departure_hour", bucket_ranges("departure_hour", DAYPART).alias("time_of_day"), "num_flights", "avg_fare"
    ).orderBy(F.asc_nulls_first("departure_hour"))


def daypart_rank(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Times of day ranked by exact economy mean fare (null mean ranks first)."""
    q = _quotes(quotes, ["departure_hour", FARE], economy=True, copies=copies)
    q = q.select(bucket_ranges("departure_hour", DAYPART).alias("time_of_day"), FARE)
    g = q.groupBy("time_of_day").agg(_count("num_flights"), exact_mean(FARE).alias("_m"))
    return g.select(
        "time_of_day", "num_flights", money("_m").alias("avg_fare"),
        rank_within([], [F.asc_nulls_first("_m")]).alias("price_rank"),
    ).orderBy("price_rank", "time_of_day")


# 6. Cabin and stops


def cabin_stops_grid(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Fares per cabin class and number of stops, all cabins."""
    q = _quotes(quotes, ["cabin_class", "num_stops", FARE], economy=False, copies=copies)
    return (
        q.groupBy("cabin_class", "num_stops")
        .agg(_count("num_records"), *_fare_stats())
        .orderBy(F.asc_nulls_first("cabin_class"), F.asc_nulls_first("num_stops"))
    )


def business_premium(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per route with both cabins, business mean fare against economy mean fare."""
    q = _quotes(quotes, ["origin", "destination", "cabin_class", FARE], economy=False, copies=copies,
                where=F.col("cabin_class").isin("economy", "business"))
    g = q.select(route_label().alias("route"), "cabin_class", FARE).groupBy("route").agg(
        conditional_mean(FARE, F.col("cabin_class") == "economy").alias("_ec"),
        conditional_mean(FARE, F.col("cabin_class") == "business").alias("_bu"),
    ).filter(F.col("_ec").isNotNull() & F.col("_bu").isNotNull())
    return g.select(
        "route",
        money("_ec").alias("economy_avg"),
        money("_bu").alias("business_avg"),
        money(narrow("_bu") - narrow("_ec")).alias("business_premium"),
        money_ratio("_bu", "_ec").alias("business_multiple"),
    ).orderBy(F.desc_nulls_last("business_multiple"), "route")


def stop_cost(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare per stop count against the fewest-stops group (a null count comes first)."""
    q = _quotes(quotes, ["num_stops", FARE], economy=True, copies=copies)
    g = q.groupBy("num_stops").agg(_count("num_records"), exact_mean(FARE).alias("_m"))
    whole = Window.orderBy(F.asc_nulls_first("num_stops")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    baseline = F.first("_m").over(whole)
    return g.select(
        "num_stops", "num_records", money("_m").alias("avg_fare"),
        money(narrow("_m") - narrow(baseline)).alias("extra_cost_vs_nonstop"),
    ).orderBy(F.asc_nulls_first("num_stops"))


# 7. Trends, deals and volatility


def route_rolling_fare(quotes: DataFrame, copies: bool = True, rows: int = 7) -> DataFrame:
    """Per route, the daily economy mean and its trailing mean over ``rows`` rows (not days)."""
    q = _quotes(quotes, ["origin", "destination", "search_date", FARE], economy=True, copies=copies)
    g = q.select(route_label().alias("route"), "search_date", FARE).groupBy("route", "search_date").agg(
        money(exact_mean(FARE)).alias("daily_avg_fare")
    )
    trailing = rolling_mean("daily_avg_fare", ["route"], [F.asc_nulls_first("search_date")], rows)
    return g.select("route", "search_date", "daily_avg_fare", money(trailing).alias("rolling_7day_avg")).orderBy(
        "route", F.asc_nulls_first("search_date")
    )


def deal_labels(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Every quote's percent rank by fare within its route and cabin, and its deal label.

    One row per quote, so the result is left unsorted.  Ranks come from the
    distinct fares of each route and cabin and are joined back, which keeps a
    hot route from being sorted row by row in a single task.
    """
    cols = ["origin", "destination", "cabin_class", "departure_date", "airline_name", FARE]
    q = _quotes(quotes, cols, economy=False, copies=copies)
    ranked = percent_rank_within(q, ["origin", "destination", "cabin_class"], FARE, name="_p")
    r1 = F.col("_p_rank") - 1
    n1 = F.col("_p_n") - 1
    # Labels compare the unrounded rank (r - 1) / (n - 1) in integers.
    label = F.when(n1 == 0, F.lit(DEAL.bounds[0][1]))
    for bound, name in DEAL.bounds:
        tenths = int(round(bound * 10))
        label = label.when(r1 * 10 <= n1 * tenths, F.lit(name))
    label = label.otherwise(F.lit(DEAL.default))
    percentile = F.when(n1 == 0, F.lit(0.0)).otherwise(half_away_quotient(r1 * 1000, n1) / F.lit(10.0))
    return ranked.select(
        "quote_id", route_label().alias("route"), "cabin_class", "departure_date", "airline_name", FARE,
        percentile.alias("price_percentile"), label.alias("price_label"),
    )


def daily_cheapest_fare(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Lowest economy fare and its airline per search date and route (ties: smallest airline name)."""
    q = _quotes(quotes, ["search_date", "origin", "destination", "airline_name", FARE], economy=True, copies=copies)
    q = q.select("search_date", route_label().alias("route"), "airline_name", FARE)
    best = arg_min_by(q, ["search_date", "route"], FARE, ["airline_name"], value_name="cheapest_fare")
    return best.select(
        "search_date", "route", F.lit("economy").alias("cabin_class"), "cheapest_fare", "airline_name"
    ).orderBy(F.asc_nulls_first("search_date"), "route")


def route_volatility(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per route, the economy fare range and that range as a percentage of the exact mean."""
    q = _quotes(quotes, ["origin", "destination", FARE], economy=True, copies=copies)
    g = q.select(route_label().alias("route"), FARE).groupBy("route").agg(
        _count("num_records"), exact_mean(FARE).alias("_m"), F.min(FARE).alias("_lo"), F.max(FARE).alias("_hi")
    )
    spread = F.col("_hi") - F.col("_lo")
    return g.select(
        "route", "num_records", money("_m").alias("avg_fare"), money("_lo").alias("min_fare"),
        money("_hi").alias("max_fare"), money(spread).alias("fare_range"),
        exact_scaled_ratio(spread, F.col("_m"), 100, 1).alias("volatility_pct"),
    ).orderBy(F.desc_nulls_last("volatility_pct"), "route")


# 8. Refundability and seats


def refundable_fares(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Mean fare per cabin class and ticket type, all cabins."""
    q = _quotes(quotes, ["cabin_class", "is_refundable", FARE], economy=False, copies=copies)
    q = q.select("cabin_class", ticket_type("is_refundable").alias("ticket_type"), FARE)
    return (
        q.groupBy("cabin_class", "ticket_type")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy(F.asc_nulls_first("cabin_class"), "ticket_type")
    )


def seat_scarcity(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy mean fare by how many seats remain, dearest first."""
    q = _quotes(quotes, ["seats_remaining", FARE], economy=True, copies=copies)
    q = q.select(label_thresholds("seats_remaining", SEATS).alias("seat_availability"), FARE)
    return (
        q.groupBy("seat_availability")
        .agg(_count("num_records"), money(exact_mean(FARE)).alias("avg_fare"))
        .orderBy(F.desc_nulls_last("avg_fare"), "seat_availability")
    )


# 9. Recommendations

MIN_CELL_SUPPORT = 50


def best_booking_windows(quotes: DataFrame, copies: bool = True, min_support: int = MIN_CELL_SUPPORT,
                         keep: int = 2) -> DataFrame:
    """Per route, the cheapest well-supported economy booking windows (rank <= 2 by rounded mean).

    A window whose quotes all lack a fare has no mean and ranks first.
    """
    q = _quotes(quotes, ["origin", "destination", DAYS, FARE], economy=True, copies=copies)
    q = q.select(route_label().alias("route"), bucket_ranges(DAYS, LEAD5).alias("optimal_booking_window"), FARE)
    g = (
        q.groupBy("route", "optimal_booking_window")
        .agg(_count("_n"), money(exact_mean(FARE)).alias("expected_avg_fare"))
        .filter(F.col("_n") >= min_support)
    )
    ranked = g.withColumn("cheapness_rank", rank_within(["route"], [F.asc_nulls_first("expected_avg_fare")]))
    return ranked.filter(F.col("cheapness_rank") <= keep).select(
        "route", "optimal_booking_window", "expected_avg_fare", "cheapness_rank"
    ).orderBy("route", "cheapness_rank", "optimal_booking_window")


def _summary_factors() -> Column:
    """The six booking factors of a quote as ``(factor, level)`` pairs."""
    return F.array(
        F.struct(F.lit("booking window").alias("factor"), bucket_ranges(DAYS, LEAD5).alias("level")),
        F.struct(F.lit("weekday").alias("factor"), F.col("departure_dow").alias("level")),
        F.struct(F.lit("month").alias("factor"), F.col("departure_month_name").alias("level")),
        F.struct(F.lit("time of day").alias("factor"), bucket_ranges("departure_hour", DAYPART).alias("level")),
        F.struct(F.lit("stops").alias("factor"), F.col("num_stops").cast("string").alias("level")),
        F.struct(F.lit("airline").alias("factor"), F.col("airline_name").alias("level")),
    )


SUMMARY_FACTORS = ("booking window", "weekday", "month", "time of day", "stops", "airline")


def booking_summary(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """For six factors, the cheapest level of economy fares and the spread of level means.

    One scan: each quote contributes one ``(factor, level)`` pair per factor,
    aggregated map-side before the shuffle.
    """
    cols = [DAYS, "departure_dow", "departure_month_name", "departure_hour", "num_stops", "airline_name", FARE]
    q = _quotes(quotes, cols, economy=True, copies=copies)
    pairs = q.select(F.inline(_summary_factors()), FARE)
    levels = (
        pairs.filter(F.col("level").isNotNull())
        .groupBy("factor", "level")
        .agg(exact_mean(FARE).alias("_m"))
        .filter(F.col("_m").isNotNull())
    )
    per_factor = levels.groupBy("factor").agg(
        F.min(F.struct(F.col("_m"), F.col("level"))).alias("_best"),
        F.max("_m").alias("_top"),
    )
    insight = F.concat(
        F.lit("mean "), money("_best._m").cast("string"), F.lit(", highest "), money("_top").cast("string")
    )
    order = F.array_position(F.array(*[F.lit(f) for f in SUMMARY_FACTORS]), F.col("factor"))
    return per_factor.select(
        "factor", F.col("_best.level").alias("optimal_value"), insight.alias("insight")
    ).orderBy(order)


# Further fare analyses built from the same operators


def median_fare_by_lead_time(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Economy median fare per nine-step booking window (exact; mean of the middle two when even)."""
    q = _by_window(_quotes(quotes, [DAYS, FARE], economy=True, copies=copies), LEAD9, "booking_window")
    medians = exact_quantiles(q, ["booking_window"], FARE, {"_median": 0.5}, count_name="_k", rows_name="num_flights")
    return (
        medians.select("booking_window", "num_flights", money("_median").alias("median_fare"))
        .orderBy(bucket_position("booking_window", LEAD9))
    )


def cheapest_lead_day_per_departure(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per route and departure day, the lowest economy fare seen and how many days ahead it was seen."""
    q = _quotes(quotes, ["origin", "destination", "departure_date", DAYS, FARE], economy=True, copies=copies,
                where=F.col(FARE).isNotNull() & F.col("departure_date").isNotNull() & F.col(DAYS).isNotNull())
    q = q.select(route_label().alias("route"), "departure_date", DAYS, FARE)
    g = q.groupBy("route", "departure_date").agg(
        _count("num_quotes"),
        F.min(F.struct(F.col(FARE), F.col(DAYS))).alias("_best"),
        F.max(DAYS).alias("max_lead_days"),
    )
    return g.select(
        "route", "departure_date", "num_quotes", F.col("_best").getField(FARE).alias("min_fare"),
        F.col("_best").getField(DAYS).alias("best_lead_days"), "max_lead_days",
    ).orderBy("route", "departure_date")


def route_lead_time_savings(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per route, how much cheaper each economy window is than that route's within-a-week mean."""
    q = _quotes(quotes, ["origin", "destination", DAYS, FARE], economy=True, copies=copies)
    q = q.select(route_label().alias("route"), bucket_ranges(DAYS, LEAD5).alias("booking_window"), FARE)
    g = q.groupBy("route", "booking_window").agg(money(exact_mean(FARE)).alias("avg_fare"))
    per_route = Window.partitionBy("route")
    g = g.withColumn(
        "last_minute_avg", F.max(F.when(F.col("booking_window") == LAST_MINUTE, F.col("avg_fare"))).over(per_route)
    ).filter(F.col("last_minute_avg").isNotNull())
    savings = (F.col("last_minute_avg") - F.col("avg_fare")).cast("decimal(16,2)")
    return g.select(
        "route", "booking_window", "avg_fare", "last_minute_avg", savings.alias("savings_vs_last_minute"),
        exact_scaled_ratio(savings, F.col("last_minute_avg"), 100, 1).alias("pct_cheaper"),
    ).orderBy("route", bucket_position("booking_window", LEAD5))


def route_fare_trajectory(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per route and earlier booking window: how the same departures' cheapest fare compares to the last week.

    For every route and departure day, the cheapest economy fare is taken in each
    five-step window (quotes with a fare, a departure day and a lead time of 0 or
    more days).  A departure counts for a window when it has a cheapest fare in
    that window and a positive one in '0-7 days'.  Per ``(route, window)``:
    ``num_departures``; ``avg_fare_ratio``, the mean over those departures of the
    window's cheapest fare divided by the last week's, rounded half away from
    zero to 3 places; ``pct_below_last_week``, the share of them whose window
    fare was strictly lower.  A ratio under 1 means booking that early paid off
    for the same flights, which a comparison of window means cannot show.

    One grouped pass per ``(route, departure day)`` folds every window into one
    row (partial aggregates, so a busy route spreads over its departure days);
    the rows are then unstacked and grouped per ``(route, window)``.
    """
    q = _quotes(quotes, ["origin", "destination", "departure_date", DAYS, FARE], economy=True, copies=copies,
                where=F.col(FARE).isNotNull() & F.col("departure_date").isNotNull() & (F.col(DAYS) >= 0))
    windows = list(LEAD5.labels)
    last = windows.index(LAST_MINUTE)
    window = bucket_ranges(DAYS, LEAD5)
    per_departure = q.groupBy(route_label().alias("route"), "departure_date").agg(
        *[F.min(F.when(window == w, F.col(FARE))).alias(f"_m{i}") for i, w in enumerate(windows)]
    ).filter(F.col(f"_m{last}") > 0)
    earlier = F.array(*[
        F.struct(F.lit(w).alias("booking_window"), F.col(f"_m{i}").alias("_min"))
        for i, w in enumerate(windows) if i != last
    ])
    stacked = per_departure.select("route", F.col(f"_m{last}").alias("_last"), F.inline(earlier)).filter(
        F.col("_min").isNotNull()
    )
    g = stacked.groupBy("route", "booking_window").agg(
        _count("num_departures"),
        exact_mean(F.col("_min") / F.col("_last")).alias("_ratio"),
        F.count(F.when(F.col("_min") < F.col("_last"), F.lit(1))).alias("_below"),
    )
    return g.select(
        "route", "booking_window", "num_departures",
        F.round("_ratio", 3).cast("decimal(10,3)").alias("avg_fare_ratio"),
        percent_of("_below", "num_departures").alias("pct_below_last_week"),
    ).orderBy("route", bucket_position("booking_window", LEAD5))


# Fare drop alerts: a quote is flagged when it is priced below this share of the
# same route and cabin's fares over the preceding search days.
ALERT_POINT = 0.2
ALERT_LOOKBACK_DAYS = 30
ALERT_MIN_REFERENCE = 20


def fare_reference_lows(quotes: DataFrame, copies: bool = True, point: float = ALERT_POINT,
                        lookback_days: int = ALERT_LOOKBACK_DAYS) -> DataFrame:
    """Per route, cabin and search day: the low end of the fares of the preceding search days.

    The reference of a day is the fares of that route and cabin on the
    ``lookback_days`` search days before it, the day itself excluded (quotes
    with a fare, a search day and a cabin; each quote once).  Columns:
    ``origin, destination, cabin_class, search_date, reference_quotes`` (exact)
    and ``reference_fare``, the exact nearest-rank ``point`` quantile
    (see :func:`fieldfare.operators.quantiles.trailing_quantiles`).
    """
    keys = ["origin", "destination", "cabin_class"]
    q = _quotes(quotes, [*keys, "search_date", FARE], economy=False, copies=copies,
                where=F.col(FARE).isNotNull() & F.col("search_date").isNotNull() & F.col("cabin_class").isNotNull())
    cents = q.select(*keys, "search_date", (F.col(FARE) * 100).cast("long").alias("_cents"))
    lows = trailing_quantiles(cents, keys, "search_date", "_cents", {"_ref": point}, lookback_days,
                              count_name="reference_quotes")
    return lows.select(*keys, "search_date", "reference_quotes",
                       (F.col("_ref").cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("reference_fare"))


def fare_drop_alerts(quotes: DataFrame, copies: bool = True, point: float = ALERT_POINT,
                     lookback_days: int = ALERT_LOOKBACK_DAYS, min_reference: int = ALERT_MIN_REFERENCE) -> DataFrame:
    """Quotes priced below the recent low end of their route and cabin: one row per flagged quote.

    A quote with a fare, a search day and a cabin is flagged when its fare is
    strictly below its day's ``reference_fare`` from :func:`fare_reference_lows`
    (the 20th percentile of the same route and cabin over the 30 search days
    before, by default) and that reference holds at least ``min_reference``
    quotes.  ``pct_below_reference`` = 100 x (reference - fare) / reference,
    rounded half away from zero to 1 place (null for a zero reference).  Each
    quote counts once.

    The result is a feed of alerts, as large as the flagged quotes, so it is
    not sorted.  Quotes meet the references (one row per route, cabin and day)
    in one equi-join on those keys.
    """
    keys = ["origin", "destination", "cabin_class", "search_date"]
    q = _quotes(quotes, [*keys, "departure_date", "airline_name", FARE], economy=False, copies=copies,
                where=F.col(FARE).isNotNull() & F.col("search_date").isNotNull() & F.col("cabin_class").isNotNull())
    # The quotes are unique already, so the references need not collapse copies again.
    lows = fare_reference_lows(q, False, point, lookback_days).filter(F.col("reference_quotes") >= min_reference)
    flagged = q.join(lows, keys).filter(F.col(FARE) < F.col("reference_fare"))
    gap = F.col("reference_fare") - F.col(FARE)
    return flagged.select(
        "quote_id", route_label().alias("route"), "cabin_class", "search_date", "departure_date", "airline_name",
        FARE, "reference_fare", "reference_quotes",
        exact_scaled_ratio(gap, F.col("reference_fare"), 100, 1).alias("pct_below_reference"),
    )


QUARTILES = {"q1_fare": 0.25, "median_fare": 0.5, "q3_fare": 0.75}


def route_cabin_fare_quartiles(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Exact interpolated quartiles of fares per route and cabin class."""
    q = _quotes(quotes, ["origin", "destination", "cabin_class", FARE], economy=False, copies=copies,
                where=F.col(FARE).isNotNull() & F.col("cabin_class").isNotNull())
    q = q.select(route_label().alias("route"), "cabin_class", FARE)
    out = exact_quantiles(q, ["route", "cabin_class"], FARE, QUARTILES, count_name="num_fares")
    return out.select(
        "route", "cabin_class", F.col("num_fares").cast("long").alias("num_fares"),
        *[money(c).alias(c) for c in QUARTILES],
    ).orderBy("route", "cabin_class")


def airline_route_share(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Each airline's share of the quotes on each route, all cabins."""
    q = _quotes(quotes, ["origin", "destination", "airline_name"], economy=False, copies=copies)
    g = q.select(route_label().alias("route"), "airline_name").groupBy("route", "airline_name").agg(
        _count("num_records")
    )
    route_total = F.sum("num_records").over(Window.partitionBy("route"))
    return g.select(
        "route", "airline_name", "num_records", percent_of(F.col("num_records"), route_total).alias("pct_of_route")
    ).orderBy("route", F.desc("num_records"), F.asc_nulls_first("airline_name"))


LATE_AFTER_MICROS = 24 * 3600 * 1_000_000
MICROS_PER_HOUR = 3600 * 1_000_000


def quote_arrival_lag(quotes: DataFrame, copies: bool = True) -> DataFrame:
    """Per search day, how many quotes reached the feed more than a day after they were observed."""
    q = _quotes(quotes, ["search_date", "observed_at", "received_at"], economy=False, copies=copies)
    lag = F.unix_micros("received_at") - F.unix_micros("observed_at")
    g = q.select("search_date", lag.alias("_lag")).groupBy("search_date").agg(
        _count("num_quotes"),
        F.count_if(F.col("_lag") > LATE_AFTER_MICROS).alias("late_quotes"),
        F.max("_lag").alias("_max_lag"),
    )
    return g.select(
        "search_date", "num_quotes", "late_quotes",
        percent_of(F.col("late_quotes"), F.col("num_quotes")).alias("pct_late"),
        (half_away_quotient(F.col("_max_lag") * 100, F.lit(MICROS_PER_HOUR)) / F.lit(100.0)).alias("max_lag_hours"),
    ).orderBy(F.asc_nulls_first("search_date"))
