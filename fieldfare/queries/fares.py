"""Fare analyses as ``(spark, tables_dir)`` entry points over the raw quote feed.

Each reads ``fare_quotes`` from ``tables_dir`` and returns the analysis of
:mod:`fieldfare.plans.fares` (or a sibling plan module); re-delivered copies
are collapsed inside each plan, after its filters have reached the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldfare.plans import approx, fares, forecast, network, quality, regression, trends
from fieldfare.sources.quotes import read_fare_quotes
from fieldfare.sources.readers import read_table


def fare_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fare_overview`."""
    return fares.fare_overview(read_fare_quotes(spark, tables_dir))


def cabin_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.cabin_mix`."""
    return fares.cabin_mix(read_fare_quotes(spark, tables_dir))


def route_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_coverage`."""
    return fares.route_coverage(read_fare_quotes(spark, tables_dir))


def fare_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fare_null_audit`."""
    return fares.fare_null_audit(read_fare_quotes(spark, tables_dir))


def fares_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_lead_time`."""
    return fares.fares_by_lead_time(read_fare_quotes(spark, tables_dir))


def lead_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.lead_time_percentiles`."""
    return fares.lead_time_percentiles(read_fare_quotes(spark, tables_dir))


def route_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_lead_time`."""
    return fares.route_lead_time(read_fare_quotes(spark, tables_dir))


def lead_time_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.lead_time_savings`."""
    return fares.lead_time_savings(read_fare_quotes(spark, tables_dir))


def fares_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_weekday`."""
    return fares.fares_by_weekday(read_fare_quotes(spark, tables_dir))


def route_weekday_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_weekday_rank`."""
    return fares.route_weekday_rank(read_fare_quotes(spark, tables_dir))


def weekday_lead_time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.weekday_lead_time_grid`."""
    return fares.weekday_lead_time_grid(read_fare_quotes(spark, tables_dir))


def fares_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_month`."""
    return fares.fares_by_month(read_fare_quotes(spark, tables_dir))


def route_month_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_month_rank`."""
    return fares.route_month_rank(read_fare_quotes(spark, tables_dir))


def fares_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_season`."""
    return fares.fares_by_season(read_fare_quotes(spark, tables_dir))


def fares_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_airline`."""
    return fares.fares_by_airline(read_fare_quotes(spark, tables_dir))


def nonstop_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.nonstop_premium`."""
    return fares.nonstop_premium(read_fare_quotes(spark, tables_dir))


def airline_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.airline_lead_time`."""
    return fares.airline_lead_time(read_fare_quotes(spark, tables_dir))


def fares_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fares_by_hour`."""
    return fares.fares_by_hour(read_fare_quotes(spark, tables_dir))


def daypart_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.daypart_rank`."""
    return fares.daypart_rank(read_fare_quotes(spark, tables_dir))


def cabin_stops_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.cabin_stops_grid`."""
    return fares.cabin_stops_grid(read_fare_quotes(spark, tables_dir))


def business_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.business_premium`."""
    return fares.business_premium(read_fare_quotes(spark, tables_dir))


def stop_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.stop_cost`."""
    return fares.stop_cost(read_fare_quotes(spark, tables_dir))


def route_rolling_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_rolling_fare`."""
    return fares.route_rolling_fare(read_fare_quotes(spark, tables_dir))


def deal_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.deal_labels`."""
    return fares.deal_labels(read_fare_quotes(spark, tables_dir))


def daily_cheapest_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.daily_cheapest_fare`."""
    return fares.daily_cheapest_fare(read_fare_quotes(spark, tables_dir))


def route_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_volatility`."""
    return fares.route_volatility(read_fare_quotes(spark, tables_dir))


def refundable_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.refundable_fares`."""
    return fares.refundable_fares(read_fare_quotes(spark, tables_dir))


def seat_scarcity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.seat_scarcity`."""
    return fares.seat_scarcity(read_fare_quotes(spark, tables_dir))


def best_booking_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.best_booking_windows`."""
    return fares.best_booking_windows(read_fare_quotes(spark, tables_dir))


def booking_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.booking_summary`."""
    return fares.booking_summary(read_fare_quotes(spark, tables_dir))


def median_fare_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.median_fare_by_lead_time`."""
    return fares.median_fare_by_lead_time(read_fare_quotes(spark, tables_dir))


def cheapest_lead_day_per_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.cheapest_lead_day_per_departure`."""
    return fares.cheapest_lead_day_per_departure(read_fare_quotes(spark, tables_dir))


def route_lead_time_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_lead_time_savings`."""
    return fares.route_lead_time_savings(read_fare_quotes(spark, tables_dir))


def route_cabin_fare_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_cabin_fare_quartiles`."""
    return fares.route_cabin_fare_quartiles(read_fare_quotes(spark, tables_dir))


def airline_route_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.airline_route_share`."""
    return fares.airline_route_share(read_fare_quotes(spark, tables_dir))


def quote_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.quote_arrival_lag`."""
    return fares.quote_arrival_lag(read_fare_quotes(spark, tables_dir))


def validate_fare_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes failing a documented check, with the sorted names of the checks they fail."""
    return quality.validate_quotes(read_fare_quotes(spark, tables_dir))


def derive_calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields re-derived from the dates, flagging disagreements."""
    return quality.derive_calendar_fields(read_fare_quotes(spark, tables_dir))


def fare_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the raw feed with their types and non-null counts."""
    return quality.fare_table_profile(read_fare_quotes(spark, tables_dir))


def approx_lead_time_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate economy quartile fares per five-step window."""
    return approx.approx_lead_time_quartiles(read_fare_quotes(spark, tables_dir))


def approx_route_median_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fare per route and cabin."""
    return approx.approx_route_median_fare(read_fare_quotes(spark, tables_dir))


def approx_daily_distinct_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct quotes per search day."""
    return approx.approx_daily_distinct_quotes(read_fare_quotes(spark, tables_dir))


def fare_factor_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares effects of window, stops, weekday and refundability on economy fares."""
    return regression.fare_factor_regression(spark, read_fare_quotes(spark, tables_dir))


def route_fare_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.route_fare_trajectory`."""
    return fares.route_fare_trajectory(read_fare_quotes(spark, tables_dir))


def fare_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.fares.fare_drop_alerts`."""
    return fares.fare_drop_alerts(read_fare_quotes(spark, tables_dir))


def fares_by_alliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy fares per carrier alliance, using the carrier table."""
    return network.fares_by_alliance(read_fare_quotes(spark, tables_dir), read_table(spark, tables_dir, "carriers"))


def hub_route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy fares by the hub status of each end of the route, using the airport table."""
    return network.hub_route_fares(read_fare_quotes(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def fares_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy fares per great-circle route-distance band, using the airport table."""
    return network.fares_by_distance(read_fare_quotes(spark, tables_dir), read_table(spark, tables_dir, "airports"))


def weekly_fare_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.trends.weekly_fare_index`."""
    return trends.weekly_fare_index(read_fare_quotes(spark, tables_dir))


def cheapest_fare_settling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.trends.cheapest_fare_settling`."""
    return trends.cheapest_fare_settling(read_fare_quotes(spark, tables_dir))


def fare_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.forecast.fare_forecast`."""
    return forecast.fare_forecast(read_fare_quotes(spark, tables_dir))
