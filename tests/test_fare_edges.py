"""Hand-made edge cases of the fare analyses: buckets, baselines, ties, gaps and orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import BASE_DAY, quote, quotes_df
from fieldfare.functions.buckets import DAYPART, LEAD5, SEATS, bucket_ranges, label_thresholds
from fieldfare.plans import fares


def _labels(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lead_time_catch_all(spark):
    got = _labels(spark, [-1, None, 0, 7, 8, 90, 91], lambda c: bucket_ranges(c, LEAD5))
    assert got == ["91+ days", "91+ days", "0-7 days", "0-7 days", "8-21 days", "46-90 days", "91+ days"]


def test_time_of_day_catch_all(spark):
    got = _labels(spark, [5, 6, 20, 21, None], lambda c: bucket_ranges(c, DAYPART))
    assert got == ["night", "early morning", "evening", "night", "night"]


def test_seat_labels(spark):
    got = _labels(spark, [None, 0, 3, 4, 7], lambda c: label_thresholds(c, SEATS))
    assert got == ["not disclosed", "very scarce", "very scarce", "limited", "available"]


def test_empty_table_gives_one_row(spark):
    empty = quotes_df(spark, [])
    overview = fares.fare_overview(empty).collect()
    assert len(overview) == 1 and overview[0].total_records == 0
    assert all(v is None for v in list(overview[0])[1:])
    audit = fares.fare_null_audit(empty).collect()
    assert [tuple(r) for r in audit] == [(0, 0, 0, 0, 0)]


def test_copies_count_once(spark):
    rows = [quote(quote_id=1, base_fare=100), quote(quote_id=1, base_fare=100), quote(quote_id=2, base_fare=200)]
    r = fares.fares_by_lead_time(quotes_df(spark, rows)).collect()
    assert [(x.num_flights, x.avg_fare) for x in r] == [(2, Decimal("150.00"))]


def test_banded_percentiles(spark):
    hundred = [quote(days_until_flight=3, base_fare=v) for v in range(1, 101)]
    r = fares.lead_time_percentiles(quotes_df(spark, hundred)).collect()[0]
    assert (r.p25_fare, r.p50_fare, r.p75_fare) == (Decimal("25.00"), Decimal("50.00"), Decimal("75.00"))
    three = [quote(days_until_flight=3, base_fare=v) for v in (10, 20, 30)]
    r = fares.lead_time_percentiles(quotes_df(spark, three)).collect()[0]
    assert (r.p25_fare, r.p50_fare, r.p75_fare) == (None, None, None)


def test_banded_percentiles_number_null_fares_first(spark):
    rows = [quote(days_until_flight=3, base_fare=None) for _ in range(50)]
    rows += [quote(days_until_flight=3, base_fare=v) for v in range(1, 51)]
    r = fares.lead_time_percentiles(quotes_df(spark, rows)).collect()[0]
    # 100 rows: the 25% band holds only nulls, the 75% band fares 24..26.
    assert r.p25_fare is None and r.p75_fare == Decimal("25.00")


def test_windows_sort_in_scheme_order(spark):
    rows = [quote(days_until_flight=50), quote(days_until_flight=10)]
    got = [r.booking_window for r in fares.route_lead_time(quotes_df(spark, rows)).collect()]
    assert got == ["8-21 days", "46-90 days"]


def test_savings_need_a_last_minute_window(spark):
    rows = [quote(days_until_flight=30), quote(days_until_flight=100)]
    assert fares.lead_time_savings(quotes_df(spark, rows)).count() == 0
    rows.append(quote(days_until_flight=2, base_fare=200))
    got = {r.booking_window: r.pct_cheaper for r in fares.lead_time_savings(quotes_df(spark, rows)).collect()}
    assert got == {"0-7 days": 0.0, "22-45 days": 50.0, "91+ days": 50.0}


def test_weekday_gap_to_mean_of_means(spark):
    rows = [quote(departure_dow="Monday", base_fare=100) for _ in range(3)]
    rows.append(quote(departure_dow="Tuesday", base_fare=200))
    got = {r.day_of_week: r.diff_from_weekly_avg for r in fares.fares_by_weekday(quotes_df(spark, rows)).collect()}
    assert got == {"Monday": Decimal("-50.00"), "Tuesday": Decimal("50.00")}


def test_nonstop_premium_needs_both_and_guards_zero(spark):
    rows = [quote(airline_name="Only Direct", is_nonstop=1, base_fare=300)]
    rows += [quote(airline_name="Free Hops", is_nonstop=1, base_fare=300),
             quote(airline_name="Free Hops", is_nonstop=0, num_stops=1, base_fare=0)]
    got = fares.nonstop_premium(quotes_df(spark, rows)).collect()
    assert [(r.airline_name, r.nonstop_premium, r.nonstop_pct_more_expensive) for r in got] == [
        ("Free Hops", Decimal("300.00"), None)
    ]


def test_stop_cost_baseline_is_fewest_stops(spark):
    rows = [quote(num_stops=1, is_nonstop=0, base_fare=100), quote(num_stops=2, is_nonstop=0, base_fare=80)]
    got = {r.num_stops: r.extra_cost_vs_nonstop for r in fares.stop_cost(quotes_df(spark, rows)).collect()}
    assert got == {1: Decimal("0.00"), 2: Decimal("-20.00")}


def test_rolling_mean_spans_rows_not_days(spark):
    rows = [quote(search_date=BASE_DAY, base_fare=100), quote(search_date=BASE_DAY + dt.timedelta(days=29), base_fare=200)]
    got = [r.rolling_7day_avg for r in fares.route_rolling_fare(quotes_df(spark, rows)).collect()]
    assert got == [Decimal("100.00"), Decimal("150.00")]


def test_deal_labels_of_six_fares(spark):
    rows = [quote(base_fare=v) for v in (10, 20, 30, 40, 50, 60)]
    got = sorted((r.base_fare, r.price_percentile, r.price_label)
                 for r in fares.deal_labels(quotes_df(spark, rows)).collect())
    assert [(p, lab) for _, p, lab in got] == [
        (0.0, "great deal"), (20.0, "great deal"), (40.0, "good price"), (60.0, "average"),
        (80.0, "expensive"), (100.0, "expensive"),
    ]


def test_deal_labels_tie_and_lone_quote(spark):
    rows = [quote(base_fare=10), quote(base_fare=10), quote(base_fare=None), quote(cabin_class="first", base_fare=5)]
    got = sorted(((r.cabin_class, r.base_fare or Decimal(-1), r.price_percentile)
                  for r in fares.deal_labels(quotes_df(spark, rows)).collect()))
    assert got == [("economy", Decimal(-1), 0.0), ("economy", Decimal("10.00"), 50.0),
                   ("economy", Decimal("10.00"), 50.0), ("first", Decimal("5.00"), 0.0)]


def test_cheapest_fare_ties_go_to_smallest_airline(spark):
    rows = [quote(airline_name="B", base_fare=100), quote(airline_name="A", base_fare=100),
            quote(airline_name="C", base_fare=None), quote(airline_name=None, base_fare=100)]
    r = fares.daily_cheapest_fare(quotes_df(spark, rows)).collect()[0]
    assert (r.cheapest_fare, r.airline_name) == (Decimal("100.00"), "A")


def test_best_windows_keep_ties_and_need_support(spark):
    rows = []
    for days, fare in ((10, 100), (30, 100), (60, 100)):
        rows += [quote(days_until_flight=days, base_fare=fare) for _ in range(50)]
    rows += [quote(days_until_flight=3, base_fare=50) for _ in range(49)]
    got = fares.best_booking_windows(quotes_df(spark, rows)).collect()
    assert sorted((r.optimal_booking_window, r.cheapness_rank) for r in got) == [
        ("22-45 days", 1), ("46-90 days", 1), ("8-21 days", 1)
    ]


def test_summary_names_the_cheapest_window(spark):
    rows = [quote(days_until_flight=150, base_fare=50), quote(days_until_flight=3, base_fare=500)]
    got = {r.factor: (r.optimal_value, r.insight) for r in fares.booking_summary(quotes_df(spark, rows)).collect()}
    assert got["booking window"] == ("91+ days", "mean 50.00, highest 500.00")
    assert set(got) == set(fares.SUMMARY_FACTORS)


def test_report_orders(spark):
    rows = [quote(days_until_flight=d, base_fare=100 + d, departure_hour=d % 24) for d in range(0, 200, 3)]
    df = quotes_df(spark, rows)
    windows = [r.booking_window for r in fares.fares_by_lead_time(df).collect()]
    assert windows == [w for w in ["0-7 days", "8-14 days", "15-21 days", "22-30 days", "31-45 days", "46-60 days",
                                   "61-90 days", "91-120 days", "121+ days"] if w in windows]
    hours = [r.departure_hour for r in fares.fares_by_hour(df).collect()]
    assert hours == sorted(hours)
    ranks = [r.price_rank for r in fares.daypart_rank(df).collect()]
    assert ranks == sorted(ranks)
