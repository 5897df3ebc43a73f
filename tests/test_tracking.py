"""Watched flights, fare trends and season backtests against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from builders import player, players_df, quote, quotes_df
from fieldfare.jobs import fares as fare_jobs
from fieldfare.plans import backtests, fares, tracking, trends
from fieldfare.queries import players as player_queries
from fieldfare.queries import tracking as tracking_queries
from fieldfare.session import new_run_folder
from fieldfare.sources.schemas import FARE_QUOTES_SCHEMA, FLIGHT_CHECKS_SCHEMA, PLAYER_GAMES_SCHEMA, TRACKED_FLIGHTS_SCHEMA

DAY = dt.date(2022, 5, 2)  # a Monday
CENT = Decimal("0.01")


def day(n):
    return DAY + dt.timedelta(days=n)


def checks_df(spark, rows):
    """Made-up checks from (flight, day, fare); check ids follow the order given."""
    return spark.createDataFrame([(i, f, day(d), None if fare is None else Decimal(fare)) for i, (f, d, fare) in enumerate(rows)],
                                 FLIGHT_CHECKS_SCHEMA)


def flights_df(spark, departures):
    return spark.createDataFrame([(f, "TA", 1, "AAA", "BBB", day(d), None) for f, d in departures.items()], TRACKED_FLIGHTS_SCHEMA)


def games_df(spark, rows):
    """Made-up games from (player, minutes, goals, assists, conceded, saves)."""
    return spark.createDataFrame([(i, p, i % 38 + 1, *rest) for i, (p, *rest) in enumerate(rows)], PLAYER_GAMES_SCHEMA)


def rounded(value):
    return value.quantize(CENT, ROUND_HALF_UP)


def test_a_returning_fare_starts_a_new_spell(spark):
    checks = checks_df(spark, [(1, 0, 100), (1, 1, 100), (1, 4, None), (1, 5, 100), (1, 6, 90), (1, 6, 100), (1, 7, 0), (2, 0, 5)])
    found = sorted(map(tuple, tracking.flight_price_history(checks).collect()))
    assert found == [
        (1, 1, Decimal("100.00"), day(0), day(5), 3, None), (1, 2, Decimal("90.00"), day(6), day(6), 1, Decimal("-10.00")),
        (1, 3, Decimal("100.00"), day(6), day(6), 1, Decimal("10.00")), (1, 4, Decimal("0.00"), day(7), day(7), 1, Decimal("-100.00")),
        (2, 1, Decimal("5.00"), day(0), day(0), 1, None)]


def test_price_history_accounts_for_every_fare(spark, small):
    found = tracking_queries.flight_price_history(spark, small).collect()
    used = spark.read.parquet(os.path.join(small, "flight_checks.parquet")).filter("base_fare is not null").count()
    assert sum(row.num_checks for row in found) == used and all(row.fare_change != 0 for row in found)


def test_only_later_dates_count_as_waiting(spark):
    # Flight 1 is checked twice on its last date; flight 9 is not watched; a check after departure and fares of 0 do not count.
    checks = checks_df(spark, [(1, 0, 100), (1, 10, 80), (1, 10, 60), (1, 20, 120), (1, 20, 110), (1, 99, 1), (1, 3, 0), (9, 0, 5), (9, 1, 4)])
    found = {r.booking_window: tuple(r)[1:] for r in tracking.buy_or_wait_backtest(checks, flights_df(spark, {1: 21})).collect()}
    assert found == {"8-21 days": (3, 33.3, Decimal("40.00"), Decimal("30.00"))}


def test_backtest_equals_plain_python(spark, small):
    flights = {r.flight_id: r.departure_date for r in spark.read.parquet(os.path.join(small, "tracked_flights.parquet")).collect()}
    history = defaultdict(list)
    for r in spark.read.parquet(os.path.join(small, "flight_checks.parquet")).collect():
        if r.base_fare and r.base_fare > 0 and r.flight_id in flights and r.checked_on <= flights[r.flight_id]:
            history[r.flight_id].append((r.checked_on, r.base_fare))
    cells = defaultdict(list)
    for flight, rows in history.items():
        final = min(fare for on, fare in rows if on == max(rows)[0])
        for on, fare in rows:
            later = [f for d, f in rows if d > on]
            if later:
                left = (flights[flight] - on).days
                name = next((n for most, n in ((7, "0-7 days"), (21, "8-21 days"), (45, "22-45 days"), (90, "46-90 days"))
                             if left <= most), "91+ days")
                cells[name].append((fare - min(later), final - fare))
    want = {}
    for name, rows in cells.items():
        saved = [s for s, _ in rows if s > 0]
        share = (Decimal(100 * len(saved)) / len(rows)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        want[name] = (len(rows), float(share), rounded(sum(saved) / len(saved)) if saved else None,
                      rounded(sum(c for _, c in rows) / len(rows)))
    assert {r.booking_window: tuple(r)[1:] for r in tracking_queries.buy_or_wait_backtest(spark, small).collect()} == want


def test_best_day_needs_a_full_week_around_it(spark):
    rows = [(1, d, 100 if d != 3 else 50) for d in range(8)] + [(1, 3, 70), (2, 0, 10), (3, 3, 0)]
    found = [tuple(r) for r in tracking.best_day_to_book(checks_df(spark, rows)).collect()]
    assert [(name, n) for name, n, _ in found] == [("Thursday", 1), ("Friday", 1)]
    assert [x for _, _, x in found] == pytest.approx([100 * 50 * 7 / 650, 100 * 100 * 7 / 650])


def test_index_moves_only_with_fares_of_shared_cells(spark):
    def week(n, fare, **values):
        return quote(search_date=day(7 * n + 2), base_fare=fare, **values)

    rows = [week(0, 100), week(0, 200, origin="CCC"), week(1, 150), week(1, 250), week(1, 100, origin="CCC"), week(1, 9999, origin="NEW"),
            week(3, 400), week(4, 70, origin="ODD"), week(5, 1, cabin_class="first"), week(5, 0), quote(search_date=None)]
    want = [(day(0), 0, 100.0), (day(7), 2, 100 * math.sqrt(2 * 0.5)), (day(21), 1, 100 * math.sqrt(2 * 0.5) * 2), (day(28), 0, 200.0)]
    for scale in (1, 3):
        found = trends.weekly_fare_index(quotes_df(spark, [r | {"base_fare": r["base_fare"] * scale} for r in rows] * 2).distinct()).collect()
        assert [tuple(r)[:2] for r in found] == [w[:2] for w in want]
        assert [r.fare_index for r in found] == pytest.approx([w[2] for w in want])


def test_late_quotes_settle_the_cheapest_fare(spark):
    def received(n, fare, **values):
        return quote(base_fare=fare, received_at=dt.datetime.combine(day(n), dt.time(23, 59, 59)), **values)

    rows = [received(0, 100), received(2, 90), received(3, 90), received(5, 95), received(0, 50, origin="CCC"),
            received(2, 70, origin="DDD"), received(-1, 10, origin="EEE"), received(9, None), received(9, 1, cabin_class=None)]
    found = [tuple(r) for r in trends.cheapest_fare_settling(quotes_df(spark, rows)).collect()]
    assert found == [(0, 2, 50.0, Decimal("0.00")), (2, 2, 100.0, Decimal("10.00"))]


def test_a_window_without_fares_ranks_first(spark):
    rows = [quote(days_until_flight=days, base_fare=fare) for days, fare in ((3, None), (10, 50), (30, 40), (60, 60)) for _ in range(50)]
    found = fares.best_booking_windows(quotes_df(spark, rows)).collect()
    assert [(r.optimal_booking_window, r.cheapness_rank) for r in found] == [("0-7 days", 1), ("22-45 days", 2)]


def test_projections_against_the_next_season(spark):
    players = players_df(spark, [player(player_id=1, position="FWD", goals_scored=10, minutes=900), player(player_id=2, position="GKP", saves=None),
                                 player(player_id=3, position="DEF", minutes=0), player(player_id=4, position=None), player(player_id=5)])
    games = games_df(spark, [(1, 90, 2, 0, 0, 0), (1, 45, 0, 1, 1, 1), (1, None, 5, 0, 0, 0), (2, 90, 0, 0, 0, 3), (3, 30, 0, 0, 2, 0),
                             (4, 90, 1, 1, 1, 1), (5, 90, 0, None, 0, 0), (99, 90, 1, 1, 1, 1)])
    found = {r.player_id: tuple(r)[1:] for r in backtests.projection_backtest(players, games).collect()}
    assert found == {1: ("FWD", 1.0, 135, 2, 1.5, 0.5), 2: ("GKP", None, 90, 3, None, None), 3: ("DEF", 0.0, 30, 2, 0.0, 2.0)}
    tested = {r.role: tuple(r)[1:] for r in backtests.projection_model_test(players, games).collect()}
    assert set(tested) == {"FWD", "DEF"} and tested["DEF"] == (1, 1.0, 0.0, 0.0, 1.0, 1.0)
    one, half = 1 - math.exp(-1), 1 - math.exp(-0.5)
    assert tested["FWD"] == pytest.approx((2, 0.5, 0.75, (one + half) / 2, 0.125, ((1 - one) ** 2 + half**2) / 2))


def test_squads_are_judged_by_the_next_season(spark, tiny):
    found = player_queries.squad_season_backtest(spark, tiny).collect()
    squads = player_queries.select_squads(spark, tiny).collect()
    stat = {"FWD": ("goals_scored", 1), "MID": ("assists", 1), "DEF": ("goals_conceded", -1), "GKP": ("saves", 1)}
    codes = {"goalkeeper": "GKP", "defender": "DEF", "midfielder": "MID", "forward": "FWD"}
    total = defaultdict(int)
    for game in spark.read.parquet(os.path.join(tiny, "player_games.parquet")).collect():
        for name in ("goals_scored", "assists", "goals_conceded", "saves"):
            total[game.player_id, name] += game[name] or 0
    next_scores, now = defaultdict(list), {}
    for p in spark.read.parquet(os.path.join(tiny, "fantasy_players.parquet")).collect():
        role = (p.position or "").strip().lower()
        role = codes.get(role, role.upper())
        if role in stat and p.cost is not None and p[stat[role][0]] is not None and not (
                (p.yellow_cards or 0) >= 2 or (p.red_cards or 0) >= 1 or (p.ict is not None and p.ict <= 100)):
            name, sign = stat[role]
            next_scores[p.pool_id, role].append(sign * total[p.player_id, name])
            now[p.player_id] = sign * p[name]
    assert {r.pool_id for r in found} == {r.pool_id for r in squads} and found
    for row in found:
        own = [(r.player_id, r.role) for r in squads if r.pool_id == row.pool_id]
        blind = sum(n * sum(next_scores[row.pool_id, r]) / len(next_scores[row.pool_id, r]) for r, n in
                    (("GKP", 1), ("DEF", 4), ("MID", 3), ("FWD", 3)))
        assert (row.predicted_score, row.realised_score, row.realised_goals) == (
            sum(now[p] for p, _ in own), sum(stat[r][1] * total[p, stat[r][0]] for p, r in own), sum(total[p, "goals_scored"] for p, _ in own))
        assert row.blind_score == pytest.approx(blind)


def test_fares_come_back_from_csv_exactly(spark):
    # Made-up awkward texts and moments; the second quote is delivered twice.
    odd = quote(quote_id=1, airline_name=' a,"b"\n\\é ', origin_city="", destination_city=None, base_fare="0.10", search_date=None,
                observed_at=dt.datetime(2022, 10, 30, 1, 30, 0, 123456), received_at=dt.datetime(2022, 3, 27, 2, 30, 0, 1))
    rows = [odd, quote(quote_id=2), quote(quote_id=2)]
    table = quotes_df(spark, rows)
    folder = new_run_folder(spark, "csv-test")
    columns = FARE_QUOTES_SCHEMA.names[::-1]
    writer = table.select(columns).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
    writer.option("ignoreTrailingWhiteSpace", False).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        loaded = fare_jobs.load_fare_csv(spark, folder, new_run_folder(spark, "fares"))
        assert loaded.exceptAll(table.distinct()).count() == 0 and loaded.count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    lacking = new_run_folder(spark, "csv-test")
    table.drop("cabin_class").write.option("header", True).csv(lacking)
    with pytest.raises(ValueError, match="cabin_class"):
        fare_jobs.load_fare_csv(spark, lacking, new_run_folder(spark, "fares"))
