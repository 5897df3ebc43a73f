"""Forecasts against held-out data, outliers and replays against plain Python."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import player, players_df, quote, quotes_df
from fieldfare.operators import selection
from fieldfare.plans import backtests, forecast
from fieldfare.plans.forecast import CUT_OFF
from fieldfare.queries import fares as fare_queries
from fieldfare.queries import players as player_queries
from fieldfare.session import new_run_folder
from fieldfare.sources.players import read_players
from fieldfare.sources.quotes import read_fare_quotes
from fieldfare.sources.readers import read_table
from test_tracking import games_df

STATS = {"FWD": "goals_scored", "MID": "assists", "DEF": "goals_conceded", "GKP": "saves"}


def test_fares_are_forecast_from_earlier_quotes(spark, small):
    found = {r.quote_id: r.predicted_fare for r in fare_queries.fare_forecast(spark, small).collect()}
    quotes = read_fare_quotes(spark, small).select("quote_id", "search_date", "base_fare").distinct().collect()
    later = {r.quote_id: r.base_fare for r in quotes if r.search_date and r.search_date >= CUT_OFF}
    assert set(found) == set(later) and all(p >= 0 for p in found.values())
    median = float(statistics.median(r.base_fare for r in quotes if r.search_date and r.search_date < CUT_OFF and r.base_fare is not None))
    priced = {i: float(fare) for i, fare in later.items() if fare is not None}
    errors = [sum(abs(fare - guess(i)) for i, fare in priced.items()) for guess in (found.get, lambda _: median)]
    assert errors[0] <= 0.6 * errors[1]
    raised = read_fare_quotes(spark, small).withColumn(
        "base_fare", F.when(F.col("search_date") >= F.lit(CUT_OFF), F.lit(Decimal("1.00"))).otherwise(F.col("base_fare")))
    again = {r.quote_id: r.predicted_fare for r in forecast.fare_forecast(raised).collect()}
    assert again == pytest.approx(found)


def test_unseen_routes_and_nulls_get_a_forecast(spark):
    odd = quote(search_date=CUT_OFF, origin="NEW", cabin_class=None, num_stops=None, departure_month=None, days_until_flight=None)
    known = [quote(base_fare=200) for _ in range(30)]
    found = forecast.fare_forecast(quotes_df(spark, [*known, odd])).collect()
    assert [r.predicted_fare for r in found] == pytest.approx([200.0])
    assert forecast.fare_forecast(quotes_df(spark, [odd])).count() == 0


def test_second_halves_are_forecast_better_than_by_last_season(spark, small):
    found = {r.player_id: r for r in player_queries.player_forecast(spark, small).collect()}
    players = {r.player_id: r for r in spark.read.parquet(os.path.join(small, "fantasy_players.parquet")).collect()}
    played = defaultdict(lambda: [0, 0])
    for game in spark.read.parquet(os.path.join(small, "player_games.parquet")).filter("round >= 20").collect():
        row = found.get(game.player_id)
        if row and game.minutes is not None and game[STATS[row.role]] is not None:
            played[game.player_id][0] += game.minutes
            played[game.player_id][1] += game[STATS[row.role]]
    errors = [0.0, 0.0]
    for i, (minutes, total) in played.items():
        last, stat = players[i], players[i][STATS[found[i].role]]
        if last.minutes is not None and stat is not None:
            plain = stat * 90 / last.minutes if last.minutes > 0 else 0
            errors[0] += (found[i].forecast_rate * minutes / 90 - total) ** 2
            errors[1] += (plain * minutes / 90 - total) ** 2
    assert errors[0] <= 0.68 * errors[1] and all(r.forecast_rate >= 0 for r in found.values())


def test_forecasts_ignore_later_rounds_and_take_players_without_data(spark):
    players = players_df(spark, [player(player_id=1, position="FWD", goals_scored=None, minutes=None), player(player_id=2, position=None)])
    games = games_df(spark, [(1, 90, 9, 0, 0, 0)] * 30).filter("round >= 20")
    assert [tuple(r) for r in forecast.player_forecast(players, games).collect()] == [(1, "FWD", 0.0)]


def test_squads_are_chosen_anew_each_round(spark, tiny):
    found = {(r.pool_id, r.round): (r.repicked_score, r.kept_score) for r in player_queries.squad_repick_replay(spark, tiny).collect()}
    games = spark.read.parquet(os.path.join(tiny, "player_games.parquet")).collect()
    from fieldfare.plans.squads import squad_candidates
    from fieldfare.sources.players import read_players
    candidates = squad_candidates(read_players(spark, tiny)).collect()
    pools = {r.pool_id for r in candidates}
    assert set(found) == {(pool, n) for pool in pools for n in range(1, 39)}
    role = {r.player_id: r.role for r in candidates}
    result = defaultdict(int)
    for game in games:
        if game.player_id in role:
            sign = -1 if role[game.player_id] == "DEF" else 1
            result[game.player_id, game.round] += sign * (game[STATS[role[game.player_id]]] or 0)
    first = None
    for n in (1, 2, 38):
        scored = [(*r[:4], r.score + sum(result[r.player_id, k] for k in range(1, n))) for r in candidates]
        squad = selection.select_squads(spark.createDataFrame(scored, "pool_id long, player_id long, role string, cost int, score int")).collect()
        first = first or squad
        for pool in pools:
            want = tuple(sum(result[r.player_id, n] for r in rows if r.pool_id == pool) for rows in (squad, first))
            assert found[pool, n] == want


def test_games_that_add_nothing_stay_where_they_are(spark):
    players = players_df(spark, [player(player_id=i, position=role) for i, role in enumerate(("FWD", "MID", "DEF", "GKP"), 1)])
    folder = new_run_folder(spark, "games")
    games_df(spark, [(1, 90, 2, 0, 0, 0), (1, 0, 0, 0, 0, 0), (1, 90, 1, None, None, None), (2, 90, None, None, None, None),
                     (3, 90, 0, None, 2, 0)]).write.parquet(folder)
    found = backtests._running_results(players, spark.read.parquet(folder), 5)
    assert {r.player_id: r._so_far for r in found.collect()} == {
        1: [0, 2, 2, 3, 3, 3], 2: [0] * 6, 3: [0, 0, 0, 0, 0, -2], 4: [0] * 6}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    moved = next(part for part in plan.split("Exchange ") if "FileScan parquet" in part)
    assert "Filter" in moved and "greatest" in moved, plan


@pytest.mark.parametrize("name", ["projection_backtest", "projection_model_test"])
def test_games_are_not_sorted_to_find_their_player(spark, tiny, name):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to send to every task
    try:
        found = getattr(backtests, name)(read_players(spark, tiny), read_table(spark, tiny, "player_games"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_a_candidate_stays_one_row_with_running_results(spark):
    players = players_df(spark, [player(player_id=1, position="FWD", goals_scored=9), player(player_id=2, position="DEF")])
    games = games_df(spark, [(1, 90, 2, 0, 0, 0), (3, 90, 7, 0, 0, 0), (1, 90, 1, 0, 0, 0), (1, 90, 5, 0, 0, 0)])
    found = {r.player_id: r._so_far for r in backtests._running_results(players, games, 3).collect()}
    assert found == {1: [0, 2, 2, 3], 2: [0, 0, 0, 0]}
