"""Hand-made edge cases of the player analyses and projections."""

from __future__ import annotations


from builders import player, players_df
from fieldfare.plans import players, projections, squads
from fieldfare.sources.players import normalize_positions


def test_position_spellings(spark):
    rows = [player(position=p) for p in ("Forward", " fwd ", "FWD", "Goalkeeper", "striker", None)]
    got = [r.position for r in normalize_positions(players_df(spark, rows)).collect()]
    assert got == ["FWD", "FWD", "FWD", "GKP", None, None]


def test_totals_skip_unknown_positions_and_null_values(spark):
    rows = [player(position=None, goals_scored=5), player(position="GKP", goals_scored=None),
            player(position="MID", goals_scored=2)]
    got = {r.position: r.total_goals_scored for r in players.goals_by_position(normalize_positions(players_df(spark, rows))).collect()}
    assert got == {"GKP": 0, "MID": 2}


def test_leaders_break_ties_by_row(spark):
    rows = [player(row_no=5, goals_scored=9, cost=50), player(row_no=2, goals_scored=9, cost=50),
            player(row_no=1, goals_scored=3, cost=99)]
    df = players_df(spark, rows)
    assert players.top_scorer(df).collect()[0].player_id == 2
    assert players.most_expensive(df).collect()[0].player_id == 3


def test_roles_from_export_rows(spark):
    rows = [player(row_no=n) for n in (0, 1, 171, 172)]
    got = {r.player_id: r.role for r in players.candidate_roles(players_df(spark, rows), players.EXPORT_ROLE_RANGES).collect()}
    assert got == {2: "DEF", 3: "DEF", 4: "FWD"}


def test_scores_by_role(spark):
    rows = [player(position="Forward", goals_scored=4), player(position="FWD", goals_scored=6),
            player(position="Defender", goals_conceded=7), player(position="??")]
    got = [r.score for r in players.player_scores(normalize_positions(players_df(spark, rows))).orderBy("player_id").collect()]
    assert got == [4, 6, -7, 0]


def test_eligibility_boundaries(spark):
    rows = [player(ict="100.0"), player(ict="100.1"), player(ict=None, yellow_cards=None, red_cards=None),
            player(yellow_cards=1), player(yellow_cards=2), player(red_cards=1)]
    got = sorted(r.player_id for r in players.eligible_players(players_df(spark, rows)).collect())
    assert got == [2, 3, 4]


def test_projection_limits_and_namesakes(spark):
    rows = [player(position="FWD", name="Same Name", goals_scored=5, minutes=0),
            player(position="FWD", name="Same Name", goals_scored=300, minutes=900),
            player(position="FWD", goals_scored=None)]
    got = {r.player_id: (r.rate_per_game, r.expected, r.sampled)
           for r in projections.project_goals(players_df(spark, rows)).collect()}
    assert got[1] == (0.0, 0.0, 0) and got[2] == (30.0, 32.0, 32) and got[3] == (None, None, None)


def test_poisson_projection_converges_and_survives_repartition(spark):
    rows = [player(position="DEF", goals_conceded=g, minutes=2700) for g in (0, 15, 30, 60)]
    df = players_df(spark, rows)
    first = sorted(tuple(r) for r in projections.project_conceded(df, games=400).collect())
    again = sorted(tuple(r) for r in projections.project_conceded(df.repartition(3), games=400).collect())
    assert first == again
    for _, _, rate, expected, sampled in first:
        assert abs(sampled - expected) < 0.25 + 0.2 * expected


def test_squad_tables(spark):
    layout = ["GKP"] + ["DEF"] * 4 + ["MID"] * 3 + ["FWD"] * 3
    rows = [player(position=r, cost=70, goals_scored=1, assists=1, goals_conceded=1, saves=1) for r in layout]
    rows += [player(position="FWD", cost=70, goals_scored=9, ict="50.0")]  # ineligible: low ICT
    df = players_df(spark, rows)
    totals = squads.squad_totals(df).collect()
    assert [(t.total_cost, t.total_goals) for t in totals] == [(770, 11)]
    roster = squads.squad_roster(df).collect()
    assert sorted(r.player_id for r in roster) == list(range(1, 12))
    frontier = {r.budget: r.best_score for r in squads.squad_budget_frontier(df).collect()}
    # 1 save - 4 conceded + 3 assists + 3 goals; the squad costs 770, beyond 700 and 750.
    assert frontier == {800: 3, 850: 3, 900: 3}
    assert all(r.name == "Test Player" for r in roster)
