"""Player analyses as ``(spark, tables_dir)`` entry points over the season exports.

Each reads ``fantasy_players`` from ``tables_dir`` with positions normalised to
codes (the table profile reads the export as stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldfare.operators.aggregates import histogram
from fieldfare.plans import backtests, forecast, players, projections, squads
from fieldfare.sources.players import read_players
from fieldfare.sources.readers import read_table

COST_BINS = 20


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the player table with their types and non-null counts."""
    return players.players_table_profile(read_players(spark, tables_dir, normalize=False))


def players_per_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players per known position, all pools together."""
    return players.players_per_position(read_players(spark, tables_dir))


def cost_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins of player cost."""
    return histogram(read_players(spark, tables_dir), "cost", COST_BINS)


def goals_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total goals per position."""
    return players.goals_by_position(read_players(spark, tables_dir))


def cost_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost per position."""
    return players.cost_by_position(read_players(spark, tables_dir))


def influence_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total influence per position."""
    return players.influence_by_position(read_players(spark, tables_dir))


def creativity_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total creativity per position."""
    return players.creativity_by_position(read_players(spark, tables_dir))


def threat_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total threat per position."""
    return players.threat_by_position(read_players(spark, tables_dir))


def top_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the most goals."""
    return players.top_scorer(read_players(spark, tables_dir))


def most_expensive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the highest cost."""
    return players.most_expensive(read_players(spark, tables_dir))


def most_influential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the highest influence."""
    return players.most_influential(read_players(spark, tables_dir))


def most_creative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the highest creativity."""
    return players.most_creative(read_players(spark, tables_dir))


def most_threatening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the highest threat."""
    return players.most_threatening(read_players(spark, tables_dir))


def candidate_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection role of every player of known position."""
    return players.candidate_roles(read_players(spark, tables_dir))


def player_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selection score of every player."""
    return players.player_scores(read_players(spark, tables_dir))


def eligible_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players without a disqualifying record."""
    return players.eligible_players(read_players(spark, tables_dir))


def pool_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool, the leader in goals, cost, influence, creativity and threat."""
    return players.pool_leaders(read_players(spark, tables_dir))


def position_totals_by_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool and position, player count and season totals."""
    return players.position_totals_by_pool(read_players(spark, tables_dir))


def select_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool, the best squad within quotas and a budget of 800."""
    return squads.select_squads(read_players(spark, tables_dir))


def squad_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pool's squad with player names."""
    return squads.squad_roster(read_players(spark, tables_dir))


def squad_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost and goals of each pool's squad."""
    return squads.squad_totals(read_players(spark, tables_dir))


def squad_budget_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool, the best squad score at budgets 700 to 900."""
    return squads.squad_budget_frontier(read_players(spark, tables_dir))


def pool_cost_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pool and role, candidates' score per unit of cost and the best-value player."""
    return squads.pool_cost_efficiency(read_players(spark, tables_dir))


def project_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected scoring games of every forward."""
    return projections.project_goals(read_players(spark, tables_dir))


def project_assists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected assisting games of every midfielder."""
    return projections.project_assists(read_players(spark, tables_dir))


def project_conceded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected goals conceded per game of every defender."""
    return projections.project_conceded(read_players(spark, tables_dir))


def project_saves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected games with a save of every goalkeeper."""
    return projections.project_saves(read_players(spark, tables_dir))


def projection_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.backtests.projection_backtest`."""
    return backtests.projection_backtest(read_players(spark, tables_dir), read_table(spark, tables_dir, "player_games"))


def projection_model_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.backtests.projection_model_test`."""
    return backtests.projection_model_test(read_players(spark, tables_dir), read_table(spark, tables_dir, "player_games"))


def squad_season_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.backtests.squad_season_backtest`."""
    return backtests.squad_season_backtest(read_players(spark, tables_dir), read_table(spark, tables_dir, "player_games"))


def player_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.forecast.player_forecast`."""
    return forecast.player_forecast(read_players(spark, tables_dir), read_table(spark, tables_dir, "player_games"))


def squad_repick_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See :func:`fieldfare.plans.backtests.squad_repick_replay`."""
    return backtests.squad_repick_replay(read_players(spark, tables_dir), read_table(spark, tables_dir, "player_games"))
