"""Per-game projections from season rates.

Each player's season total becomes a rate per 90 minutes.  ``expected`` is
the closed form; ``sampled`` simulates a run of games with reproducible draws
keyed by ``(seed, metric, player_id, game)``.  Everything is computed inside
one row with array functions, so a projection is a narrow map over the player
table: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.draws import (
    bernoulli_count,
    poisson_cdf,
    poisson_draw_total,
    rate_per_period,
    uniform_draws,
)
from fieldfare.functions.exact import half_away_quotient

GAMES = 32
SEED = 1
MINUTES_PER_GAME = 90.0


def _rate(stat: str) -> F.Column:
    return rate_per_period(stat, "minutes", MINUTES_PER_GAME)


def project_bernoulli(players: DataFrame, role: str, stat: str, metric: str, games: int = GAMES,
                      seed: int = SEED) -> DataFrame:
    """At most one event per game: ``sampled`` counts games whose draw falls below the rate."""
    p = players.filter(F.col("position") == role).select("player_id", "name", _rate(stat).alias("rate_per_game"))
    return p.select(
        "player_id", "name", "rate_per_game",
        F.when(F.col("rate_per_game").isNotNull(),
               F.lit(float(games)) * F.least(F.lit(1.0), F.col("rate_per_game"))).alias("expected"),
        bernoulli_count("rate_per_game", "player_id", seed, metric, games).cast("int").alias("sampled"),
    )


def project_poisson(players: DataFrame, role: str, stat: str, metric: str, games: int = GAMES,
                    seed: int = SEED) -> DataFrame:
    """Any number of events per game: ``sampled`` is the mean of Poisson draws, to 2 places."""
    p = players.filter(F.col("position") == role).select("player_id", "name", _rate(stat).alias("rate_per_game"))
    # The distribution and the draws are columns of their own, each computed once per player.
    p = p.withColumn("_cdf", poisson_cdf(F.col("rate_per_game"))).withColumn(
        "_u", uniform_draws(seed, metric, "player_id", games)
    )
    total = poisson_draw_total("_cdf", "_u")
    return p.select(
        "player_id", "name", "rate_per_game", F.col("rate_per_game").alias("expected"),
        (half_away_quotient(total * 100, F.lit(games)) / F.lit(100.0)).alias("sampled"),
    )


def project_goals(players: DataFrame, games: int = GAMES, seed: int = SEED) -> DataFrame:
    """Forwards: in how many games they score, at their season rate."""
    return project_bernoulli(players, "FWD", "goals_scored", "goals", games, seed)


def project_assists(players: DataFrame, games: int = GAMES, seed: int = SEED) -> DataFrame:
    """Midfielders: in how many games they assist."""
    return project_bernoulli(players, "MID", "assists", "assists", games, seed)


def project_conceded(players: DataFrame, games: int = GAMES, seed: int = SEED) -> DataFrame:
    """Defenders: mean goals conceded per game by Poisson draws."""
    return project_poisson(players, "DEF", "goals_conceded", "conceded", games, seed)


def project_saves(players: DataFrame, games: int = GAMES, seed: int = SEED) -> DataFrame:
    """Goalkeepers: in how many games they make a save."""
    return project_bernoulli(players, "GKP", "saves", "saves", games, seed)
