"""Squad selection for every pool, and the tables built on the chosen squads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.exact import scaled_ratio
from fieldfare.operators import selection
from fieldfare.operators.joins import lookup_by_key
from fieldfare.plans.players import is_excluded, score_column

FRONTIER_BUDGETS = (700, 750, 800, 850, 900)


def squad_candidates(players: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Eligible players of known position with a cost and a score: ``pool_id, player_id, role, cost, score``.

    ``extra`` columns of the player table are carried along after those.
    """
    return (
        players.filter(F.col("position").isNotNull() & ~is_excluded())
        .select("pool_id", "player_id", F.col("position").alias("role"), "cost", score_column("position").alias("score"),
                *extra)
        .filter(F.col("cost").isNotNull() & F.col("score").isNotNull())
    )


def select_squads(players: DataFrame, quotas: dict[str, int] | None = None,
                  budget: int = selection.DEFAULT_BUDGET) -> DataFrame:
    """Per pool, the highest-scoring squad within quotas and budget: ``pool_id, player_id, role``."""
    return selection.select_squads(squad_candidates(players), quotas, budget).orderBy("pool_id", "player_id")


def chosen_squads(players: DataFrame, quotas: dict[str, int] | None = None,
                  budget: int = selection.DEFAULT_BUDGET) -> DataFrame:
    """The squads with each member's name, cost and score: ``pool_id, player_id, name, role, cost, score``."""
    squads = selection.select_squads(squad_candidates(players), quotas, budget)
    details = players.select("pool_id", "player_id", "name", "cost", score_column("position").alias("score"))
    return lookup_by_key(squads, details, ["pool_id", "player_id"], ["name", "cost", "score"]).select(
        "pool_id", "player_id", "name", "role", "cost", "score"
    )


def squad_roster(players: DataFrame, quotas: dict[str, int] | None = None,
                 budget: int = selection.DEFAULT_BUDGET) -> DataFrame:
    """Each pool's squad with player names: ``pool_id, player_id, role, name``."""
    squads = selection.select_squads(squad_candidates(players), quotas, budget)
    return lookup_by_key(squads, players, ["pool_id", "player_id"], ["name"]).select(
        "pool_id", "player_id", "role", "name"
    ).orderBy("pool_id", "player_id")


def squad_totals_of(squads: DataFrame, players: DataFrame) -> DataFrame:
    """Total cost and goals of each chosen squad (missing goals count as 0)."""
    joined = lookup_by_key(squads.select("pool_id", "player_id"), players, ["pool_id", "player_id"],
                           ["cost", "goals_scored"])
    return joined.groupBy("pool_id").agg(
        F.sum("cost").cast("long").alias("total_cost"),
        F.sum(F.coalesce(F.col("goals_scored"), F.lit(0))).cast("long").alias("total_goals"),
    ).orderBy("pool_id")


def squad_totals(players: DataFrame, quotas: dict[str, int] | None = None,
                 budget: int = selection.DEFAULT_BUDGET) -> DataFrame:
    """Per pool with a squad: ``pool_id, total_cost, total_goals``."""
    squads = selection.select_squads(squad_candidates(players), quotas, budget)
    return squad_totals_of(squads, players)


def squad_budget_frontier(players: DataFrame, budgets: Sequence[int] = FRONTIER_BUDGETS,
                          quotas: dict[str, int] | None = None) -> DataFrame:
    """Per pool and budget: the best squad score and the least cost reaching it."""
    return selection.budget_frontier(squad_candidates(players), budgets, quotas).orderBy("pool_id", "budget")


def pool_cost_efficiency(players: DataFrame) -> DataFrame:
    """Per pool and role, how much selection score the candidates offer per unit of cost.

    Candidates are the players the squad selection may pick (eligible, known
    position, cost and score present).  Per ``(pool, role)``: ``num_candidates``,
    ``total_cost``, ``total_score``; ``score_per_100_cost`` = 100 x total score /
    total cost, rounded half away from zero to 2 places (null when the total
    cost is 0); and the best-value candidate -- the highest score per cost among
    those with a positive cost, ties to the cheaper, then the smaller id --
    with its name, score and cost (null when no candidate costs anything).
    These explain a chosen squad: a role whose value leader is cheap leaves
    budget for the others.  One grouped pass with partial aggregates, so a
    crowded pool never moves whole.
    """
    cand = squad_candidates(players, extra=["name"])
    # Score per cost as an exact decimal: distinct ratios of costs up to 10^6 never round together.
    ratio = F.col("score").cast("decimal(12,0)") / F.col("cost").cast("decimal(12,0)")
    best = F.max(F.when(
        F.col("cost") > 0,
        F.struct(ratio.alias("ratio"), (-F.col("cost")).alias("neg_cost"), (-F.col("player_id")).alias("neg_id"),
                 F.col("name").alias("name"), F.col("score").alias("score"), F.col("cost").alias("cost")),
    ))
    g = cand.groupBy("pool_id", "role").agg(
        F.count(F.lit(1)).alias("num_candidates"),
        F.sum("cost").cast("long").alias("total_cost"),
        F.sum("score").cast("long").alias("total_score"),
        best.alias("_best"),
    )
    return g.select(
        "pool_id", "role", "num_candidates", "total_cost", "total_score",
        scaled_ratio("total_score", "total_cost", 100, 2).alias("score_per_100_cost"),
        (-F.col("_best.neg_id")).cast("long").alias("best_value_player_id"),
        F.col("_best.name").alias("best_value_name"),
        F.col("_best.score").cast("int").alias("best_value_score"),
        F.col("_best.cost").cast("int").alias("best_value_cost"),
    ).orderBy("pool_id", F.array_position(F.array(*[F.lit(r) for r in selection.DEFAULT_QUOTAS]), F.col("role")))
