"""Projections and squads judged by the games of the following season.

``players`` is the season export with position codes and ``games`` holds one row per
player and game of the season after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfare.functions.draws import rate_per_period
from fieldfare.operators import selection
from fieldfare.plans.players import ROLE_SCORES
from fieldfare.plans.squads import squad_candidates
from fieldfare.session import cut_lineage

MINUTES_PER_GAME = 90.0


def role_statistic(role: str = "role") -> Column:
    """What a role is measured by: goals (FWD), assists (MID), goals conceded (DEF), saves (GKP); null without a role."""
    found = None
    for code, (stat, _) in ROLE_SCORES.items():
        is_role = F.col(role) == code
        found = F.when(is_role, F.col(stat)) if found is None else found.when(is_role, F.col(stat))
    return found


def _rated(players: DataFrame, per_minutes: float) -> DataFrame:
    """``player_id, role, rate`` of players with a position; the rate is null if minutes or statistic are."""
    known = players.filter(F.col("position").isNotNull()).withColumnRenamed("position", "role")
    return known.select("player_id", "role", rate_per_period(role_statistic(), "minutes", per_minutes).alias("rate"))


def _played(players: DataFrame, games: DataFrame, per_minutes: float) -> DataFrame:
    """Games with minutes and the role's statistic known, as ``player_id, role, rate, minutes, stat``."""
    # Players are the smaller side by far: hashed, they spare sorting all games.
    joined = _rated(players, per_minutes).hint("shuffle_hash").join(games.withColumnRenamed("minutes", "_minutes"), "player_id")
    return joined.select("player_id", "role", "rate", F.col("_minutes").alias("minutes"), role_statistic().alias("stat")).filter(
        F.col("minutes").isNotNull() & F.col("stat").isNotNull())


def projection_backtest(players: DataFrame, games: DataFrame) -> DataFrame:
    """Per player with games: the projected rate per 90 minutes against what the following season brought."""
    seen = _played(players, games, MINUTES_PER_GAME).groupBy("player_id", "role", F.col("rate").alias("projected_rate")).agg(
        F.sum("minutes").alias("observed_minutes"), F.sum("stat").alias("observed_total"))
    expected = F.col("projected_rate") * F.col("observed_minutes") / F.lit(MINUTES_PER_GAME)
    return seen.withColumn("expected_total", expected).withColumn("error", F.col("observed_total") - F.col("expected_total"))


def projection_model_test(players: DataFrame, games: DataFrame) -> DataFrame:
    """Per role: how well two models foretell whether a game brings an event, by mean squared error.

    One model allows a single event per game, with the expected number as its probability; the
    other is Poisson.  Players without a rate are left out.
    """
    expected = F.col("rate") * F.col("minutes")
    chances = _played(players, games, 1.0).filter(F.col("rate").isNotNull()).select(
        "role", F.when(F.col("stat") >= 1, 1.0).otherwise(0.0).alias("event"),
        F.least(F.lit(1.0), expected).alias("single"), (-F.expm1(-expected)).alias("poisson"))

    def error(model: str) -> Column:
        return F.avg((F.col(model) - F.col("event")) * (F.col(model) - F.col("event"))).alias(f"{model}_error")

    return chances.groupBy("role").agg(
        F.count(F.lit(1)).alias("num_games"), F.avg("event").alias("observed_share"), F.avg("single").alias("single_share"),
        F.avg("poisson").alias("poisson_share"), error("single"), error("poisson"),
    )


def squad_season_backtest(players: DataFrame, games: DataFrame, quotas: dict[str, int] | None = None,
                          budget: int = selection.DEFAULT_BUDGET) -> DataFrame:
    """Per pool with a squad: the score it was chosen for, what it brought next season, and what a blind pick would bring.

    A blind pick takes each role's places at random among the same candidates, so its expected score is the
    role's mean next score for each place.  Players without games next season bring 0.
    """
    quotas = dict(quotas or selection.DEFAULT_QUOTAS)
    stats = sorted({stat for stat, _ in ROLE_SCORES.values()})
    totals = games.groupBy("player_id").agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in stats))
    sign = F.when(F.col("role") == "DEF", -1).otherwise(1)
    candidates = squad_candidates(players)
    judged = candidates.join(totals, "player_id", "left").select(
        "pool_id", "player_id", "role", "score", F.coalesce(sign * role_statistic(), F.lit(0)).alias("next"),
        F.coalesce("goals_scored", F.lit(0)).alias("goals"))
    places = F.create_map(*(F.lit(x) for pair in quotas.items() for x in pair))
    blind = judged.groupBy("pool_id", "role").agg((places[F.col("role")] * F.avg("next")).alias("_blind")).groupBy("pool_id").agg(
        F.sum("_blind").alias("blind_score"))
    chosen = selection.select_squads(candidates, quotas, budget).select("pool_id", "player_id")
    squads = judged.join(chosen, ["pool_id", "player_id"]).groupBy("pool_id").agg(
        F.sum("score").alias("predicted_score"), F.sum("next").alias("realised_score"), F.sum("goals").alias("realised_goals"))
    return squads.join(blind, "pool_id").select(
        "pool_id", "predicted_score", "realised_score", "realised_goals", "blind_score").orderBy("pool_id")


ROUNDS = 38
ROUND_BITS = 6
#: Players whose rounds one task lists.
PLAYERS_PER_TASK = 50_000


def _running_results(players: DataFrame, games: DataFrame, rounds: int) -> DataFrame:
    """Candidates with ``_so_far``, what they brought before round 1, 2 and so on, and at last in all ``rounds``."""
    tasks = max(players.sparkSession.sparkContext.defaultParallelism, -(-players.count() // PLAYERS_PER_TASK))
    candidates = squad_candidates(players).repartition(tasks, "player_id").hint("shuffle_hash")
    stats = sorted({stat for stat, _ in ROLE_SCORES.values()})
    # A game without any of the statistics adds nothing to a sum, so it need not move.
    counts = F.greatest(*(F.col(stat) != 0 for stat in stats))
    played = games.filter(F.col("round").between(1, rounds) & counts).select("player_id", "round", *stats).repartition(tasks, "player_id")
    sign = F.when(F.col("role") == "DEF", -1).otherwise(1)
    own = ["pool_id", "player_id", "role", "cost", "score"]
    results = candidates.join(played, "player_id", "left").select(*own, "round", (sign * role_statistic()).alias("_result"))
    before = (F.sum(F.when(F.col("round") < r, F.col("_result"))) for r in range(1, rounds + 2))
    return results.groupBy(*own).agg(F.array(*(F.coalesce(total, F.lit(0)) for total in before)).alias("_so_far"))


def squad_repick_replay(players: DataFrame, games: DataFrame, quotas: dict[str, int] | None = None,
                        budget: int = selection.DEFAULT_BUDGET, rounds: int = ROUNDS) -> DataFrame:
    """Per pool and round: what a squad chosen anew on the results so far brings, and what the first squad brings.

    Before each round every candidate's score is last season's plus that of the rounds already played.  All rounds of
    all pools are solved together, each as a pool of its own.  A candidate stays one row with its running results; rounds
    are listed only on the way into the selection, which drops most of them before anything moves.
    """
    candidates = cut_lineage(_running_results(players, games, rounds))
    every_round = F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")
    before = F.element_at("_so_far", F.col("round"))
    each = candidates.select("*", every_round).select(
        (F.shiftleft("pool_id", ROUND_BITS) + F.col("round")).alias("pool_id"), "player_id", "role", "cost",
        (F.col("score") + before).cast("int").alias("score"))
    pool = F.shiftright("pool_id", ROUND_BITS)
    chosen = cut_lineage(selection.select_squads(each, quotas, budget).select(
        pool.alias("pool_id"), (F.col("pool_id") - F.shiftleft(pool, ROUND_BITS)).cast("int").alias("round"), "player_id"))

    def brought(squads: DataFrame, name: str) -> DataFrame:
        return squads.groupBy("pool_id", "round").agg(F.sum(F.element_at("_so_far", F.col("round") + 1) - before).alias(name))

    results = candidates.select("pool_id", "player_id", "_so_far")
    repicked = brought(chosen.join(results, ["pool_id", "player_id"]), "repicked_score")
    first = chosen.filter(F.col("round") == 1).select("pool_id", "player_id").join(results, ["pool_id", "player_id"])
    kept = brought(first.select("*", every_round), "kept_score")
    return repicked.join(kept, ["pool_id", "round"]).select("pool_id", "round", "repicked_score", "kept_score")
