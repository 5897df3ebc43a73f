"""Player profiles: counts and totals per position, leaders, roles, scores and eligibility.

Inputs are player tables whose ``position`` already holds codes (see
:func:`fieldfare.sources.players.normalize_positions`); a null position means
unknown.  Totals sum non-null values and give 0 when there are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldfare.operators.profile import table_profile
from fieldfare.operators.topk import leaders_by, top_row
from fieldfare.sources.players import ROLES

ROLE_ORDER = {r: i for i, r in enumerate(ROLES)}

# The statistic each role is scored on, and its sign.
ROLE_SCORES = {"FWD": ("goals_scored", 1), "MID": ("assists", 1), "DEF": ("goals_conceded", -1), "GKP": ("saves", 1)}

# Disqualifying records: 2 or more yellow cards, any red card, or an ICT index of 100 or less.
MAX_YELLOW_CARDS = 1
MAX_RED_CARDS = 0
MIN_ICT_EXCLUSIVE = 100

# Row ranges of the original single-pool export that fixed each role by file line.
EXPORT_ROLE_RANGES = ((1, 171, "DEF"), (172, 237, "FWD"), (238, 284, "GKP"), (285, None, "MID"))


def _known(players: DataFrame) -> DataFrame:
    return players.filter(F.col("position").isNotNull())


def _role_order(col: str | Column = "position") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(r) for r in ROLES]), c)


def players_table_profile(players: DataFrame) -> DataFrame:
    """Every column of the player table with its type and non-null count; all rows counted."""
    return table_profile(players)


def players_per_position(players: DataFrame) -> DataFrame:
    """Players per known position, all pools together, largest first."""
    return (
        _known(players).groupBy("position").agg(F.count(F.lit(1)).alias("num_players"))
        .orderBy(F.desc("num_players"), "position")
    )


def _total(column: str, name: str, decimal_type: str | None = None) -> Column:
    zero = F.lit(0).cast(decimal_type) if decimal_type else F.lit(0).cast("long")
    return F.coalesce(F.sum(column), zero).alias(name)


def total_by_position(players: DataFrame, column: str, name: str, decimal_type: str | None = None) -> DataFrame:
    """Sum of a season total per known position (a sum, not a mean), all pools together."""
    return (
        _known(players).groupBy("position").agg(_total(column, name, decimal_type))
        .orderBy(_role_order("position"))
    )


def goals_by_position(players: DataFrame) -> DataFrame:
    """Total goals scored per position."""
    return total_by_position(players, "goals_scored", "total_goals_scored")


def cost_by_position(players: DataFrame) -> DataFrame:
    """Total cost per position."""
    return total_by_position(players, "cost", "total_cost")


def influence_by_position(players: DataFrame) -> DataFrame:
    """Total influence score per position."""
    return total_by_position(players, "influence", "total_influence", "decimal(22,1)")


def creativity_by_position(players: DataFrame) -> DataFrame:
    """Total creativity score per position."""
    return total_by_position(players, "creativity", "total_creativity", "decimal(22,1)")


def threat_by_position(players: DataFrame) -> DataFrame:
    """Total threat score per position."""
    return total_by_position(players, "threat", "total_threat", "decimal(22,1)")


LEADER_TIEBREAK = ("pool_id", "row_no")


def leader(players: DataFrame, value: str) -> DataFrame:
    """``player_id, name, value`` of the player with the largest non-null value across all pools.

    Ties go to the smallest pool, then the earliest row of its export.
    """
    return top_row(players, value, LEADER_TIEBREAK).select("player_id", "name", value)


def top_scorer(players: DataFrame) -> DataFrame:
    """The player with the most goals."""
    return leader(players, "goals_scored")


def most_expensive(players: DataFrame) -> DataFrame:
    """The player with the highest cost."""
    return leader(players, "cost")


def most_influential(players: DataFrame) -> DataFrame:
    """The player with the highest influence."""
    return leader(players, "influence")


def most_creative(players: DataFrame) -> DataFrame:
    """The player with the highest creativity."""
    return leader(players, "creativity")


def most_threatening(players: DataFrame) -> DataFrame:
    """The player with the highest threat."""
    return leader(players, "threat")


LEADER_METRICS = ("goals_scored", "cost", "influence", "creativity", "threat")


def pool_leaders(players: DataFrame, metrics: Sequence[str] = LEADER_METRICS) -> DataFrame:
    """Per pool and metric, the leading player and the value; ties go to the earliest row."""
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(12,1)").alias("metric_value")) for m in metrics
    ])
    long = players.select("pool_id", "row_no", "player_id", "name", F.inline(entries))
    best = leaders_by(long, ["pool_id", "metric"], "metric_value", ["player_id", "name"], ["row_no"])
    return best.select("pool_id", "metric", "player_id", "name", "metric_value").orderBy(
        "pool_id", F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    )


def position_totals_by_pool(players: DataFrame) -> DataFrame:
    """Per pool and known position: player count and season totals."""
    return (
        _known(players).groupBy("pool_id", "position").agg(
            F.count(F.lit(1)).alias("num_players"),
            _total("goals_scored", "total_goals"),
            _total("assists", "total_assists"),
            _total("cost", "total_cost"),
            _total("ict", "total_ict", "decimal(22,1)"),
        ).orderBy("pool_id", _role_order("position"))
    )


def role_from_ranges(row_no: str | Column, ranges: Sequence[tuple[int, int | None, str]]) -> Column:
    """Role fixed by inclusive row ranges (an open upper end runs on); null outside every range."""
    r = F.col(row_no) if isinstance(row_no, str) else row_no
    expr = None
    for lo, hi, role in ranges:
        cond = (r >= lo) if hi is None else r.between(lo, hi)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


def candidate_roles(players: DataFrame, ranges: Sequence[tuple[int, int | None, str]] | None = None) -> DataFrame:
    """``pool_id, player_id, role`` for every candidate.

    By default the role is the position code and players of unknown position
    are not candidates.  ``ranges`` instead fixes roles by export row number,
    as the original single-pool model did (see ``EXPORT_ROLE_RANGES``).
    """
    role = F.col("position") if ranges is None else role_from_ranges("row_no", ranges)
    return players.select("pool_id", "player_id", role.alias("role")).filter(F.col("role").isNotNull())


def score_column(role: str | Column = "position") -> Column:
    """Selection score by role: goals (FWD), assists (MID), minus goals conceded (DEF), saves (GKP), else 0."""
    r = F.col(role) if isinstance(role, str) else role
    expr = None
    for code, (stat, sign) in ROLE_SCORES.items():
        value = F.col(stat) if sign > 0 else -F.col(stat)
        expr = F.when(r == code, value) if expr is None else expr.when(r == code, value)
    return expr.otherwise(F.lit(0)).cast("int")


def player_scores(players: DataFrame) -> DataFrame:
    """``player_id, role, score`` for every player (unknown positions score 0)."""
    return players.select("player_id", F.col("position").alias("role"), score_column("position").alias("score"))


def is_excluded() -> Column:
    """A disqualifying record; a comparison with null never disqualifies."""
    return (
        F.coalesce(F.col("yellow_cards") > MAX_YELLOW_CARDS, F.lit(False))
        | F.coalesce(F.col("red_cards") > MAX_RED_CARDS, F.lit(False))
        | F.coalesce(F.col("ict") <= MIN_ICT_EXCLUSIVE, F.lit(False))
    )


def eligible_players(players: DataFrame) -> DataFrame:
    """``pool_id, player_id`` of players without a disqualifying record."""
    return players.filter(~is_excluded()).select("pool_id", "player_id")
