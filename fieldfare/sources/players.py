"""The fantasy-player exports: reading them and normalising position spelling.

Some pools spell positions out (Goalkeeper, Defender, ...), others use codes
(GKP, DEF, ...).  Every analysis works on the codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.sources.readers import read_table

# Selection roles, in the order a squad lists them.
ROLES = ("GKP", "DEF", "MID", "FWD")

# Accepted spellings (lower case, trimmed) and the position code each means.
POSITION_SPELLINGS = {
    "gkp": "GKP",
    "goalkeeper": "GKP",
    "def": "DEF",
    "defender": "DEF",
    "mid": "MID",
    "midfielder": "MID",
    "fwd": "FWD",
    "forward": "FWD",
}


def position_code(col: str | Column = "position") -> Column:
    """Position code for a spelling, read case-insensitively after trimming; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for pair in POSITION_SPELLINGS.items() for x in pair])
    return F.try_element_at(lookup, F.lower(F.trim(c)))


def normalize_positions(players: DataFrame) -> DataFrame:
    """Replace ``position`` by its code; unknown spellings and nulls become null."""
    return players.withColumn("position", position_code("position"))


def read_players(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    """The player exports of every pool, with position codes unless ``normalize=False``."""
    players = read_table(spark, tables_dir, "fantasy_players")
    return normalize_positions(players) if normalize else players
