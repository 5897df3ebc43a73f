"""Player jobs: load the exports, write the profile tables, select squads and project them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfare.jobs.tables import publish_tables, read_snapshot, write_snapshot
from fieldfare.operators.aggregates import histogram
from fieldfare.operators.joins import keep_members
from fieldfare.plans import players, projections, squads
from fieldfare.session import cut_lineage, new_run_folder
from fieldfare.sources.players import normalize_positions
from fieldfare.sources.readers import read_csv, table_path
from fieldfare.sources.schemas import FANTASY_PLAYERS_SCHEMA

PROFILE_BINS = 20


def read_exports(spark: SparkSession, source: str) -> DataFrame:
    """The season exports at ``source`` (Parquet file or folder), read with their declared schema."""
    return spark.read.schema(FANTASY_PLAYERS_SCHEMA).parquet(source)


def load_player_exports(spark: SparkSession, source: str, players_root: str) -> DataFrame:
    """Publish the players table: every row, positions normalised to codes; return it."""
    table = normalize_positions(read_exports(spark, source))
    write_snapshot(table, players_root)
    return read_snapshot(spark, players_root, FANTASY_PLAYERS_SCHEMA)


def load_player_csv(spark: SparkSession, source: str, players_root: str) -> DataFrame:
    """Publish the players table from CSV exports with a header row; otherwise like :func:`load_player_exports`."""
    write_snapshot(normalize_positions(read_csv(spark, source, FANTASY_PLAYERS_SCHEMA)), players_root)
    return read_snapshot(spark, players_root, FANTASY_PLAYERS_SCHEMA)


def player_profile_report(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Publish the tables behind each profile chart and leader line; return ``table_name, num_rows, path``."""
    raw = read_exports(spark, source)
    table = normalize_positions(raw)
    tables = {
        "table_profile": players.players_table_profile(raw),
        "players_per_position": players.players_per_position(table),
        "cost_histogram": histogram(table, "cost", PROFILE_BINS),
        "goals_by_position": players.goals_by_position(table),
        "cost_by_position": players.cost_by_position(table),
        "influence_by_position": players.influence_by_position(table),
        "creativity_by_position": players.creativity_by_position(table),
        "threat_by_position": players.threat_by_position(table),
        "top_scorer": players.top_scorer(table),
        "most_expensive": players.most_expensive(table),
        "most_influential": players.most_influential(table),
        "most_creative": players.most_creative(table),
        "most_threatening": players.most_threatening(table),
        "position_totals_by_pool": players.position_totals_by_pool(table),
        "pool_leaders": players.pool_leaders(table),
    }
    index = publish_tables(spark, tables, output_root)
    return spark.createDataFrame(index, "table_name string, num_rows bigint, path string")


def squad_selection_run(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Select every pool's squad, publish it and the per-pool totals; return the squads.

    Squad rows: ``pool_id, player_id, name, role, cost, score``.
    """
    table = normalize_positions(read_exports(spark, source))
    chosen = squads.chosen_squads(table)
    squads_root = os.path.join(output_root, "squads")
    write_snapshot(chosen, squads_root)
    published = read_snapshot(spark, squads_root)
    write_snapshot(squads.squad_totals_of(published, table), os.path.join(output_root, "squad_totals"))
    return published.select("pool_id", "player_id", "name", "role", "cost", "score")


PROJECTIONS = {
    "goals": projections.project_goals,
    "assists": projections.project_assists,
    "conceded": projections.project_conceded,
    "saves": projections.project_saves,
}


def squad_projection_run(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Select each pool's squad, then project its members' per-game output and publish it.

    Returns all projections in one table: ``metric, pool_id, player_id, name,
    rate_per_game, expected, sampled``.
    """
    table = normalize_positions(read_exports(spark, source))
    chosen = cut_lineage(squads.chosen_squads(table).select("pool_id", "player_id"))
    members = keep_members(table, chosen, ["pool_id", "player_id"])
    parts = []
    for metric, project in PROJECTIONS.items():
        out = project(members).join(members.select("player_id", "pool_id"), "player_id")
        parts.append(out.select(
            F.lit(metric).alias("metric"), "pool_id", "player_id", "name", "rate_per_game", "expected",
            F.col("sampled").cast("double").alias("sampled"),
        ))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    root = os.path.join(output_root, "squad_projections")
    write_snapshot(combined, root)
    return read_snapshot(spark, root)


def load_player_exports_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`load_player_exports` from ``tables_dir`` into a fresh folder under the output root."""
    return load_player_exports(spark, table_path(tables_dir, "fantasy_players"), new_run_folder(spark, "players"))


def player_profile_report_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`player_profile_report` from ``tables_dir`` into a fresh folder under the output root."""
    return player_profile_report(spark, table_path(tables_dir, "fantasy_players"),
                                 new_run_folder(spark, "player-profile"))


def squad_selection_run_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`squad_selection_run` from ``tables_dir`` into a fresh folder under the output root."""
    return squad_selection_run(spark, table_path(tables_dir, "fantasy_players"), new_run_folder(spark, "squads"))


def squad_projection_run_into_run_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`squad_projection_run` from ``tables_dir`` into a fresh folder under the output root."""
    return squad_projection_run(spark, table_path(tables_dir, "fantasy_players"),
                                new_run_folder(spark, "squad-projections"))
