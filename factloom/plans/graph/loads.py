"""Load jobs for the vertices and edges tables.

Both tables are partitioned by type. Each load overwrites only its own partitions, so reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factloom.concurrency import run_concurrently
from factloom.operators.graph.properties import type_counts
from factloom.plans.graph import model
from factloom.plans.graph.model import EDGES, VERTICES
from factloom.scratch import release
from factloom.sources import Table, TableSpec, Warehouse, read_source


def _load_types(
    df: DataFrame, output_dir: str | None, spec: TableSpec, *types: str
) -> DataFrame:
    table = Warehouse(df.sparkSession, output_dir).table(spec)
    table.replace_partitions(df, types)
    return table.read(types)


def game_vertices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a vertex for each game, with its score and winner."""
    vertices = model.build_game_vertices(read_source(spark, data_dir, "games"))
    return _load_types(vertices, output_dir, VERTICES, "game")


def player_vertices_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dedup: bool = False,
) -> DataFrame:
    """Load a vertex for each player, with name, career totals and teams.

    Totals include every raw row. With ``dedup``, rows are first deduplicated by game and player.
    """
    vertices = model.build_player_vertices(
        read_source(spark, data_dir, "game_details"), dedup
    )
    return _load_types(vertices, output_dir, VERTICES, "player")


def player_vertices_deduplicated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load player vertices from deduplicated rows, so games, points and teams match the plays_in edges."""
    return player_vertices_load(spark, data_dir, output_dir, dedup=True)


def team_vertices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a vertex for each team."""
    vertices = model.build_team_vertices(read_source(spark, data_dir, "teams"))
    return _load_types(vertices, output_dir, VERTICES, "team")


def plays_in_edges_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an edge from each player to each game whose box score lists them."""
    appearances_df = model.appearances(
        read_source(spark, data_dir, "game_details"), model.PLAYS_IN_PROPERTIES
    )
    return _load_types(
        model.build_plays_in_edges(appearances_df), output_dir, EDGES, "plays_in"
    )


def plays_on_edges_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an edge from each player to each of their teams."""
    edges = model.build_plays_on_edges(read_source(spark, data_dir, "game_details"))
    return _load_types(edges, output_dir, EDGES, "plays_on")


def player_pair_edges_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the teammate and opponent edges between players who were listed for the same game."""
    edges = model.build_pair_edges(
        model.materialize_appearances(read_source(spark, data_dir, "game_details"))
    )
    return _load_types(edges, output_dir, EDGES, *model.PAIR_TYPES)


def graph_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plays_on: bool = False,
) -> DataFrame:
    """Fully rebuild the vertices and edges tables and return their row counts by type.

    Player-to-team edges, which ``team_rosters`` requires, are written only if ``plays_on`` is set.
    """
    games, details, teams = model.read_graph_sources(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    write_graph(warehouse, games, details, teams, plays_on)
    return _count_written_rows(warehouse.table(VERTICES)).unionByName(
        _count_written_rows(warehouse.table(EDGES))
    )


def write_graph(
    warehouse: Warehouse,
    games: DataFrame,
    details: DataFrame,
    teams: DataFrame,
    plays_on: bool,
) -> None:
    """Overwrite the vertices and edges tables with the graph built from the given sources."""

    def write_vertices() -> None:
        warehouse.table(VERTICES).replace(model.all_vertices(games, details, teams))

    def write_edges() -> None:
        appearances_df = model.materialize_appearances(details)
        edges = model.build_appearance_edges(appearances_df)
        warehouse.table(EDGES).replace(
            edges.unionByName(model.build_plays_on_edges(details))
            if plays_on
            else edges
        )
        release(appearances_df)

    run_concurrently(warehouse.spark, write_vertices, write_edges)
    if plays_on:
        warehouse.table(EDGES).declare(["plays_on"])


def _count_written_rows(table: Table) -> DataFrame:
    counts = type_counts(table.read(), table.spec.partition_by).toDF("type", "num_rows")
    return counts.select(lit(table.spec.name).alias("table_name"), "*")
