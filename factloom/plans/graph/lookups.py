"""One-hop graph queries. The graph is read from ``tables_dir`` if given, otherwise derived from the sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_first, expr

from factloom.functions.json_text import json_field
from factloom.operators.graph.properties import (
    max_edge_property,
    type_counts,
    typed_degrees,
    typed_neighbours,
    with_subject,
)
from factloom.operators.pairs import add_reverse_edges
from factloom.operators.skew import join_lookup
from factloom.plans.graph import model
from factloom.plans.graph.loads import graph_build
from factloom.sources import Warehouse, loaded_table, read_source, read_table


class _SourceBackedGraph:
    """Graph views derived from the source data."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.vertices = model.all_vertices(*model.read_graph_sources(spark, data_dir))
        self._details = read_source(spark, data_dir, "game_details")

    def edges(self, with_subjects: bool = False) -> DataFrame:
        appearances_df = model.materialize_appearances(self._details)
        return model.build_appearance_edges(
            appearances_df, vertices=self.vertices if with_subjects else None
        )

    def plays_in(self) -> DataFrame:
        return model.build_plays_in_edges(
            model.appearances(self._details, model.PLAYS_IN_PROPERTIES)
        )

    def plays_on(self) -> DataFrame:
        return model.build_plays_on_edges(self._details)

    def pair_totals(self) -> DataFrame:
        return model.pair_totals(model.materialize_appearances(self._details))


class _TableBackedGraph:
    """The same views as ``_SourceBackedGraph``, read from the vertices and edges tables."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self.vertices = read_table(spark, tables_dir, model.VERTICES)
        self._table = loaded_table(spark, tables_dir, model.EDGES)
        self._edges = self._table.read()

    def edges(self, with_subjects: bool = False) -> DataFrame:
        edges = self._edges.filter("edge_type != 'plays_on'")
        return with_subject(self.vertices, edges) if with_subjects else edges

    def plays_in(self) -> DataFrame:
        return self._edges.filter("edge_type = 'plays_in'")

    def plays_on(self) -> DataFrame:
        if "plays_on" not in self._table.partitions():
            raise FileNotFoundError(
                "the plays_on edges have not been loaded; build the graph with plays_on"
            )
        return self._table.read(["plays_on"])

    def pair_totals(self) -> DataFrame:
        return self._edges.filter(col("edge_type").isin(*model.PAIR_TYPES)).select(
            *(
                col(f"{side}_identifier").cast("bigint").alias(f"{side}_id")
                for side in ("subject", "object")
            ),
            "edge_type",
            *(
                json_field("properties", name, "bigint").alias(name)
                for name in model.PAIR_PROPERTIES
            ),
        )


def _get_graph(
    spark: SparkSession, data_dir: str, tables_dir: str | None
) -> _SourceBackedGraph | _TableBackedGraph:
    return (
        _SourceBackedGraph(spark, data_dir)
        if tables_dir is None
        else _TableBackedGraph(spark, tables_dir)
    )


def edges_with_subject(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each player-to-game and player-to-player edge with the properties of its subject vertex."""
    return _get_graph(spark, data_dir, tables_dir).edges(with_subjects=True)


def edge_type_counts(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Count the edges of each of the four types."""
    graph = _get_graph(spark, data_dir, tables_dir)
    return type_counts(graph.edges().unionByName(graph.plays_on()), "edge_type")


def player_best_game_points(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return max single-game points per player name from the JSON properties, sorted descending with nulls first."""
    graph = _get_graph(spark, data_dir, tables_dir)
    return (
        max_edge_property(
            graph.vertices.filter("type = 'player'"),
            graph.plays_in(),
            "player_name",
            "pts",
        )
        .withColumnRenamed("pts", "max_points_in_a_game")
        .orderBy(desc_nulls_first("max_points_in_a_game"), "player_name")
    )


def player_opponents(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each player's opponents, with head-to-head game counts and both players' points in those games."""
    graph = _get_graph(spark, data_dir, tables_dir)
    opponent_pairs = graph.pair_totals().filter("edge_type = 'plays_against'")
    edges = add_reverse_edges(
        opponent_pairs, ("subject_id", "object_id"), ("subject_points", "object_points")
    )
    names = graph.vertices.filter("type = 'player'").select(
        "identifier",
        json_field("properties", "player_name", "string").alias("player_name"),
    )
    return join_lookup(
        edges.withColumn("identifier", expr("string(subject_id)")),
        names,
        ["identifier"],
    ).selectExpr(
        "subject_id AS player_id",
        "object_id AS opponent_id",
        "player_name",
        "num_games",
        "subject_points AS player_points",
        "object_points AS opponent_points",
    )


def team_rosters(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each team vertex with its all-time roster by traversing plays_on edges in reverse."""
    graph = _get_graph(spark, data_dir, tables_dir)
    return typed_neighbours(
        graph.vertices, graph.plays_on(), "team", "plays_on", both=True
    ).selectExpr(
        "subject_identifier AS team_identifier",
        "subject_properties AS team_properties",
        "object_identifier AS player_identifier",
        "edge_properties",
    )


def graph_integrity_audit(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Compute vertex degrees for all four edge types, and find isolated vertices and dangling edges.

    The audit does not modify the stored tables. Without ``tables_dir``, a temporary graph is built first.
    """
    if tables_dir is None:
        tables_dir = Warehouse(spark).path
        graph_build(spark, data_dir, tables_dir, plays_on=True)
    graph = _TableBackedGraph(spark, tables_dir)
    edges = graph.edges().unionByName(graph.plays_on())
    return typed_degrees(
        graph.vertices, edges, ["plays_in", "plays_on", "shares_team", "plays_against"]
    )
