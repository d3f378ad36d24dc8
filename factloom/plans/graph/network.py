"""Player network analysis: similarity, distance, centrality and community detection.

Two players are teammates in a game if their team abbreviations for that game are non-null and equal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, zeroifnull

from factloom.operators.graph.communities import top_k_neighbours, propagate_labels
from factloom.operators.graph.components import connected_components
from factloom.operators.graph.distances import with_hops
from factloom.operators.graph.embeddings import embed_vertices
from factloom.operators.graph.linear import pagerank
from factloom.operators.graph.links import build_link_graph
from factloom.operators.graph.triangles import triangle_counts
from factloom.operators.ranking import top_k_per_group
from factloom.operators.similarity import similar_sets
from factloom.operators.skew import join_lookup, with_group_totals
from factloom.plans.graph.model import appearances
from factloom.scratch import materialize
from factloom.sources import read_source

_LINEUP_KEY_EXPR = "concat(game_id, ':', team_abbreviation)"

# Embedding weight of a game played as opponents, relative to 1 for a game played as teammates.
_OPPONENT_WEIGHT = 0.25


def _materialize_lineups(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the mapping of players (``id``) to per-game team lineups (``group``, null if unknown)."""
    appearances_df = appearances(
        read_source(spark, data_dir, "game_details"), ["team_abbreviation", *columns]
    )
    return materialize(
        appearances_df.selectExpr(
            "player_id AS id", f"{_LINEUP_KEY_EXPR} AS group", *columns
        ),
        "lineups",
    )


def _materialize_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mapping of players (``id``) to games (``group``)."""
    appearances_df = appearances(read_source(spark, data_dir, "game_details"), [])
    return materialize(
        appearances_df.selectExpr("player_id AS id", "game_id AS group"), "rosters"
    )


def top_teammates(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return each player's most frequent teammates, breaking ties by lowest id."""
    return top_k_neighbours(
        build_link_graph(_materialize_lineups(spark, data_dir)), places
    ).selectExpr(
        "id AS player_id",
        "place AS teammate_rank",
        "neighbour AS teammate_id",
        "weight AS num_games",
    )


def teammate_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's triangle count and local clustering coefficient in the teammate graph."""
    counts = triangle_counts(build_link_graph(_materialize_lineups(spark, data_dir)))
    return counts.withColumnsRenamed({"id": "player_id", "degree": "num_teammates"})


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, each identified by its minimum player id."""
    components = connected_components(_materialize_lineups(spark, data_dir))
    return with_group_totals(
        components, ["component"], component_id=F.min("id"), component_size=count("*")
    ).selectExpr("id AS player_id", "component_id", "component_size")


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's hop distance from the top scorer in their component of the teammate graph."""
    lineups = _materialize_lineups(spark, data_dir, "pts")
    components = connected_components(lineups)
    points = lineups.groupBy("id").agg(zeroifnull(F.sum("pts")).alias("points"))
    top_scorers = top_k_per_group(
        components.join(points, "id"), ["component"], [desc("points"), "id"], 1, "place"
    )
    players = join_lookup(
        components,
        top_scorers.selectExpr("component", "id AS source_id"),
        ["component"],
    )
    distances = with_hops(
        players.withColumn("is_source", expr("id = source_id")), lineups
    )
    return distances.selectExpr("id AS player_id", "source_id", "hops")


def player_communities(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Detect communities of frequent teammates using label propagation."""
    labels = propagate_labels(
        build_link_graph(_materialize_lineups(spark, data_dir)), steps
    )
    return with_group_totals(
        labels, ["label"], community_size=count("*")
    ).withColumnsRenamed({"id": "player_id", "label": "community_id"})


def player_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each player's PageRank over teammate and opponent edges, weighted by shared games."""
    return pagerank(_materialize_rosters(spark, data_dir), damping).withColumnRenamed(
        "id", "player_id"
    )


def approx_similar_players(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.7
) -> DataFrame:
    """Find player pairs by Jaccard similarity of their games. A few may be missed, but reported metrics are exact."""
    pairs = similar_sets(
        _materialize_rosters(spark, data_dir), "id", "group", min_jaccard
    )
    return pairs.toDF("subject_id", "object_id", "common_games", "jaccard")


def player_graph_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Compute a unit-length embedding per player. The dot product of two measures neighbourhood similarity.

    Each embedding combines the player's one-hop and two-hop neighbours, both teammates and opponents.
    """
    appearances_df = appearances(
        read_source(spark, data_dir, "game_details"), ["team_abbreviation"]
    )
    # Teammates share both the game and the lineup, so their two weights sum to 1.
    game = f"struct(string(game_id) AS group, {_OPPONENT_WEIGHT}D AS weight)"
    lineup = f"struct({_LINEUP_KEY_EXPR} AS group, {1 - _OPPONENT_WEIGHT}D AS weight)"
    memberships = materialize(
        appearances_df.selectExpr(
            "player_id AS id", f"inline(array({game}, {lineup}))"
        ),
        "circles",
    )
    return embed_vertices(memberships, dimensions).withColumnRenamed("id", "player_id")
