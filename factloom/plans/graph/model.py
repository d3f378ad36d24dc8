"""Graph table specs and types, and the transformations that build vertices and edges from the sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    sort_array,
    when,
)

from factloom.operators.graph.properties import (
    EDGE_KEY,
    VERTEX_KEY,
    to_edges,
    to_vertices,
    with_subject,
)
from factloom.operators.pairs import (
    BLOCK_SIZE,
    GroupSizes,
    cooccurrences,
    compute_group_sizes,
    estimate_pairing_tasks,
)
from factloom.operators.skew import (
    ROWS_PER_TASK,
    SaltedLayout,
    hot_keys,
    hash_salt,
    estimate_num_partitions,
)
from factloom.plans.games.model import dedup_non_null_keys
from factloom.scratch import materialize, materialize_with_count
from factloom.sources import TableSpec, read_source

# Allowed vertex and edge types.
VERTEX_TYPES = ("player", "team", "game")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

VERTICES = TableSpec(
    name="vertices",
    schema="identifier string, type string, properties string",
    key=VERTEX_KEY,
    partition_by="type",
    domains={"type": VERTEX_TYPES},
)
EDGES = TableSpec(
    name="edges",
    schema=", ".join(f"{name} string" for name in (*EDGE_KEY, "properties")),
    key=EDGE_KEY,
    partition_by="edge_type",
    domains={
        "subject_type": VERTEX_TYPES,
        "object_type": VERTEX_TYPES,
        "edge_type": EDGE_TYPES,
    },
)

# Edge properties, in JSON serialization order.
PLAYS_IN_PROPERTIES = ("start_position", "pts", "team_id", "team_abbreviation")
PAIR_PROPERTIES = ("num_games", "subject_points", "object_points")

PAIR_TYPES = ("plays_against", "shares_team")
PAIR_KEY = ("subject_id", "object_id", "edge_type")

# Sized so a player's pairs for one salt value fit in one task, even if every game has BLOCK_SIZE players.
GAMES_PER_SALT = ROWS_PER_TASK // BLOCK_SIZE


def read_graph_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the games, box scores and teams from ``data_dir``."""
    return tuple(
        read_source(spark, data_dir, name)
        for name in ("games", "game_details", "teams")
    )


def appearances(details: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate box scores by game and player, keeping the lower team id if a player is listed for both teams."""
    return dedup_non_null_keys(details, ["game_id", "player_id"], columns)


def build_game_vertices(games: DataFrame) -> DataFrame:
    """Build a vertex per game with its score and winner. The winner is the away team unless a home win is recorded."""
    winner = when(col("home_team_wins") == 1, col("team_id_home")).otherwise(
        col("team_id_away")
    )
    return to_vertices(
        dedup_non_null_keys(games, ["game_id"]),
        ("game_id", "game"),
        "pts_home",
        "pts_away",
        winner.alias("winning_team"),
    )


def build_player_vertices(details: DataFrame, dedup: bool = False) -> DataFrame:
    """Build a vertex per player with name, career totals and teams.

    Totals include every raw row. With ``dedup``, each game is counted once, so the totals match the edges.
    """
    box_scores = (
        appearances(details, ["team_id", "player_name", "pts"]) if dedup else details
    )
    teams = sort_array(collect_set("team_id"))
    career_totals = (
        box_scores.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            F.max("player_name").alias("player_name"),
            count("*").alias("number_of_games"),
            F.sum("pts").alias("total_points"),
            when(bool_or(isnull("team_id")), array_append(teams, None))
            .otherwise(teams)
            .alias("teams"),
        )
    )
    return to_vertices(
        career_totals, ("player_id", "player"), *career_totals.columns[1:]
    )


def build_team_vertices(teams: DataFrame) -> DataFrame:
    """Build a vertex per team."""
    deduped = dedup_non_null_keys(teams, ["team_id"]).withColumnRenamed(
        "yearfounded", "year_founded"
    )
    return to_vertices(
        deduped,
        ("team_id", "team"),
        "abbreviation",
        "nickname",
        "city",
        "arena",
        "year_founded",
    )


def all_vertices(games: DataFrame, details: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the union of the game, player and team vertices."""
    return (
        build_game_vertices(games)
        .unionByName(build_player_vertices(details))
        .unionByName(build_team_vertices(teams))
    )


def build_plays_in_edges(appearances_df: DataFrame) -> DataFrame:
    """Build a player-to-game edge for each appearance."""
    return to_edges(
        appearances_df,
        ("player_id", "player"),
        ("game_id", "game"),
        lit("plays_in"),
        *PLAYS_IN_PROPERTIES,
    )


def build_plays_on_edges(details: DataFrame) -> DataFrame:
    """Build an edge from each player to each team that listed them, with the distinct game count."""
    game_counts = (
        details.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
        .groupBy("player_id", "team_id")
        .agg(count_distinct("game_id").alias("num_games"))
    )
    return to_edges(
        game_counts,
        ("player_id", "player"),
        ("team_id", "team"),
        lit("plays_on"),
        "num_games",
    )


def measure_game_sizes(
    appearances_df: DataFrame, weight: str | None = None
) -> GroupSizes:
    """Count the appearances per game. See ``compute_group_sizes`` for ``weight``."""
    return compute_group_sizes(appearances_df, ["game_id"], "player_id", weight)


def build_player_pairs(
    appearances_df: DataFrame,
    carried: Sequence[str] = (),
    sizes: GroupSizes | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Build one row per game and player pair from materialized appearances. The subject has the higher id.

    Players are teammates if their team abbreviations are non-null and equal, and opponents otherwise. Each
    ``carried`` column is included for both players, prefixed with ``subject_`` and ``object_``. See
    ``cooccurrences`` for ``site``. If omitted, ``sizes`` is computed with ``measure_game_sizes``.
    """
    rosters = appearances_df.select(
        "game_id", "player_id", "team_abbreviation", *carried
    )
    sizes = sizes or measure_game_sizes(rosters)
    num_tasks = max(estimate_pairing_tasks(sizes), min_tasks)
    return cooccurrences(
        rosters, ["game_id"], "player_id", num_tasks=num_tasks, sizes=sizes
    ).selectExpr(
        "site",
        "subject.player_id AS subject_id",
        "object.player_id AS object_id",
        "if(subject.team_abbreviation = object.team_abbreviation, 'shares_team', 'plays_against') AS edge_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in carried
            for side in ("subject", "object")
        ),
    )


def pair_totals(
    appearances_df: DataFrame,
    sizes: GroupSizes | None = None,
    layout: SaltedLayout | None = None,
) -> DataFrame:
    """Aggregate game counts and points by player pair and edge type.

    With a ``layout``, the result is partitioned by ``salt`` and ``subject_id``, and ``subject_id`` is cast to
    string to match the vertex identifier.
    """
    agg_exprs = (
        count("*").alias("num_games"),
        F.sum("subject_pts").alias("subject_points"),
        F.sum("object_pts").alias("object_points"),
    )
    if layout is None:
        return (
            build_player_pairs(appearances_df, ["pts"], sizes)
            .groupBy(*PAIR_KEY)
            .agg(*agg_exprs)
        )
    # Double the task count: aggregating by site holds each pair twice, as a partial and a final aggregate.
    pairs = build_player_pairs(
        appearances_df, ["pts"], sizes, min_tasks=2 * layout.num_tasks
    )
    by_site = (
        pairs.groupBy("site", *PAIR_KEY)
        .agg(*agg_exprs)
        .withColumn("subject_id", expr("string(subject_id)"))
    )
    salted = layout.deal(by_site.drop("site"), "subject_id", hash_salt("object_id"))
    return salted.groupBy("salt", *PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in PAIR_PROPERTIES)
    )


def build_pair_edges(
    appearances_df: DataFrame,
    sizes: GroupSizes | None = None,
    layout: SaltedLayout | None = None,
) -> DataFrame:
    """Build teammate and opponent edges from ``pair_totals``."""
    endpoints = ("subject_id", "player"), ("object_id", "player")
    totals = pair_totals(appearances_df, sizes, layout)
    return to_edges(
        totals,
        *endpoints,
        col("edge_type"),
        *PAIR_PROPERTIES,
        carried=["salt"] if layout else [],
    )


def materialize_appearances(details: DataFrame) -> DataFrame:
    """Materialize ``appearances`` with the columns needed for edges, so downstream steps can reuse the result."""
    return materialize(appearances(details, PLAYS_IN_PROPERTIES), "appearances")


def build_appearance_edges(
    appearances_df: DataFrame,
    sizes: GroupSizes | None = None,
    vertices: DataFrame | None = None,
) -> DataFrame:
    """Build player-to-game and player-to-player edges from the output of ``materialize_appearances``.

    If ``vertices`` is given, each edge is joined to its subject vertex using ``with_subject``. The pair
    aggregation and the join share a partitioning, so pairs are still shuffled only once.
    """
    sizes = sizes or measure_game_sizes(appearances_df)
    if vertices is None:
        return build_plays_in_edges(appearances_df).unionByName(
            build_pair_edges(appearances_df, sizes)
        )
    materialized_vertices, num_vertices = materialize_with_count(vertices, "vertices")
    hot_player_ids = hot_keys(appearances_df, ["player_id"], GAMES_PER_SALT).withColumn(
        "player_id", expr("string(player_id)")
    )
    layout = SaltedLayout(
        hot_player_ids,
        estimate_num_partitions(
            appearances_df.sparkSession, sizes.num_pairs + num_vertices
        ),
    )
    pair_edges = with_subject(
        materialized_vertices, build_pair_edges(appearances_df, sizes, layout), layout
    )
    return with_subject(
        materialized_vertices, build_plays_in_edges(appearances_df)
    ).unionByName(pair_edges)
