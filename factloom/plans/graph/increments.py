"""Incremental loads that add games to the stored graph without a full rebuild.

Career and pair totals are additive, so totals for new games are added to the stored values. New games are
identified by an anti join against the graph itself, so reruns and interruptions cannot double-count them.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    from_json,
    greatest,
    isnotnull,
    lit,
    substring_index,
    when,
)

from factloom.functions.json_text import json_object
from factloom.operators.graph.properties import EDGE_KEY, SUBJECT, VERTEX_KEY
from factloom.operators.skew import hash_join, join_with_auto_broadcast
from factloom.plans.games.model import dedup_non_null_keys
from factloom.plans.graph import model
from factloom.plans.graph.loads import write_graph
from factloom.scratch import materialize, materialize_with_count, release
from factloom.sources import Table, Warehouse

# Maps each property, in JSON field order, to its data type and a function that merges the stored and new values.
MergeRules = Mapping[str, tuple[str, Callable[[Column, Column], Column]]]

_SUM = ("bigint", lambda stored, new: coalesce(stored + new, stored, new))
_MERGE_RULES_BY_TYPE: dict[str, MergeRules] = {
    "player": {
        "player_name": ("string", greatest),
        "number_of_games": _SUM,
        "total_points": _SUM,
        "teams": (
            "array<bigint>",
            lambda stored, new: array_sort(array_union(stored, new)),
        ),
    },
    "plays_on": {"num_games": _SUM},
    **dict.fromkeys(model.PAIR_TYPES, dict.fromkeys(model.PAIR_PROPERTIES, _SUM)),
}


def _merge_properties(rules: MergeRules) -> Column:
    stored = col("stored_totals")
    new = col("new_totals")
    return json_object(
        *(
            merge_fn(stored[name], new[name]).alias(name)
            for name, (_, merge_fn) in rules.items()
        )
    )


def _merge_stored_totals(joined: DataFrame, kind: Column) -> DataFrame:
    """Merge the ``stored`` totals of existing rows (non-null ``action``) with any new ``properties``.

    JSON is parsed only for rows that have both values, and only once per value.
    """
    types = {
        name: data_type
        for rules in _MERGE_RULES_BY_TYPE.values()
        for name, (data_type, _) in rules.items()
    }
    schema = ", ".join(map(" ".join, types.items()))
    needs_merge = isnotnull("action") & isnotnull("properties")
    merge_exprs = (
        when(needs_merge & (kind == name), _merge_properties(rules))
        for name, rules in _MERGE_RULES_BY_TYPE.items()
    )
    return (
        joined.withColumn(
            "stored_totals", from_json(when(needs_merge, col("stored")), schema)
        )
        .withColumn(
            "new_totals", from_json(when(needs_merge, col("properties")), schema)
        )
        .withColumn("properties", coalesce(*merge_exprs, "properties", "stored"))
    )


def _upsert_totals(
    table: Table, incoming: DataFrame, existing: DataFrame, num_incoming: int
) -> DataFrame:
    """Upsert vertices or edges, merging in totals from ``existing``, the partitions that may contain their keys.

    A single join handles both the merge and the upsert. ``num_incoming`` helps size its partitions and may be
    an estimate. Returns the changed rows from the table, each with its ``action``.
    """
    keys = list(table.spec.key)
    stored = existing.withColumnRenamed("properties", "stored").withColumn(
        "action", lit("updated")
    )
    # Count incoming rows twice: a task holds them for the join, plus all of its rows while sorting for the write.
    joined = hash_join(
        stored, incoming, keys, "full", 2 * num_incoming + existing.count()
    )
    merged = _merge_stored_totals(joined, col(table.spec.partition_by))
    action_sql = (
        "if(properties <=> stored, 'kept', coalesce(action, 'inserted')) AS action"
    )
    return _read_changed_rows(
        table,
        table.upsert(
            merged.selectExpr(*keys, "properties", action_sql), is_merged=True
        ),
    )


def _read_changed_rows(table: Table, file_names: list[str]) -> DataFrame:
    """Read the files returned by an upsert of pre-merged rows, deriving ``action`` from the file name prefix."""
    file_name = col("_metadata.file_name")
    return (
        table.read()
        .filter(file_name.isin(file_names))
        .withColumn("action", substring_index(file_name, "-", 1))
    )


def _upsert_edges(
    edges: Table, new_details: DataFrame, num_new_details: int
) -> DataFrame:
    """Build edges for box-score rows whose games have none yet, and write them with ``_upsert_totals``."""
    appearances = model.materialize_appearances(new_details)
    game_sizes = model.measure_game_sizes(appearances)
    new_edges = model.build_appearance_edges(appearances, game_sizes)
    # These games have no plays_in edges yet, so that partition does not need to be read.
    merge_partitions = list(model.PAIR_TYPES) if game_sizes.num_pairs else []
    if "plays_on" in edges.partitions():
        new_edges = new_edges.unionByName(model.build_plays_on_edges(new_details))
        merge_partitions.append("plays_on")
    changed = _upsert_totals(
        edges,
        new_edges,
        edges.read(merge_partitions),
        num_new_details + game_sizes.num_pairs,
    )
    release(appearances, game_sizes.rows)
    return changed


def add_games(warehouse: Warehouse, games: DataFrame, details: DataFrame) -> DataFrame:
    """Add games with all their box-score rows to the graph, and return the changed rows as written."""
    vertices = warehouse.table(model.VERTICES)
    edges = warehouse.table(model.EDGES)

    def exclude_loaded_games(
        existing: DataFrame, id_col: str, df: DataFrame
    ) -> DataFrame:
        loaded_ids = existing.select(
            col(id_col).try_cast("bigint").alias("game_id")
        ).distinct()
        return join_with_auto_broadcast(df, loaded_ids, ["game_id"], "left_anti")

    new_details, num_new_details = materialize_with_count(
        exclude_loaded_games(edges.read(["plays_in"]), "object_identifier", details),
        "unpaired-details",
    )
    # Write vertices first, so any game with edges is already counted in career totals, even if it had no vertex.
    new_vertices = model.build_game_vertices(games)
    merge_partitions = ["game"]
    if num_new_details:
        uncounted_details = exclude_loaded_games(
            vertices.read(["game"]), "identifier", new_details
        )
        new_vertices = new_vertices.unionByName(
            model.build_player_vertices(uncounted_details)
        )
        merge_partitions.append("player")
    changed_vertices = _upsert_totals(
        vertices, new_vertices, vertices.read(merge_partitions), num_new_details
    )
    changed_edges = (
        _upsert_edges(edges, new_details, num_new_details)
        if num_new_details
        else _read_changed_rows(edges, [])
    )
    release(new_details)

    def to_changelog(table: Table, changed: DataFrame) -> DataFrame:
        df = changed.withColumn("table_name", lit(table.spec.name))
        return df.withColumnsRenamed(dict(zip(SUBJECT, VERTEX_KEY, strict=True)))

    changelog = to_changelog(edges, changed_edges).unionByName(
        to_changelog(vertices, changed_vertices), True
    )
    return changelog.select(
        "table_name", *VERTEX_KEY, *EDGE_KEY[len(SUBJECT) :], "properties", "action"
    )


def graph_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Load one season (the latest by default) into the stored graph and return the changed vertices and edges.

    A new graph is first backfilled with all remaining source data. Reloading a season is idempotent.
    """
    games, details, teams = model.read_graph_sources(spark, data_dir)
    game_seasons = dedup_non_null_keys(games, ["game_id"], ["season"])
    target_season = (
        game_seasons.agg(F.max("season")).scalar() if season is None else lit(season)
    )
    new_game_ids = materialize(
        game_seasons.filter(col("season") == target_season).select("game_id"),
        "new-games",
    )

    def filter_sources(how: str) -> tuple[DataFrame, ...]:
        return tuple(
            join_with_auto_broadcast(df, new_game_ids, ["game_id"], how)
            for df in (games, details)
        )

    warehouse = Warehouse(spark, output_dir)
    if not (
        warehouse.table(model.VERTICES).exists and warehouse.table(model.EDGES).exists
    ):
        write_graph(warehouse, *filter_sources("left_anti"), teams, plays_on=False)
    return add_games(warehouse, *filter_sources("left_semi"))
