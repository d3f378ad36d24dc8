"""Incrementally maintain teammate and opponent edges from a stream of box-score rows and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from factloom.operators.pairs import GroupSizes
from factloom.operators.quality import any_null
from factloom.operators.skew import (
    broadcast_if_small,
    join_lookup,
    estimate_num_partitions,
)
from factloom.plans.graph.model import (
    PAIR_KEY,
    PAIR_PROPERTIES,
    measure_game_sizes,
    build_player_pairs,
)
from factloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from factloom.sources import TableSpec, Warehouse
from factloom.sources.inputs import SOURCE_SCHEMAS
from factloom.streaming.base import REPLAY_BATCHES, AccumulatingModel, BatchId

_APPEARANCE_KEY = ("game_id", "player_id")
# The only box-score columns that edges depend on.
_ROSTER_COLUMNS = (*_APPEARANCE_KEY, "team_abbreviation", "pts")

# A player pair's per-game contribution to its edge. The scored-game counts distinguish a zero sum from a null one.
_CONTRIBUTIONS = {
    "num_games": "1",
    "subject_points": "coalesce(subject_pts, 0)",
    "object_points": "coalesce(object_pts, 0)",
    "subject_scored_games": "int(subject_pts IS NOT NULL)",
    "object_scored_games": "int(object_pts IS NOT NULL)",
}


def _compute_edge_deltas(rosters_df: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Compute signed edge deltas from appearances flagged with ``in_old`` and ``in_new`` roster membership.

    Deltas are pre-aggregated where the pairs are generated to avoid a shuffle, so an edge may have several rows.
    """
    sign = (
        "int(subject_in_new AND object_in_new) - int(subject_in_old AND object_in_old)"
    )
    delta_sums = (
        expr(f"sum(bigint(sign) * {contribution}) AS {name}")
        for name, contribution in _CONTRIBUTIONS.items()
    )
    return (
        build_player_pairs(rosters_df, ["pts", "in_old", "in_new"], sizes)
        .withColumn("sign", expr(sign))
        .filter("sign != 0")
        .groupBy("site", *PAIR_KEY)
        .agg(*delta_sums)
        .filter(" OR ".join(f"{name} != 0" for name in _CONTRIBUTIONS))
        .drop("site")
    )


def _union_stored_and_incoming(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return stored_df.withColumn("is_stored", lit(True)).unionByName(
        incoming_df.withColumn("is_stored", lit(False))
    )


def _with_version_counts(
    stored_df: DataFrame, incoming_df: DataFrame, num_tasks: int
) -> DataFrame:
    """Union the roster columns of both inputs, adding ``is_stored`` and ``num_versions`` per appearance."""
    combined_df = (
        _union_stored_and_incoming(stored_df, incoming_df)
        .select(*_ROSTER_COLUMNS, "is_stored")
        .repartition(num_tasks, *_APPEARANCE_KEY)
    )
    return combined_df.withColumn(
        "num_versions", count("*").over(Window.partitionBy(*_APPEARANCE_KEY))
    )


def _count_players(versions_df: DataFrame) -> DataFrame:
    """Count players, returning one row per duplicated appearance (``is_repeated``) and one per game for the rest.

    Each row has its group's ``num_players`` and minimum ``player_id``.
    """
    is_repeated = col("num_versions") > 1
    return (
        versions_df.groupBy(
            "game_id",
            is_repeated.alias("is_repeated"),
            when(is_repeated, col("player_id")),
        )
        .agg(F.min("player_id").alias("player_id"), count("*").alias("num_rows"))
        .selectExpr(
            *_APPEARANCE_KEY,
            "is_repeated",
            "if(is_repeated, 1, num_rows) AS num_players",
        )
    )


def _select_canonical_rows(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Select the previous and new canonical rows for each appearance.

    In ascending order of the non-key columns, the first stored row is ``in_old`` and the first overall is ``in_new``.
    """
    sort_order = [
        asc_nulls_last(name)
        for name in stored_df.columns
        if name not in _APPEARANCE_KEY
    ]
    version_window = Window.partitionBy(*_APPEARANCE_KEY).orderBy(
        *sort_order, desc("is_stored")
    )
    running_stored_count = count_if("is_stored").over(
        version_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    flags = {
        "in_old": col("is_stored") & (running_stored_count == 1),
        "in_new": row_number().over(version_window) == 1,
    }
    return (
        _union_stored_and_incoming(stored_df, incoming_df)
        .withColumns(flags)
        .filter("in_old OR in_new")
    )


class PlayerPairEdges(AccumulatingModel):
    """Maintains totals for each player pair in the ``player_pair_totals`` table.

    The ``appearances`` table stores every row that has ever been canonical for its player and game. Pairs are
    recomputed only for the games in a batch, and only pairs added by a new row or retracted by a superseded
    row are applied to the edges, as signed deltas. Edges whose game count sums to zero are dropped.

    Full rows are shuffled and compared only when a player has multiple rows for the same game.
    """

    source = "game_details"
    spec = TableSpec(
        name="player_pair_totals",
        schema=(
            "subject_id bigint, object_id bigint, edge_type string, "
            + ", ".join(f"{name} bigint" for name in _CONTRIBUTIONS)
        ),
    )
    key = PAIR_KEY
    rosters_spec = TableSpec("appearances", SOURCE_SCHEMAS["game_details"])

    def apply_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        rosters_table = self.warehouse.table(self.rosters_spec)
        incoming_df, num_rows = materialize_with_count(
            batch_df.filter(~any_null(_APPEARANCE_KEY)), "batch"
        )
        games_df, game_metrics = materialize_with_metrics(
            incoming_df.select("game_id").distinct(),
            "games",
            size=count("*"),
            first=F.min("game_id"),
            last=F.max("game_id"),
        )
        # The range filter is pushed down to Parquet to skip files for other games.
        stored_in_range_df = rosters_table.read().filter(
            col("game_id").between(game_metrics["first"], game_metrics["last"])
        )
        stored_df = join_lookup(
            stored_in_range_df,
            broadcast_if_small(games_df, game_metrics["size"]),
            ["game_id"],
            "left_semi",
        )
        num_tasks = estimate_num_partitions(
            batch_df.sparkSession, num_rows + stored_df.count()
        )
        versions_df = materialize(
            _with_version_counts(stored_df, incoming_df, num_tasks), "changed-rosters"
        )
        player_counts_df, duplicate_metrics = materialize_with_metrics(
            _count_players(versions_df), "head-counts", repeated=count_if("is_repeated")
        )
        duplicate_keys_df = player_counts_df.filter("is_repeated").select(
            *_APPEARANCE_KEY
        )
        sizes = measure_game_sizes(player_counts_df, "num_players")

        def join_duplicate_keys(df: DataFrame, how: str) -> DataFrame:
            return join_lookup(
                df,
                broadcast_if_small(duplicate_keys_df, duplicate_metrics["repeated"]),
                _APPEARANCE_KEY,
                how,
            )

        canonical_df = materialize(
            _select_canonical_rows(
                join_duplicate_keys(stored_in_range_df, "left_semi"),
                join_duplicate_keys(incoming_df, "left_semi"),
            ),
            "winners",
        )
        single_version_df = versions_df.filter("num_versions = 1").selectExpr(
            *_ROSTER_COLUMNS, "is_stored AS in_old", "true AS in_new"
        )
        # Write the edges first: a retry computes the same deltas as long as the new rows are not yet stored.
        self.add(
            _compute_edge_deltas(
                single_version_df.union(canonical_df.select(single_version_df.columns)),
                sizes,
            ),
            batch_id,
        )
        rosters_table.append(
            join_duplicate_keys(incoming_df, "left_anti").union(
                canonical_df.filter("NOT is_stored").select(incoming_df.columns)
            )
        )
        release(
            incoming_df,
            games_df,
            versions_df,
            player_counts_df,
            sizes.rows,
            canonical_df,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # Most edges appear once per file, so map-side aggregation would only consume memory and spill.
        repartitioned_df = df.repartition(
            estimate_num_partitions(df.sparkSession, self.num_rows()), *self.key
        )
        return super().combine(repartitioned_df).filter("num_games > 0")

    def finish(self) -> DataFrame:
        points_columns = {
            f"{side}_points": expr(f"if({side}_scored_games > 0, {side}_points, NULL)")
            for side in ("subject", "object")
        }
        return (
            super()
            .finish()
            .withColumns(points_columns)
            .select(*PAIR_KEY, *PAIR_PROPERTIES)
        )


def stream_player_pair_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the box scores, including corrections, to incrementally update teammate and opponent edges."""
    return PlayerPairEdges(Warehouse(spark, output_dir)).replay(data_dir, batches)
