"""Co-occurrence: pairs of members that share a group.

Use this only when the pairs themselves are the output. The algorithms in ``factloom.operators.graph``
operate on memberships, and either avoid pair generation or exclude very large groups from it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, struct

from factloom.operators.skew import (
    explode_salts,
    hot_keys,
    join_lookup,
    hash_salt,
    get_shuffle_partitions,
    estimate_num_partitions,
    with_salt_count,
)
from factloom.scratch import materialize_with_metrics

BLOCK_SIZE = 256
_GROUPS_PER_BUCKET = 1_000


@dataclass(frozen=True)
class GroupSizes:
    """The materialized ``size`` and smallest member (``leader``) of each group, and the total pair count."""

    rows: DataFrame
    num_pairs: int


def compute_group_sizes(
    members: DataFrame, keys: Sequence[str], member: str, weight: str | None = None
) -> GroupSizes:
    """Compute the group statistics needed for pair generation in a single scan of ``members``.

    If ``weight`` names a column, each row represents that many members and ``member`` is the smallest of them.
    """
    sizes = _group_sizes(members, keys, member, weight)
    num_pairs = expr("zeroifnull(sum(size * (size - 1) div 2))")
    materialized, metrics = materialize_with_metrics(
        sizes, "group-sizes", num_pairs=num_pairs
    )
    return GroupSizes(materialized, metrics["num_pairs"])


def cooccurrences(
    members: DataFrame,
    keys: Sequence[str],
    member: str,
    block_size: int = BLOCK_SIZE,
    num_tasks: int | None = None,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return one row per group and member pair, with structs ``subject`` (the greater member) and ``object``.

    ``members`` must have one row per group and member. It is scanned once if ``sizes`` from ``compute_group_sizes``
    is given, and three times otherwise. Aggregate the result directly, so that pairs are combined map-side and
    never materialized. The output is partitioned by ``site``, so an aggregation that includes it in the grouping
    keys does not shuffle the pairs.

    Each group is split into blocks of about ``block_size`` members. The unit of work is a tile of one or
    two blocks, so a very large group is distributed across the cluster instead of collected in one task.
    """
    values = struct(*(name for name in members.columns if name not in keys))
    group_sizes = _group_sizes(members, keys, member) if sizes is None else sizes.rows
    tiles = (
        join_lookup(members, _plan_group_layout(group_sizes, keys, block_size), keys)
        .withColumns({"block": hash_salt(member), "other_block": explode_salts()})
        .selectExpr(
            "*",
            "greatest(block, other_block) AS high_block",
            "least(block, other_block) AS low_block",
        )
        .withColumn("site", F.hash("home", "high_block", "low_block"))
        # Set the partition count explicitly, because AQE would size partitions by the small pre-explode input.
        .repartition(num_tasks or get_shuffle_partitions(members.sparkSession), "site")
        .groupBy("site", "high_block", "low_block", *keys)
        .agg(collect_list(struct("block", values.alias("row"))).alias("tile"))
    )
    return (
        tiles.withColumn("a", explode("tile"))
        .withColumn("b", explode("tile"))
        .filter(
            f"a.row.`{member}` > b.row.`{member}` AND (high_block = low_block OR a.block != b.block)"
        )
        .selectExpr(*keys, "a.row AS subject", "b.row AS object", "site")
    )


def estimate_pairing_tasks(sizes: GroupSizes) -> int:
    """Estimate the ``num_tasks`` needed for each ``cooccurrences`` task to aggregate its pairs in memory."""
    return estimate_num_partitions(sizes.rows.sparkSession, sizes.num_pairs)


def _group_sizes(
    members: DataFrame, keys: Sequence[str], member: str, weight: str | None = None
) -> DataFrame:
    size = count("*") if weight is None else F.sum(weight)
    return members.groupBy(*keys).agg(size.alias("size"), F.min(member).alias("leader"))


def _plan_group_layout(
    group_sizes: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Assign each group a block count (``num_salts``) and a hash bucket (``home``) used for partitioning.

    Groups with the same smallest member tend to produce the same pairs, so they share a bucket where one task can
    combine those before the next shuffle. A ``leader`` with very many groups is salted across several buckets.
    """
    return with_salt_count(
        group_sizes, hot_keys(group_sizes, ["leader"], _GROUPS_PER_BUCKET), ["leader"]
    ).select(
        *keys,
        F.hash("leader", hash_salt(*keys)).alias("home"),
        expr(f"int(ceil(size / {block_size})) AS num_salts"),
    )


def add_reverse_edges(
    edges: DataFrame, *column_pairs: tuple[str, str], flag: str | None = None
) -> DataFrame:
    """Return each edge and a reversed copy with each of the ``column_pairs`` swapped, in a single pass.

    If ``flag`` is given, a boolean column of that name marks the reversed rows.
    """
    swap = {a: b for pair in column_pairs for a, b in (pair, pair[::-1])}
    return edges.withColumn(
        "_backward", expr("explode(array(false, true))")
    ).selectExpr(
        *(
            f"if(_backward, `{swap.get(name, name)}`, `{name}`) AS `{name}`"
            for name in edges.columns
        ),
        *([f"_backward AS {flag}"] if flag else []),
    )
