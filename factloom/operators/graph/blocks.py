"""Neighbourhood sums that shuffle each value once per block of groups instead of once per membership."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, spark_partition_id, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from factloom.operators.graph.adjacency import MembershipGraph, membership_graph
from factloom.operators.graph.kernels import block_sums
from factloom.operators.graph.links import LARGE_GROUP_SIZE
from factloom.operators.skew import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
)
from factloom.scratch import materialize, materialize_with_count, release

# With group size capped at ``LARGE_GROUP_SIZE``, a block holds at most about a million memberships.
GROUPS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class BlockedGraph:
    """Small groups' member lists by block (``rosters``), a routing table (``routes``) and any ``large`` groups."""

    rosters: DataFrame
    routes: DataFrame
    large: MembershipGraph | None

    def group_sums(self, values: DataFrame) -> DataFrame:
        """For each ``id``, sum the value columns over all members of each of its groups, including itself."""
        value_cols = [name for name in values.columns if name != "id"]
        schema = StructType(
            [
                self.routes.schema["id"],
                *(StructField(name, DoubleType()) for name in value_cols),
            ]
        )
        routed = self.routes.join(values, "id")
        partial_sums = (
            self.rosters.groupBy("block")
            .cogroup(routed.groupBy("block"))
            .applyInArrow(block_sums, schema)
        )
        if self.large is not None:
            partial_sums = partial_sums.union(self.large.group_sums(values, "weight"))
        return partial_sums.groupBy("id").sum(*value_cols).toDF("id", *value_cols)


@contextmanager
def blocked_graph(
    memberships: DataFrame,
    weight: str | None = None,
    groups_per_block: int = GROUPS_PER_BLOCK,
    large_group_size: int = LARGE_GROUP_SIZE,
) -> Iterator[BlockedGraph]:
    """Partition materialized memberships into blocks for iterative use. Rows with a null group are ignored.

    Callers must materialize any results they need after the context exits. ``weight`` optionally names a
    membership column to multiply each group's sum by. Groups larger than ``large_group_size`` are never
    collected into arrays; their sums are computed with joins.
    """
    valid_memberships = memberships.filter("group IS NOT NULL").selectExpr(
        "id", "group", f"double({weight or 1}) AS weight"
    )
    group_sizes = valid_memberships.groupBy("group").count()
    large_groups, num_large = materialize_with_count(
        group_sizes.filter(f"count > {large_group_size}").select("group"),
        "large-groups",
    )
    small_group_members, large_group_members = (
        join_lookup(
            valid_memberships,
            broadcast_if_small(large_groups, num_large),
            ["group"],
            how,
        )
        for how in ("anti", "semi")
    )
    rosters, num_blocks = _build_roster_blocks(
        small_group_members, weight is not None, groups_per_block
    )
    routes = materialize(
        rosters.select("block", explode("ids").alias("id")).distinct(), "routes"
    )
    with ExitStack() as stack:
        stack.callback(release, large_groups, rosters, routes)
        # With fewer partitions than the session's shuffle setting, Spark would reshuffle the rosters for every sum.
        num_partitions = max(
            num_blocks, get_shuffle_partitions(memberships.sparkSession)
        )
        cached = (
            rosters.repartition(num_partitions, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        stack.callback(cached.unpersist)
        large_group_graph = None
        if num_large:
            materialized_members = materialize(
                large_group_members, "large-group-members"
            )
            stack.callback(release, materialized_members)
            large_group_graph = stack.enter_context(
                membership_graph(materialized_members)
            )
        yield BlockedGraph(cached, routes, large_group_graph)


def _build_roster_blocks(
    memberships: DataFrame, weighted: bool, groups_per_block: int
) -> tuple[DataFrame, int]:
    """Return one materialized row per group (``block``, ``ids``, optional ``weights``) and the block count.

    A group's ``leader`` is its smallest member id, and its ``hub`` is the leader's smallest neighbour id. Groups
    with the same hub tend to share members, so they are range-partitioned into equal blocks in that order. The
    ordering affects only shuffle volume, never the sums.
    """
    array_cols = {"ids": col("members.id")} | (
        {"weights": col("members.weight")} if weighted else {}
    )
    members = collect_list(struct("id", "weight") if weighted else struct("id")).alias(
        "members"
    )
    grouped = (
        memberships.repartition("group")
        .groupBy("group")
        .agg(members, F.min("id").alias("leader"))
    )
    groups, num_groups = materialize_with_count(
        grouped.withColumns(array_cols).drop("members"), "groups"
    )
    member_leaders = groups.select(explode("ids").alias("id"), "leader")
    hubs = member_leaders.groupBy("id").agg(F.min("leader")).toDF("leader", "hub")
    num_blocks = max(math.ceil(num_groups / groups_per_block), 1)
    partitioned = join_lookup(groups, hubs, ["leader"]).repartitionByRange(
        num_blocks, "hub", "leader", "group"
    )
    rosters = materialize(
        partitioned.select(spark_partition_id().alias("block"), *array_cols), "blocks"
    )
    release(groups)
    return rosters, num_blocks
