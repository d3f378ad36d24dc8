"""Build weighted edges from memberships for edge-based algorithms, avoiding pair explosion in large groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sha2,
    sort_array,
    to_json,
)

from factloom.operators.pairs import add_reverse_edges, cooccurrences
from factloom.operators.skew import join_lookup, with_group_totals
from factloom.scratch import materialize, materialize_with_count

LARGE_GROUP_SIZE = 256


@dataclass(frozen=True)
class Crowds:
    """Compressed edges of large groups. A crowd is an equivalence class of vertices with the same large groups.

    ``members`` maps each ``id`` to its ``crowd``. ``links`` has a row per ``crowd`` and ``other_crowd`` that
    share large groups, including both directions and self-loops, with the number of shared groups as ``weight``.
    Each row implies an edge of that weight between every member of one crowd and every member of the other.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class LinkGraph:
    """An undirected graph whose edges are weighted by the number of groups their endpoints share.

    ``vertices`` has one row per ``id``. ``links`` holds the direct edges: one row of ``id``, ``neighbour`` and
    ``weight`` per pair that shares small groups. The weight from large groups, if any, is in ``crowds``.
    """

    vertices: DataFrame
    links: DataFrame
    crowds: Crowds | None


def build_link_graph(
    memberships: DataFrame, large_group_size: int = LARGE_GROUP_SIZE
) -> LinkGraph:
    """Build a graph from materialized memberships. Groups above ``large_group_size`` are compressed into crowds."""
    members = memberships.select("id", "group").filter("group IS NOT NULL")
    sizes = members.groupBy("group").count()
    large_groups, num_large = materialize_with_count(
        sizes.filter(col("count") > large_group_size), "large-groups"
    )
    crowds = None
    if num_large:
        crowds = _build_crowds(
            join_lookup(members, large_groups, ["group"], "left_semi")
        )
        members = join_lookup(members, large_groups, ["group"], "left_anti")
    return LinkGraph(memberships.select("id").distinct(), _links(members), crowds)


def _links(memberships: DataFrame) -> DataFrame:
    return (
        cooccurrences(memberships, ["group"], "id")
        .groupBy(expr("subject.id AS id"), expr("object.id AS neighbour"))
        .agg(count("*").alias("weight"))
    )


def _build_crowds(memberships: DataFrame) -> Crowds:
    """Group vertices into crowds. The smallest member id identifies each crowd and represents it during pairing."""
    vertex_groups = memberships.groupBy("id").agg(
        sort_array(collect_list("group")).alias("groups")
    )
    digests = vertex_groups.select("id", sha2(to_json("groups"), 256).alias("digest"))
    members = materialize(
        with_group_totals(digests, ["digest"], crowd=F.min("id")).drop("digest"),
        "crowds",
    )
    representatives = materialize(
        memberships.join(members.filter("id = crowd"), "id", "left_semi"),
        "crowd-groups",
    )
    self_loops = (
        representatives.groupBy("id")
        .count()
        .selectExpr("id", "id AS neighbour", "count AS weight")
    )
    links = add_reverse_edges(_links(representatives), ("id", "neighbour")).union(
        self_loops
    )
    return Crowds(
        members,
        materialize(links.toDF("crowd", "other_crowd", "weight"), "crowd-links"),
    )
