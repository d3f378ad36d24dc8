"""Triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, explode, expr, lit

from factloom.operators.graph.links import Crowds, LinkGraph
from factloom.operators.pairs import add_reverse_edges
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize


def triangle_counts(graph: LinkGraph) -> DataFrame:
    """Compute the ``degree``, ``num_triangles`` and ``clustering`` coefficient of each ``id``."""
    links = graph.links.drop("weight")
    counts = graph.vertices.selectExpr("id", "0L AS degree", "0L AS num_triangles")
    if graph.crowds is None:
        links = materialize(links, "links")
    else:
        links = join_lookup(links, graph.crowds.members, ["id"], "left")
        links = join_lookup(
            links,
            graph.crowds.members.toDF("neighbour", "other_crowd"),
            ["neighbour"],
            "left",
        )
        # Drop direct links that a crowd link already covers, so that no pair is counted twice.
        links = materialize(
            join_lookup(
                links, graph.crowds.links, ["crowd", "other_crowd"], "left_anti"
            ),
            "links",
        )
        edges = add_reverse_edges(
            links, ("id", "neighbour"), ("crowd", "other_crowd")
        ).filter("other_crowd IS NOT NULL")
        counts = counts.unionByName(_counts_with_one_crowd_link(edges, graph.crowds))
        counts = counts.unionByName(
            _counts_with_multiple_crowd_links(edges, graph.crowds)
        )
    return (
        counts.unionByName(_counts_from_direct_links(links.select("id", "neighbour")))
        .groupBy("id")
        .agg(
            F.sum("degree").alias("degree"),
            F.sum("num_triangles").alias("num_triangles"),
        )
        .withColumn(
            "clustering",
            expr("if(degree < 2, 0D, 2D * num_triangles / (degree * (degree - 1D)))"),
        )
    )


def _counts_from_direct_links(links: DataFrame) -> DataFrame:
    """Compute each vertex's partial degree and triangle count from direct links only.

    Each link is oriented towards its higher-degree endpoint. This finds each triangle once and bounds the
    out-degree by the square root of twice the number of links, so hubs have few or no outgoing links.
    """
    endpoints = links.selectExpr("explode(array(id, neighbour)) AS id")
    degrees = endpoints.groupBy("id").agg(count("*").alias("degree"))
    ranked = join_lookup(
        join_lookup(links, degrees, ["id"]),
        degrees.toDF("neighbour", "other_degree"),
        ["neighbour"],
    )
    is_lower = "degree < other_degree OR (degree = other_degree AND id < neighbour)"
    oriented = ranked.selectExpr(
        f"if({is_lower}, id, neighbour) AS low",
        f"if({is_lower}, neighbour, id) AS middle",
    )
    adjacency = materialize(
        oriented.groupBy("low").agg(collect_list("middle").alias("above")),
        "outgoing-links",
    )

    triads = join_lookup(
        adjacency.withColumn("middle", explode("above")),
        adjacency.toDF("middle", "above_middle"),
        ["middle"],
    ).selectExpr("low", "middle", "array_intersect(above, above_middle) AS highs")
    corners = triads.selectExpr(
        "size(highs) AS found",
        "posexplode(concat(array(low, middle), highs)) AS (corner, id)",
    )
    triangles = corners.selectExpr(
        "id", "0L AS degree", "if(corner < 2, found, 1L) AS num_triangles"
    )
    return triangles.unionByName(degrees.withColumn("num_triangles", lit(0)))


def _counts_with_one_crowd_link(edges: DataFrame, crowds: Crowds) -> DataFrame:
    """Compute each vertex's partial count of triangles with two direct links and one crowd link."""
    neighbour_counts = edges.groupBy("id", "other_crowd").agg(
        count("*").alias("contacts")
    )
    two_hop = join_lookup(
        neighbour_counts.toDF("id", "crowd", "reached"), crowds.links, ["crowd"]
    )
    two_hop_counts = two_hop.groupBy("id", "other_crowd").agg(
        (F.sum("reached") - 1).alias("partners")
    )
    closed_wedges = neighbour_counts.join(two_hop_counts, ["id", "other_crowd"])
    apex_counts = closed_wedges.groupBy("id").agg(
        expr("sum(contacts * partners) div 2 AS num_triangles")
    )
    endpoint_counts = join_lookup(edges, closed_wedges, ["id", "other_crowd"]).select(
        "neighbour", "partners"
    )
    return apex_counts.union(endpoint_counts).withColumn("degree", lit(0))


def _counts_with_multiple_crowd_links(edges: DataFrame, crowds: Crowds) -> DataFrame:
    """Compute each vertex's partial degree from crowd links and its count of triangles with two or three of them.

    Each such triangle is a linked pair plus any member of a crowd adjacent to both endpoints' crowds, so it
    can be counted from crowd sizes without enumerating members.
    """
    pair_key = ["crowd", "other_crowd"]
    crowd_sizes = crowds.members.groupBy(expr("crowd AS other_crowd")).agg(
        count("*").alias("size")
    )
    links = join_lookup(crowds.links, crowd_sizes, ["other_crowd"]).select(
        *pair_key, "size"
    )
    direct_counts = (
        edges.dropna(subset="crowd")
        .groupBy(*pair_key)
        .agg(count("*").alias("num_arrows"))
    )
    pairs = links.unionByName(direct_counts, allowMissingColumns=True)
    wedges = join_lookup(pairs, links.toDF("crowd", "third", "third_size"), ["crowd"])
    triangles = join_lookup(
        wedges,
        links.toDF("other_crowd", "third", "_"),
        ["other_crowd", "third"],
        "left_semi",
    )
    common_neighbours = triangles.groupBy(*pair_key, "size").agg(
        F.sum("third_size").alias("common")
    )

    # Count ordered pairs in a vertex's neighbourhood, excluding self-pairs and pairs containing the vertex itself.
    crowd_counts = (
        common_neighbours.dropna(subset="size")
        .groupBy("crowd")
        .agg(
            expr("sum(size) - 1 AS degree"),
            expr("(sum(size * common) - 3 * sum(size) + 2) div 2 AS num_triangles"),
        )
    )
    apex_counts = (
        triangles.dropna(subset="num_arrows")
        .groupBy("third")
        .agg(lit(0), expr("sum(num_arrows) div 2"))
    )
    member_counts = join_lookup(
        crowds.members, crowd_counts.union(apex_counts), ["crowd"]
    ).drop("crowd")
    return member_counts.union(
        join_lookup(edges, common_neighbours, pair_key).selectExpr("id", "0", "common")
    )
