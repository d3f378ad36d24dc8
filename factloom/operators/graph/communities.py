"""Top-k neighbours by edge weight, and community detection by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr

from factloom.operators.graph.adjacency import keyed_rows
from factloom.operators.graph.links import Crowds, LinkGraph
from factloom.operators.pairs import add_reverse_edges
from factloom.operators.ranking import top_k_per_group
from factloom.operators.skew import join_lookup, with_group_totals
from factloom.scratch import materialize, release

_CHECKPOINT_INTERVAL = 5


def top_k_neighbours(graph: LinkGraph, k: int) -> DataFrame:
    """Return the top ``k`` edges per ``id`` by ``weight``, ranked in ``place``. Ties go to the lowest ``neighbour``."""
    votes = add_reverse_edges(graph.links, ("id", "neighbour")).withColumnRenamed(
        "neighbour", "label"
    )
    if graph.crowds is not None:
        votes = _add_crowd_votes(
            votes, graph.crowds, graph.crowds.members.selectExpr("id", "id AS label"), k
        )
    return top_k_per_group(
        votes, ["id"], [desc("weight"), "label"], k, "place"
    ).withColumnRenamed("label", "neighbour")


def propagate_labels(graph: LinkGraph, steps: int) -> DataFrame:
    """Return the ``label`` of each ``id`` after exactly ``steps`` iterations of label propagation.

    Labels are initialised to the vertex id. In each iteration, all vertices adopt the label with the highest
    total weight among their neighbours, with ties going to the lowest label. Isolated vertices keep their own.
    """
    links = materialize(graph.links, "links")
    labels = graph.vertices.withColumn("label", col("id"))
    with keyed_rows(
        add_reverse_edges(links, ("id", "neighbour")), "id"
    ) as edges_by_source:
        for step in range(1, steps + 1):
            grouped_messages = edges_by_source.attach(labels).groupBy(
                expr("neighbour AS id"), "label"
            )
            votes = grouped_messages.agg(F.sum("weight").alias("weight"))
            if graph.crowds is not None:
                votes = _add_crowd_votes(votes, graph.crowds, labels, k=1)
            labels = votes.groupBy("id").agg(
                expr("min(struct(-weight, label)).label AS label")
            )
            # With crowds, each iteration reads the labels several times, so iterations cannot be chained in one plan.
            if (
                graph.crowds is not None
                or step % _CHECKPOINT_INTERVAL == 0
                or step == steps
            ):
                labels = materialize(labels, "labels")
    release(links)
    return graph.vertices.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )


def _add_crowd_votes(
    votes: DataFrame, crowds: Crowds, labels: DataFrame, k: int
) -> DataFrame:
    """Add large-group votes to the ``weight`` of each (``id``, ``label``) pair that could rank in the top ``k``.

    All members of a crowd receive the same votes from large groups, excluding their own. A label with no other
    votes can therefore reach a member's top ``k`` only if it is in the crowd's top ``k + 1``, so each member's
    candidates are limited to those labels and the ones it already has votes for.
    """
    members = crowds.members.join(labels, "id")
    counts = members.groupBy(expr("crowd AS other_crowd"), "label").agg(
        count("*").alias("holders")
    )
    label_counts = materialize(
        with_group_totals(counts, ["label"], num_crowds=count("*")), "label-holders"
    )
    crowd_candidates = join_lookup(
        crowds.members, _top_labels_per_crowd(crowds, label_counts, k + 1), ["crowd"]
    )
    candidates = votes.unionByName(
        crowd_candidates.selectExpr("id", "label", "0L AS weight")
    )
    candidate_weights = candidates.groupBy("id", "label").agg(
        F.sum("weight").alias("weight")
    )
    enriched_candidates = materialize(
        join_lookup(
            candidate_weights,
            members.withColumnRenamed("label", "own_label"),
            ["id"],
            "left",
        ),
        "candidates",
    )

    candidate_counts = join_lookup(
        enriched_candidates.select("crowd", "label").dropna().distinct(),
        label_counts,
        ["label"],
    )
    crowd_votes = (
        join_lookup(candidate_counts, crowds.links, ["crowd", "other_crowd"])
        .groupBy("crowd", "label")
        .agg(
            expr("sum(weight * holders) AS from_crowds"),
            expr("sum(if(crowd = other_crowd, weight, 0)) AS from_self"),
        )
    )
    weight_expr = "weight + zeroifnull(from_crowds - if(label = own_label, from_self, 0)) AS weight"
    return (
        join_lookup(enriched_candidates, crowd_votes, ["crowd", "label"], "left")
        .selectExpr("id", "label", weight_expr)
        .filter("weight > 0")
    )


def _top_labels_per_crowd(crowds: Crowds, label_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` labels per ``crowd`` by votes from large groups.

    Labels unique to one crowd rank in the same order in every receiving crowd, so only its top ``k`` are propagated.
    """
    top_local_labels = top_k_per_group(
        label_counts.filter("num_crowds = 1"),
        ["other_crowd"],
        [desc("holders"), "label"],
        k,
        "place",
    )
    messages = join_lookup(
        crowds.links,
        top_local_labels.drop("place").union(label_counts.filter("num_crowds > 1")),
        ["other_crowd"],
    )
    crowd_votes = messages.groupBy("crowd", "label").agg(
        expr("sum(weight * holders) AS votes")
    )
    return top_k_per_group(crowd_votes, ["crowd"], [desc("votes"), "label"], k, "place")
