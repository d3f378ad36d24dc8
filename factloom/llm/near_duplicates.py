"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Two texts are linked if they share a signature band (a bucket) and their weighted Jaccard similarity, with
word shingles weighted by occurrence count, meets the threshold. Clusters are the connected components of
the resulting graph. To avoid an all-pairs comparison within each bucket:

1. Exact duplicates are collapsed into a single node.
2. Each bucket's members are compared with one pivot. This resolves near-duplicate buckets of any size with
   one comparison per member.
3. Buckets may still span clusters because of a shared passage or loosely related copies. Their texts are
   rebucketed by their rarest shingles (prefix filtering), which never separates a similar pair.
4. Members of the new buckets are compared with a few pivots from other clusters, and the pivots are removed.
   This repeats with more pivots each round until no bucket can link two clusters. Nothing is capped or skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from factloom.llm.dart_minhash import count_shingles, compute_signatures
from factloom.llm.frames import digest_of, pack_rows, unpack_rows
from factloom.llm.text import (
    expand_counts,
    group_by_owner,
    matrix_to_lists,
    map_texts,
    mix_hash,
)
from factloom.operators.graph.components import merge_components
from factloom.operators.ranking import top_k_per_group
from factloom.operators.skew import (
    join_with_auto_broadcast,
    join_lookup,
    with_group_totals,
)
from factloom.scratch import materialize, materialize_with_count, release

_FIRST_PIVOTS = 8
_PIVOT_GROWTH = 8

# Only these members can be the lower-weight text of a similar pair in their bucket, so no others need to be pivots.
_PIVOT_ELIGIBILITY_FILTER = "heaviest_partner >= weight"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Words are split on whitespace and compared case-insensitively.

    The default bands have a false negative rate of 1 in 20,000 at similarity 0.8, and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    num_bands: int = 25
    band_width: int = 5

    def buckets(self, text: Column | str) -> Column:
        """Return one LSH bucket hash per band of the text's signature."""

        def hash_bands(texts: list[str]) -> pa.Array:
            signatures = compute_signatures(
                *count_shingles(texts, self.shingle_words),
                self.num_bands * self.band_width
            )
            return matrix_to_lists(
                signatures.reshape(len(texts), self.num_bands, self.band_width)
                .sum(axis=2)
                .view(np.int64)
            )

        return map_texts(text, hash_bands, "array<long>")

    def shingles(self, text: Column | str) -> Column:
        """Return a distinct hash per shingle occurrence, so set intersection acts as multiset intersection."""

        def hash_occurrences(texts: list[str]) -> pa.Array:
            text_indices, hashes, counts = count_shingles(texts, self.shingle_words)
            indices, occurrence_numbers = expand_counts(counts)
            return group_by_owner(
                text_indices[indices],
                mix_hash(hashes[indices], occurrence_numbers).view(np.int64),
                len(texts),
            )

        return map_texts(text, hash_occurrences, "array<long>")


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster documents, returning each row's ID, ``text_digest``, ``class_id``, ``class_size`` and ``is_first``.

    ``is_first`` marks the canonical document of a cluster: the lowest ID (nulls last), then the lowest digest.
    Its ID is the ``class_id``, and ``class_size`` is the cluster's row count. Null, empty and blank texts form
    one cluster, and a text shorter than one shingle only matches texts with the same words. Duplicate rows and
    null IDs are preserved, other columns are ignored, and empty input produces empty output. Long texts are
    compared without truncation. Partitioning does not affect the result.
    """
    texts = docs.select(id_column, digest_of(text_column), text_column).toDF(
        "id", "text_digest", "text"
    )
    banded = texts.select(
        "id", "text_digest", likeness.buckets("text").alias("buckets")
    )
    signatures = materialize(
        banded.withColumn("node", monotonically_increasing_id()), "signatures"
    )
    agg_exprs = [
        "min(node) AS node",
        "min(id) AS id",
        "count(*) AS num_rows",
        "first(buckets) AS buckets",
    ]
    nodes = materialize(
        signatures.groupBy("text_digest").agg(*map(expr, agg_exprs)), "distinct-texts"
    )
    members = materialize(_find_candidate_buckets(nodes), "bucket-members")
    shingles = materialize(
        _compute_node_shingles(texts, nodes.join(members, "node", "semi"), likeness),
        "shingles",
    )
    labels = _link_buckets(members, shingles, likeness.threshold)

    clusters = with_group_totals(
        nodes.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        ),
        ["component"],
        first=expr("min(struct(id IS NULL, id, text_digest))"),
        class_size=F.sum("num_rows"),
    )
    rows = join_lookup(
        signatures,
        clusters.select("text_digest", "first", "class_size"),
        ["text_digest"],
    )
    is_first = "id <=> first.id AND text_digest = first.text_digest AS is_first"
    assignments = rows.selectExpr(
        "id", "text_digest", "first.id AS class_id", "class_size", is_first
    )
    result = materialize(assignments, "near-duplicate-classes")
    release(signatures, nodes, members, shingles, labels)
    return result.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row per cluster from ``near_duplicate_classes``, preserving all columns.

    The canonical document is kept. If it has several rows, a hash of all columns breaks the tie.
    """
    join_keys = ["id", "text_digest"]
    clusters = near_duplicate_classes(
        docs.select(id_column, text_column).toDF("id", "text"), "id", "text", likeness
    )
    duplicates = clusters.filter("class_size > 1")
    keyed = pack_rows(docs, id=col(id_column), text_digest=digest_of(text_column))
    singletons = join_with_auto_broadcast(
        keyed, duplicates.select(join_keys).distinct(), join_keys, "anti"
    )
    canonical = join_with_auto_broadcast(
        keyed,
        duplicates.filter("is_first").select(join_keys).distinct(),
        join_keys,
        "semi",
    )
    rank = row_number().over(
        Window.partitionBy(*join_keys).orderBy(xxhash64(to_json("row")))
    )
    return unpack_rows(
        singletons.select("row").union(
            canonical.withColumn("rank", rank).filter("rank = 1").select("row")
        )
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, with one ``pivot`` per bucket chosen by text hash."""
    members = nodes.select(
        "node",
        xxhash64("text_digest").alias("draw"),
        explode("buckets").alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        min_by("node", "draw").alias("pivot"), count("*").alias("size")
    )
    return join_lookup(
        members.drop("draw"), buckets.filter("size > 1").drop("size"), ["bucket"]
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` and total ``weight`` only for ``nodes``. Most texts share no bucket and can be skipped."""
    candidates = join_with_auto_broadcast(
        texts, nodes.select("id", "text_digest", "node"), ["id", "text_digest"]
    )
    shingled = (
        candidates.select("node", "text")
        .distinct()
        .select("node", likeness.shingles("text").alias("shingles"))
    )
    return shingled.withColumn("weight", size("shingles"))


def _link_buckets(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Link similar texts within buckets and return the connected ``component`` of each ``node``."""
    non_pivots = members.filter("node != pivot")
    pivot_pairs = non_pivots.selectExpr(
        "node", "pivot", "node AS id", "pivot AS neighbour"
    )
    labels = merge_components(
        shingles.selectExpr("node", "node AS component"),
        _links(pivot_pairs, shingles, threshold),
    )
    unresolved = (
        _filter_multi_component_buckets(join_lookup(non_pivots, labels, ["node"]))
        .select("node", "component")
        .distinct()
    )
    texts = materialize(
        join_with_auto_broadcast(shingles, unresolved, ["node"]), "unsettled-texts"
    )

    pending, num_pending = _filter_linkable_members(
        _build_prefix_buckets(texts, threshold)
    )
    num_pivots = _FIRST_PIVOTS
    while num_pending:
        lowest_weight = top_k_per_group(
            pending.filter(_PIVOT_ELIGIBILITY_FILTER),
            ["bucket"],
            ["turn"],
            num_pivots,
            "place",
        )
        pivots = materialize(lowest_weight, "pivots")
        merged_labels = merge_components(
            labels, _links(_generate_pivot_pairs(pending, pivots), texts, threshold)
        )
        unprocessed = pending.join(pivots, ["bucket", "node"], "anti").drop("component")
        remaining, num_pending = _filter_linkable_members(
            join_lookup(unprocessed, merged_labels, ["node"])
        )
        release(pending, pivots, labels)
        pending = remaining
        labels = merged_labels
        num_pivots = num_pivots * _PIVOT_GROWTH
    release(pending, texts)
    return labels


def _links(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that meet the threshold, comparing each distinct pair only once."""
    pivots = shingles.selectExpr(
        "node AS pivot", "shingles AS pivot_shingles", "weight AS pivot_weight"
    )
    pairs_with_shingles = join_lookup(
        join_lookup(pairs.distinct(), shingles, ["node"]), pivots, ["pivot"]
    )
    overlap = size(array_intersect("shingles", "pivot_shingles"))
    return pairs_with_shingles.filter(
        col("pivot_weight") <= _max_partner_weight(overlap, threshold)
    )


def _max_partner_weight(overlap: Column, threshold: float) -> Column:
    """Return the maximum weight a text can have and still match a text of ``weight``, given their ``overlap``."""
    return overlap * ((1 + threshold) / threshold) - col("weight") + 1e-6


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span more than one ``component``."""
    buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS spans"))
        .filter("spans")
    )
    return join_lookup(members, buckets, ["bucket"], "semi")


def _build_prefix_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Assign each text to a ``bucket`` for every shingle that could be the rarest one shared with a similar text.

    Implements prefix and positional filtering (Xiao et al., 2008). With shingles sorted rarest first, the suffix
    starting at two texts' first shared shingle bounds their overlap, and therefore the other text's weight.
    """
    occurrences = texts.select(
        "node", "component", "weight", explode("shingles").alias("bucket")
    )
    shared_shingles = (
        occurrences.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    )
    return (
        join_lookup(occurrences, shared_shingles, ["bucket"])
        .withColumn("heaviest_partner", _max_partner_weight(max_overlap, threshold))
        .filter(col("heaviest_partner") >= col("weight") * threshold)
        .withColumn("turn", expr("struct(weight, -heaviest_partner, node)"))
        .drop("holders")
    )


def _filter_linkable_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members whose weights and components still allow a new link in their bucket, plus the row count."""
    materialized = materialize(members, "prefix-buckets")
    min_pivot_weights = (
        materialized.filter(_PIVOT_ELIGIBILITY_FILTER)
        .groupBy("bucket")
        .agg(F.min("weight").alias("lightest"))
    )
    eligible = (
        join_lookup(materialized, min_pivot_weights, ["bucket"])
        .filter("heaviest_partner >= lightest")
        .drop("lightest")
    )
    result = materialize_with_count(
        _filter_multi_component_buckets(eligible), "open-buckets"
    )
    release(materialized)
    return result


def _generate_pivot_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each member with earlier pivots from other components in its buckets, subject to both weight bounds."""
    pivot_structs = pivots.select("bucket", struct(*members.columns).alias("other"))
    return (
        join_lookup(members, pivot_structs, ["bucket"])
        .filter("component != other.component AND turn > other.turn")
        .filter("other.weight <= heaviest_partner AND weight <= other.heaviest_partner")
        .selectExpr(
            "node",
            "other.node AS pivot",
            "component AS id",
            "other.component AS neighbour",
        )
    )
