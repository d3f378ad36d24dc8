"""Set similarity joins that avoid generating every pair of sets with a common element.

The input has one distinct row per set ID and element. Both operators scan it several times and return
``subject`` (the greater set ID), ``object``, ``shared`` and ``jaccard``.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
)

from factloom.operators.pairs import cooccurrences
from factloom.operators.ranking import top_k_per_group
from factloom.operators.skew import join_lookup, with_group_totals
from factloom.scratch import materialize

_HASHES_PER_BAND = 3
_PAIR_COLUMNS = ("subject", "object", "subject_size", "object_size")


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "subject",
        "object",
        "shared",
        "shared / (subject_size + object_size - shared) AS jaccard",
    )


def overlapping_sets(
    df: DataFrame, set_id_col: str, element_col: str, min_shared: int
) -> DataFrame:
    """Return all pairs of sets that share at least ``min_shared`` elements.

    Uses prefix filtering. With elements ordered by frequency across sets, a qualifying pair's rarest shared
    element cannot be among the ``min_shared - 1`` most frequent of either set. That suffix is therefore
    excluded from candidate generation and only checked during verification. An element that appears in
    nearly every set, such as a crawler among visitors, generates no candidates but still counts as shared.
    """
    sets = df.select(col(set_id_col).alias("owner"), col(element_col).alias("element"))
    with_frequency = with_group_totals(sets, ["element"], reach=count("*"))
    most_frequent = top_k_per_group(
        with_frequency, ["owner"], [desc("reach"), "element"], min_shared - 1, "place"
    )
    suffixes = most_frequent.groupBy("owner").agg(
        sort_array(collect_list("element")).alias("held_back")
    )
    sizes = (
        sets.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    set_metadata = sizes.join(suffixes, "owner", "left").withColumn(
        "held_back", coalesce("held_back", array())
    )
    prefixes = join_lookup(sets, set_metadata, ["owner"]).filter(
        "NOT array_contains(held_back, element)"
    )

    candidates = (
        cooccurrences(materialize(prefixes, "set-prefixes"), ["element"], "owner")
        .groupBy("subject", "object")
        .agg(count("*").alias("paired"))
    )
    probes = candidates.selectExpr(
        "subject.owner AS subject",
        "object.owner AS object",
        "subject.size AS subject_size",
        "object.size AS object_size",
        "paired",
        """inline_outer(concat(
            transform(subject.held_back, e -> struct(object.owner AS owner, e AS element)),
            transform(
                array_except(object.held_back, subject.held_back),
                e -> struct(subject.owner AS owner, e AS element))))""",
    )
    pairs = (
        join_lookup(
            probes, sets.withColumn("found", lit(True)), ["owner", "element"], "left"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("paired") + count("found")).alias("shared"))
    )
    return _with_jaccard(pairs.filter(col("shared") >= min_shared))


def similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_col: str,
    min_jaccard: float,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Return pairs of sets with a Jaccard similarity of at least ``min_jaccard``, using MinHash LSH.

    Pairs that match on a signature band become candidates and are then verified exactly. The number of bands
    limits the false negative rate to ``miss_rate`` at the threshold; the rate is lower for more similar
    pairs. Signatures are computed with min aggregates, so no set is collected into a single task.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    band_miss_rate = 1 - min_jaccard**_HASHES_PER_BAND
    num_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1

    def build_band_sql(band_index: int) -> str:
        min_hashes = (
            f"min(xxhash64({band_index}, {seed}, element))"
            for seed in range(_HASHES_PER_BAND)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    sets = df.select(col(set_id_col).alias("owner"), col(element_col).alias("element"))
    signatures = sets.groupBy("owner").agg(
        count("*").alias("size"),
        expr(f"array({', '.join(map(build_band_sql, range(num_bands)))}) AS bands"),
    )
    buckets = materialize(signatures, "signatures").withColumn("band", explode("bands"))
    candidates = (
        cooccurrences(buckets, ["band"], "owner")
        # Keep each pair only for its smallest shared band hash, so no pair is shuffled twice.
        .filter("band = array_min(array_intersect(subject.bands, object.bands))")
        .select("subject.owner", "object.owner", "subject.size", "object.size")
        .toDF(*_PAIR_COLUMNS)
        .filter(
            expr(
                "least(subject_size, object_size) / greatest(subject_size, object_size)"
            )
            >= min_jaccard
        )
    )
    pairs = (
        candidates.join(sets.toDF("subject", "element"), "subject")
        .join(sets.toDF("object", "element"), ["object", "element"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )
    return _with_jaccard(pairs).filter(col("jaccard") >= min_jaccard)
