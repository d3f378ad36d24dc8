"""K-means clustering of activity bitmaps, treated as 32-dimensional binary vectors.

The algorithm starts from a caller-supplied assignment and can only improve on it. Spark's KMeans uses
random initialisation, so its segments could be worse than that baseline and vary between runs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from factloom.functions.bits import BITMAP_WIDTH
from factloom.scratch import materialize


@dataclass(frozen=True)
class _Clustering:
    """An ``assignment`` of ``bits`` to segments, with summary statistics for the non-empty segments."""

    assignment: Column
    means: dict[int, np.ndarray]
    spare_pattern: int | None
    moved_share: float


def cluster_bitmaps(
    bitmaps: DataFrame, initial_assignment: Column, k: int, tolerance: float = 0.02
) -> DataFrame:
    """Add ``segment`` (0 to ``k - 1``) and the ``squared_distance`` to that segment's centroid.

    ``initial_assignment`` derives the starting segment from ``bits``. Iterations run over the distinct
    bitmaps and stop once the fraction of rows that would be reassigned is at most ``tolerance``.
    """
    patterns = materialize(
        bitmaps.groupBy("bits").agg(count("*").alias("weight")), "patterns"
    )
    current = _summarise_segments(patterns, initial_assignment, initial_assignment)
    if not current.means:
        return bitmaps.withColumns(
            {"segment": initial_assignment, "squared_distance": lit(0.0)}
        )
    while True:
        current = _fill_empty_segments(patterns, current, k)
        updated = _summarise_segments(
            patterns, _nearest_segment(current.means), current.assignment
        )
        if updated.moved_share <= tolerance:
            break
        current = updated
    distances = (
        when(col("segment") == segment, _squared_distance_to(centroid))
        for segment, centroid in current.means.items()
    )
    return bitmaps.withColumn("segment", current.assignment).withColumn(
        "squared_distance", coalesce(*distances)
    )


def _squared_distance_to(centroid: np.ndarray) -> Column:
    """Compute the squared distance from ``bits`` to a centroid: the centroid's squared norm plus a term per set bit."""
    terms = ", ".join(f"{term}D" for term in (1 - 2 * centroid).tolist())
    return expr(f"""greatest(0D, aggregate(
            transform(array({terms}), (term, position) -> term * bit_get(bits, position)),
            {float(centroid @ centroid)}D,
            (total, term) -> total + term))""")


def _nearest_segment(centroids: dict[int, np.ndarray]) -> Column:
    candidates = (
        struct(
            _squared_distance_to(centroid).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in sorted(centroids.items())
    )
    return array_min(array(*candidates))["segment"]


def _summarise_segments(
    patterns: DataFrame, assignment: Column, previous_assignment: Column
) -> _Clustering:
    bit_sums = ", ".join(
        f"sum(weight * bit_get(bits, {position}))" for position in range(BITMAP_WIDTH)
    )
    segments = (
        patterns.withColumns({"segment": assignment, "previous": previous_assignment})
        .groupBy("segment")
        .agg(
            expr("sum(weight) AS size"),
            expr(f"array({bit_sums}) AS ones"),
            expr("sum(if(segment = previous, 0, weight)) AS moved"),
            expr("nullif(max(bits), min(bits)) AS spare"),
        )
        .collect()
    )
    return _Clustering(
        assignment,
        means={row.segment: np.array(row.ones) / row.size for row in segments},
        spare_pattern=max(
            (row.spare for row in segments if row.spare is not None), default=None
        ),
        moved_share=sum(row.moved for row in segments)
        / max(1, sum(row.size for row in segments)),
    )


def _fill_empty_segments(
    patterns: DataFrame, clustering: _Clustering, k: int
) -> _Clustering:
    """Reseed each empty segment with a pattern from a segment that has more than one."""
    while len(clustering.means) < k and clustering.spare_pattern is not None:
        empty_segment = min(set(range(k)) - clustering.means.keys())
        assignment = when(
            col("bits") == clustering.spare_pattern, empty_segment
        ).otherwise(clustering.assignment)
        clustering = _summarise_segments(patterns, assignment, assignment)
    return clustering
