"""Vertex embeddings by iterated random projection (FastRP; Chen, Sultan, Tian, Chen and Skiena, 2019)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from factloom.operators.graph.blocks import blocked_graph
from factloom.scratch import materialize


def embed_vertices(
    memberships: DataFrame, dimensions: int, hops: int = 2, seed: int = 0
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` per ``id``. Similar neighbourhoods produce similar embeddings.

    Each membership has the ``weight`` that its group contributes to the edges between its members. Vectors
    are initialized with random signs from a hash of the vertex id. Each hop replaces a vector with the
    normalized weighted sum over its neighbourhood, and the embedding is the normalized mean of all hops.

    A vertex is included in its own neighbourhood; otherwise two vertices with identical memberships would
    have different neighbourhoods. Sums are aggregated per group, so edges are never materialized.
    """
    axes = [f"axis_{index}" for index in range(dimensions)]

    def normalize(vectors: DataFrame) -> DataFrame:
        norm = expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)})")
        normalized = (f"if(length = 0, 0D, {axis} / length) AS {axis}" for axis in axes)
        return vectors.withColumn("length", norm).selectExpr("id", *normalized)

    random_signs = (
        f"signum(xxhash64({seed}, {index}, id)) AS {axis}"
        for index, axis in enumerate(axes)
    )
    hop_vectors = [memberships.select("id").distinct().selectExpr("id", *random_signs)]
    with blocked_graph(memberships, "weight") as graph:
        for _ in range(hops):
            hop_vectors.append(
                materialize(
                    normalize(graph.group_sums(hop_vectors[-1])), "embedding-hop"
                )
            )
    totals = (
        reduce(DataFrame.union, hop_vectors[1:])
        .groupBy("id")
        .sum(*axes)
        .toDF("id", *axes)
    )
    return normalize(totals).select(
        "id", array(*axes).cast("array<float>").alias("embedding")
    )
