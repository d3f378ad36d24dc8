"""Connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from factloom.operators.graph.kernels import min_connected_vertex, rebatch
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize, materialize_with_count, release

# Approximate maximum number of edges or memberships that a task holds in memory at once.
ROWS_PER_TASK = 1_000_000


def connected_components(
    memberships: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each ``id`` with its ``component``, identified by the id of a representative vertex.

    Each group becomes a star graph centred on its smallest member id, which avoids generating all pairs.
    """
    valid_memberships = memberships.filter("group IS NOT NULL")
    centres = valid_memberships.groupBy("group").agg(F.min("id").alias("neighbour"))
    labels = memberships.select("id").distinct().withColumn("component", col("id"))
    return merge_components(
        labels, join_lookup(valid_memberships, centres, ["group"]), rows_per_task
    )


def merge_components(
    labels: DataFrame, links: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Merge the ``component`` labels connected by the (``id``, ``neighbour``) edges in ``links``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every iteration merges each vertex into
    the nearby vertex with the smallest hash. This removes a constant fraction of the vertices regardless of
    topology, so even a long chain takes a logarithmic number of iterations, each smaller than the last.
    """
    edges, num_edges = _store_edges(links)
    mappings = []
    while num_edges:
        # Larger partitions let each task contract more of the graph locally.
        coalesced = edges.coalesce(math.ceil(num_edges / rows_per_task))
        mappings.append(
            materialize(
                _choose_targets(coalesced, len(mappings), rows_per_task),
                "component-merges",
            )
        )
        contracted, num_edges = _store_edges(
            _remap_merged_vertices(
                _remap_merged_vertices(edges, "id", mappings[-1]),
                "neighbour",
                mappings[-1],
            )
        )
        release(edges)
        edges = contracted

    if mappings:
        final_mapping = mappings[-1]
        for mapping in reversed(mappings[:-1]):
            final_mapping = _remap_merged_vertices(mapping, "target", final_mapping)
        labels = _remap_merged_vertices(labels, "component", final_mapping)
    components = materialize(labels, "components")
    release(edges, *mappings)
    return components


def _store_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    canonical_edges = edges.filter("id != neighbour").selectExpr(
        "greatest(id, neighbour) AS id", "least(id, neighbour) AS neighbour"
    )
    return materialize_with_count(canonical_edges.distinct(), "component-edges")


def _choose_targets(edges: DataFrame, seed: int, rows_per_task: int) -> DataFrame:
    """Map each ``vertex`` to the ``target`` with the smallest hash reachable within any single task's edges.

    This is never worse than choosing among direct neighbours, and is much better when related edges
    are co-located.
    """

    def find_local_targets(edge_batch: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            edge_batch["id"].chunks + edge_batch["neighbour"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [edge_batch["id_hash"], edge_batch["neighbour_hash"]]
        )
        # Index vertices in hash order, so the smallest index in each local component is the target.
        hash_order = np.argsort(hashes)
        roots = min_connected_vertex(
            *np.split(np.argsort(hash_order)[codes], 2), len(hashes)
        )
        vertices = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"id": vertices, "neighbour": vertices.take(roots)})

    return (
        edges.selectExpr(
            "*",
            *(
                f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash"
                for endpoint in ("id", "neighbour")
            ),
        )
        .mapInArrow(
            lambda batches: map(find_local_targets, rebatch(batches, rows_per_task)),
            edges.schema,
        )
        .groupBy(expr("id AS vertex"))
        .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS target"))
    )


def _remap_merged_vertices(
    df: DataFrame, vertex_col: str, mapping: DataFrame
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its merge target, if it has one."""
    joined = join_lookup(
        df, mapping.toDF(vertex_col, "_merged_into"), [vertex_col], "left"
    )
    return joined.withColumn(vertex_col, coalesce("_merged_into", vertex_col)).drop(
        "_merged_into"
    )
