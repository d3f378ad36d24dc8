"""NumPy and Arrow kernels for a single task's bounded subgraph, using zero-based local vertex indices."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch(batches: Iterable[pa.RecordBatch], num_rows: int) -> Iterator[pa.Table]:
    """Regroup a task's input batches into tables of at most ``num_rows`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= num_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, num_rows)
            buffer = table.slice(num_rows).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def min_connected_vertex(
    src: np.ndarray, dst: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component, given edges between ``src`` and ``dst``."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def block_sums(rosters: pa.Table, values: pa.Table) -> pa.Table:
    """Sum ``values`` per group in a block, then add up the totals of the groups that each ``id`` belongs to.

    Each row of ``rosters`` lists one group's member ``ids``. Missing values count as 0. If there is a
    ``weights`` column, each group total is multiplied by the member's weight in that group.
    """
    id_lists = rosters["ids"].combine_chunks()
    members = id_lists.flatten().dictionary_encode(null_encoding="encode")
    vertex_idx = members.indices.to_numpy().astype(np.intp)
    group_idx = id_lists.value_parent_indices().to_numpy()
    weights = (
        pc.list_flatten(rosters["weights"]).to_numpy()
        if "weights" in rosters.column_names
        else 1
    )
    aligned = values.drop_columns(["block", "id"]).take(
        pc.index_in(members.dictionary, values["id"].combine_chunks())
    )
    group_totals = (
        np.bincount(group_idx, column.fill_null(0).to_numpy()[vertex_idx])
        for column in aligned.columns
    )
    vertex_sums = [
        np.bincount(vertex_idx, total[group_idx] * weights) for total in group_totals
    ]
    return pa.table(
        [members.dictionary, *vertex_sums], names=["id", *aligned.column_names]
    )
