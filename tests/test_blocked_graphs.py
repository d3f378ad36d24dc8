"""Test that neighbourhood sums are exact regardless of block partitioning and keep shuffle volume low."""

import random
from collections import Counter

import pytest

from factloom.operators.graph.blocks import blocked_graph
from factloom.operators.graph.embeddings import embed_vertices
from tests.comparison import assert_rows
from tests.measuring import bytes_shuffled

MEMBERSHIPS_SCHEMA = "id bigint, group bigint, weight double"


@pytest.mark.parametrize("valued", [range(40), [3]], ids=["all", "one"])
def test_sums_across_blocks_and_large_groups(frame, valued):
    rng = random.Random(4)
    groups = [rng.sample(range(40), size) for size in [1, 2, 3, 4, 5] * 4 + [12, 30]]
    rows = [
        (member, group, float(rng.randint(1, 4)))
        for group, members in enumerate(groups)
        for member in members
    ]
    expected = Counter()
    for member, group, weight in rows:
        expected[member] += weight * sum(
            neighbour + 1 for neighbour in groups[group] if neighbour in valued
        )
    memberships = frame(MEMBERSHIPS_SCHEMA, [*rows, (3, None, 1.0)])
    with blocked_graph(
        memberships, "weight", groups_per_block=3, large_group_size=5
    ) as graph:
        assert (
            graph.rosters.select("block").distinct().count() > 1
            and graph.large is not None
        )
        sums = graph.group_sums(
            frame(
                "id bigint, value double", [(member, member + 1.0) for member in valued]
            )
        )
        assert_rows(sums.filter("value != 0"), list((+expected).items()))


def test_embeddings_do_not_shuffle_a_vector_per_group(spark, frame):
    rng = random.Random(5)
    num_groups = 3_000
    dimensions = 64
    rows = [
        (member, group, 1.0)
        for group in range(num_groups)
        for member in rng.sample(range(60), 5)
    ]
    shuffle_bytes = bytes_shuffled(
        spark,
        lambda: embed_vertices(frame(MEMBERSHIPS_SCHEMA, rows), dimensions).collect(),
    )
    assert shuffle_bytes < num_groups * dimensions * 8
