"""Compare graph operators with brute-force results, using low thresholds to exercise the large-group code paths."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, spark_partition_id

from factloom.operators.graph.adjacency import keyed_rows
from factloom.operators.graph.communities import top_k_neighbours, propagate_labels
from factloom.operators.graph.components import connected_components
from factloom.operators.graph.distances import with_hops
from factloom.operators.graph.linear import colley_ratings, pagerank
from factloom.operators.graph.links import build_link_graph
from factloom.operators.graph.triangles import triangle_counts
from factloom.operators.similarity import overlapping_sets, similar_sets
from tests import brute_force
from tests.comparison import assert_rows
from tests.measuring import rows_shuffled

MEMBERSHIPS_SCHEMA = "id bigint, group bigint"


def chain_memberships(ids, first_group):
    """Build memberships that link each ID to the next, forming a path graph."""
    return [
        (member, first_group + index)
        for index in range(len(ids) - 1)
        for member in ids[index : index + 2]
    ]


# A chain ending in a large group, a separate two-vertex component, a singleton group and a vertex with a null group.
MIXED_MEMBERSHIPS = [
    *chain_memberships([5, 3, 9, 1, 7], 100),
    *((member, 200) for member in (7, 20, 21, 22)),
    *chain_memberships([30, 31], 300),
    (40, 400),
    (50, None),
]


def test_connected_components_on_long_chain_with_random_ids(frame):
    ids = random.Random(1).sample(range(1_000, 2_000), 300)
    memberships = [*chain_memberships(ids, 1_000), *MIXED_MEMBERSHIPS]
    labels = connected_components(
        frame(MEMBERSHIPS_SCHEMA, memberships), rows_per_task=40
    )
    actual = labels.groupBy("component").agg(collect_list("id")).collect()
    expected = brute_force.components(brute_force.build_adjacency(memberships))
    assert sorted(sorted(ids) for _, ids in actual) == sorted(map(sorted, expected))


def test_hops_stay_within_components(frame):
    memberships = frame(MEMBERSHIPS_SCHEMA, MIXED_MEMBERSHIPS)
    vertices = connected_components(memberships).withColumn(
        "is_source", col("id").isin(3, 31, 50)
    )
    adjacency = brute_force.build_adjacency(MIXED_MEMBERSHIPS)
    expected = {
        40: None,
        50: 0,
        **brute_force.distances(adjacency, 3),
        **brute_force.distances(adjacency, 31),
    }
    assert_rows(
        with_hops(vertices, memberships).select("id", "hops"), list(expected.items())
    )


def test_pagerank_over_several_components(frame):
    scores = dict(pagerank(frame(MEMBERSHIPS_SCHEMA, MIXED_MEMBERSHIPS)).collect())
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.build_adjacency(MIXED_MEMBERSHIPS)), rel=1e-9
    )


def test_extra_pagerank_iterations_do_not_shuffle_a_row_per_group(spark, frame):
    rng = random.Random(6)
    num_groups = 3_000
    scores = {}
    rows = [
        (member, group)
        for group in range(num_groups)
        for member in rng.sample(range(20 + group % 20), 4)
    ]

    def count_shuffled_rows(tolerance):
        memberships = frame(MEMBERSHIPS_SCHEMA, rows)
        return rows_shuffled(
            spark,
            lambda: scores.update(pagerank(memberships, tolerance=tolerance).collect()),
        )

    num_shuffled_loose = count_shuffled_rows(1e-2)
    num_shuffled_tight = count_shuffled_rows(1e-10)
    assert 0 < num_shuffled_tight - num_shuffled_loose < num_groups
    assert scores == pytest.approx(
        brute_force.pagerank(brute_force.build_adjacency(rows)), rel=1e-9
    )


def test_colley_ratings_account_for_opponent_strength(frame):
    games = [(1, 2), (1, 2), (2, 3), (4, 3), (5, 6)]
    results = [
        (team, game, team == pair[0])
        for game, pair in enumerate(games)
        for team in pair
    ]
    ratings = dict(
        colley_ratings(frame(f"{MEMBERSHIPS_SCHEMA}, won boolean", results))
        .select("id", "rating")
        .collect()
    )
    assert ratings == pytest.approx(brute_force.colley(results), abs=1e-9)


def test_hot_key_is_split_across_partitions_without_losing_join_rows(spark, frame):
    skewed_df = spark.range(900).selectExpr("if(id < 600, 0, id) AS key", "id AS other")
    with keyed_rows(skewed_df, "key", min_rows_per_task=100) as keyed:
        assert (
            keyed.rows.filter("key = 0").select(spark_partition_id()).distinct().count()
            > 1
        )
        joined = keyed.attach(
            frame("key bigint, value string", [(0, "hot"), (700, "cold")])
        )
        assert_rows(
            joined, [(700, 700, "cold"), *((0, other, "hot") for other in range(600))]
        )


def skewed_memberships():
    """Build random small groups plus large groups that are cyclically overlapping, nested, duplicated or disjoint."""
    rng = random.Random(3)
    large_groups = [
        range(15),
        range(30, 40),
        range(12, 20),
        [*range(18, 25), 0],
        range(6, 14),
        range(30, 40),
    ]
    groups = [rng.sample(range(5, 45), 3) for _ in range(25)] + large_groups
    return [
        (member, group) for group, members in enumerate(groups) for member in members
    ] + [(99, None)]


@pytest.fixture(scope="module")
def crowded_graph(frame):
    graph = build_link_graph(
        frame(MEMBERSHIPS_SCHEMA, skewed_memberships()), large_group_size=5
    )
    expected_sizes = [
        (0, 1),
        (1, 5),
        (6, 6),
        (12, 2),
        (14, 1),
        (15, 3),
        (18, 2),
        (20, 5),
        (30, 10),
    ]
    assert_rows(graph.crowds.members.groupBy("crowd").count(), expected_sizes)
    return graph


def test_overlapping_large_groups_are_not_expanded_into_pairs(frame):
    graph = build_link_graph(
        frame(
            MEMBERSHIPS_SCHEMA,
            [(group * 1999 + n, group) for group in (0, 1) for n in range(2000)],
        )
    )
    assert (
        graph.links.count(),
        graph.crowds.members.count(),
        graph.crowds.links.count(),
    ) == (0, 3999, 7)
    triangles_per_member = 1999 * 1998 // 2
    counts = triangle_counts(graph).groupBy("degree", "num_triangles").count()
    assert_rows(
        counts,
        [(1999, triangles_per_member, 3998), (3998, 2 * triangles_per_member, 1)],
    )


def test_top_k_neighbours_includes_large_group_members(crowded_graph):
    expected = [
        (vertex, neighbour, weights[neighbour], rank)
        for vertex, weights in brute_force.build_adjacency(skewed_memberships()).items()
        for rank, neighbour in enumerate(
            sorted(sorted(weights), key=weights.get, reverse=True)[:3], start=1
        )
    ]
    assert_rows(top_k_neighbours(crowded_graph, 3), expected)


def test_labels_propagate_through_large_groups(crowded_graph):
    expected = brute_force.propagate_labels_locally(
        brute_force.build_adjacency(skewed_memberships()), steps=2
    )
    assert_rows(propagate_labels(crowded_graph, steps=2), list(expected.items()))


def test_triangle_counts_within_and_adjacent_to_large_groups(crowded_graph):
    adjacency = brute_force.build_adjacency(skewed_memberships())
    expected = [
        (vertex, len(nbrs), sum(b in adjacency[a] for a, b in combinations(nbrs, 2)))
        for vertex, nbrs in adjacency.items()
    ]
    assert_rows(triangle_counts(crowded_graph).drop("clustering"), expected)


def random_sets():
    """Build ``(set_id, element)`` rows for 30 small sets, with two elements common to nearly all of them."""
    rng = random.Random(2)
    rows = {
        (set_id, rng.randrange(15))
        for set_id in range(30)
        for _ in range(rng.randrange(9))
    }
    return sorted(
        rows | {(set_id, element) for set_id in range(1, 30) for element in (98, 99)}
    )


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_pruning_frequent_elements_preserves_all_overlaps(frame, min_shared):
    expected = [
        pair
        for pair in brute_force.pairwise_overlaps(random_sets())
        if pair[2] >= min_shared
    ]
    assert_rows(
        overlapping_sets(
            frame(MEMBERSHIPS_SCHEMA, random_sets()), "id", "group", min_shared
        ),
        expected,
    )


def test_similarity_threshold_is_inclusive(frame):
    rows = [
        (set_id, element)
        for set_id, size in ((1, 10), (2, 7), (3, 4))
        for element in range(size)
    ]
    assert_rows(
        similar_sets(frame(MEMBERSHIPS_SCHEMA, rows), "id", "group", 0.7),
        [(2, 1, 7, 0.7)],
    )
