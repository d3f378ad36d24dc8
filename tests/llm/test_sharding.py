"""Tests that shards are balanced, groups are never split across shards and slots are contiguous."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from factloom.llm import jobs
from factloom.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS


def reference_differencing(sizes, num_parts):
    partitions = [[size] + [0] * (num_parts - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [*map(sum, zip(sorted(first), sorted(second, reverse=True), strict=True))]
        )
    return sorted(partitions[0], reverse=True)


def assert_valid_sharding(rows, get_group_key):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[get_group_key(row)].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def shard_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return sorted(sizes.values())


def test_differencing_balances_better_than_greedy_partitioning():
    sizes = [8, 7, 6, 5, 4]
    assert [
        sum(sizes[index] for index in part) for part in largest_differencing(sizes, 2)
    ] == [16, 14]


@pytest.mark.parametrize("num_parts", [1, 2, 5, 16])
def test_differencing_matches_reference_implementation(num_parts):
    sizes = random.Random(num_parts).sample(range(10**12), 200)
    parts = largest_differencing(sizes, num_parts)
    assert sorted(index for part in parts for index in part) == list(range(200))
    assert [
        sum(sizes[index] for index in part) for part in parts
    ] == reference_differencing(sizes, num_parts)


def test_multilevel_sharding_balances_skewed_groups_regardless_of_partitioning(frame):
    rng = random.Random(0)
    df = frame(
        "id long, name string, size long",
        [
            (n, "hot", 100) if n % 3 == 0 else (n, f"g{n // 2}", rng.randint(1, 1000))
            for n in range(9000)
        ],
    )
    first, second = (
        assign_shards(
            df.repartition(count),
            5,
            col("size"),
            col("name"),
            col("id"),
            groups_per_task=100,
        )
        for count in (1, 7)
    )
    sizes = shard_sizes(first.collect())
    assert len(sizes) == 5 and sizes[-1] - sizes[0] < sizes[0] / 10_000
    assert_valid_sharding(first.collect(), lambda row: row.name)
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_oversized_group_gets_dedicated_shard(frame):
    df = frame(
        "id long, name string, size long",
        [(n, "hot" if n < 300 else f"g{n}", 1) for n in range(900)],
    )
    sharded = assign_shards(
        df, 4, col("size"), col("name"), col("id"), groups_per_task=64
    )
    assert shard_sizes(sharded.collect()) == [200, 200, 200, 300]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tmp_path):
    def shard_docs(docs):
        return assign_shards(docs, 3, length("text"), col("text"), col("doc_id"))

    sharded = shard_docs(odd_docs)
    assert sharded.columns == [*odd_docs.drop("shard", "slot").columns, "shard", "slot"]
    assert_rows(sharded.select(no_docs.columns), EDGE_CASE_DOCUMENTS)
    assert_valid_sharding(sharded.collect(), lambda row: row.text or "")
    assert_rows(shard_docs(no_docs), [])

    write_shards(sharded, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_job_balances_shards_by_byte_size(spark, medium_dir, stored):
    texts = {row["doc_id"]: row["text"].encode() for row in stored("documents")}
    rows = jobs.balanced_shards(spark, medium_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_valid_sharding(rows, lambda row: texts[row.doc_id])
    sizes = shard_sizes(rows)
    assert len(sizes) == 16 and sizes[-1] - sizes[0] < sizes[0] / 1000
