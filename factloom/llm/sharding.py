"""Size-balanced sharding that never splits a group, using Karmarkar-Karp differencing."""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from factloom.llm.frames import digest_of, pack_rows, unpack_rows
from factloom.scratch import materialize, materialize_with_count, release

# Salt buckets per group for row numbering, so that a skewed group is not sorted in a single task.
_SALTS = 512


def largest_differencing(sizes: Sequence[int], num_parts: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into at most ``num_parts`` parts with similar totals, largest first.

    Each size starts as its own partial partition. The two partitions with the greatest spread (largest part
    minus smallest) are merged repeatedly until one remains. Each merge pairs the largest part of one with the
    smallest of the other, so that their differences cancel. Ties are broken by the lower index.
    """
    heap = [
        (-size, position, [(size, [position])]) for position, size in enumerate(sizes)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, position, parts = heapq.heappop(heap)
        _, _, other_parts = heapq.heappop(heap)
        # Empty parts are not stored. They would sort last, so they pair with the other partition's largest parts.
        num_empty = num_parts - len(parts)
        for index, (size, members) in enumerate(other_parts[num_empty:], 1):
            shorter, longer = sorted([members, parts[-index][1]], key=len)
            longer.extend(shorter)
            parts[-index] = (parts[-index][0] + size, longer)
        parts = sorted(parts + other_parts[:num_empty], key=lambda part: -part[0])
        spread = parts[0][0] - (parts[-1][0] if len(parts) == num_parts else 0)
        heapq.heappush(heap, (-spread, position, parts))
    return [members for _, _, parts in heap for _, members in parts]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    groups_per_task: int = 4096,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the contiguous zero-based row number within the shard.

    Shards are balanced by total ``size`` without splitting groups: rows with the same ``group_key`` string
    share a shard, even if that group alone makes it oversized. A null size is treated as 0 and a null group
    key as the empty string. ``sort_key``, such as an id, orders the slots within a group independently of
    partitioning; ties, including duplicate rows, still get distinct slots. Existing ``shard`` and ``slot``
    columns are replaced and all others are preserved. With too few groups, the last shards stay empty.
    Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("num_shards must be positive")
    keyed_df = pack_rows(
        df,
        size=zeroifnull(size).cast("long"),
        item=digest_of(group_key),
        order=sort_key,
        salt=pmod(xxhash64(sort_key), lit(_SALTS)),
    )
    totals_df = keyed_df.groupBy("item", "salt").agg(
        F.sum("size").alias("size"), count("*").alias("num_rows")
    )
    buckets_df = materialize(totals_df, "shard-pieces")
    assigned_df = _assign_items_to_shards(
        buckets_df, num_shards, max(groups_per_task, 8 * num_shards), level=0
    )
    preceding_buckets = (
        Window.partitionBy("item")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_slot = col("first_slot") + zeroifnull(
        F.sum("num_rows").over(preceding_buckets)
    )
    joined_df = buckets_df.join(assigned_df, "item").select(
        "item", "salt", "shard", first_slot.alias("start")
    )
    starts_df = materialize(joined_df, "shard-starts")
    release(buckets_df, assigned_df)
    slot = (
        col("start")
        + row_number().over(Window.partitionBy("item", "salt").orderBy("order"))
        - 1
    )
    return unpack_rows(
        keyed_df.join(starts_df, ["item", "salt"]).withColumn("slot", slot),
        "shard",
        "slot",
    )


def _assign_items_to_shards(
    df: DataFrame, num_shards: int, block_size: int, level: int
) -> DataFrame:
    """Compute the ``shard`` and ``first_slot`` of each ``item`` from its partial ``size`` and ``num_rows`` totals.

    Differencing is sequential, so it runs recursively on blocks of bounded size. Each part of a block is bundled
    into a single item, leaving far fewer items at the next level; the parts of the final block are the shards.
    One block per level is passed through unbundled, so that its small items can even out the remaining imbalance.
    """
    totals_df = df.groupBy("item").agg(
        F.sum("size").alias("size"), F.sum("num_rows").alias("num_rows")
    )
    items_df, num_items = materialize_with_count(totals_df, "shard-items")
    if num_items <= 2 * block_size:
        parts_df = _partition_by_differencing(
            items_df.withColumn("block", lit(0)), num_shards
        )
        assigned_df = materialize(
            parts_df.selectExpr("item", "part AS shard", "offset AS first_slot"),
            "shard-places",
        )
        release(items_df)
        return assigned_df

    block_id = pmod(
        xxhash64(lit(level), "item"), lit(math.ceil(num_items / block_size))
    ).cast("int")
    blocked_df = items_df.withColumn("block", block_id)
    bundle_id = concat_ws(
        "/", lit("bundle of level"), lit(level), "block", "part"
    ).cast("binary")
    bundled_df = (
        _partition_by_differencing(blocked_df.filter("block > 0"), num_shards)
        .withColumn("bundle", bundle_id)
        .drop("part")
    )
    unbundled_df = blocked_df.filter("block = 0").withColumns(
        {"offset": lit(0), "bundle": col("item")}
    )
    members_df = materialize(bundled_df.unionByName(unbundled_df), "shard-bundles")
    next_level_df = _assign_items_to_shards(
        members_df.selectExpr("bundle AS item", "size", "num_rows"),
        num_shards,
        block_size,
        level + 1,
    )
    joined_df = members_df.join(
        next_level_df.withColumnRenamed("item", "bundle"), "bundle"
    )
    assigned_df = materialize(
        joined_df.selectExpr("item", "shard", "first_slot + offset AS first_slot"),
        "shard-places",
    )
    release(items_df, members_df, next_level_df)
    return assigned_df


def _partition_by_differencing(items_df: DataFrame, num_parts: int) -> DataFrame:
    """Add each item's ``part`` within its ``block``, and its ``offset``: the row count of the part's earlier items."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        num_rows = block["num_rows"].to_pylist()
        parts = [0] * len(block)
        offsets = [0] * len(block)
        for part, members in enumerate(
            largest_differencing(block["size"].to_pylist(), num_parts)
        ):
            offset = 0
            for member in sorted(members):
                parts[member], offsets[member] = part, offset
                offset += num_rows[member]
        return block.append_column("part", pa.array(parts, pa.int32())).append_column(
            "offset", pa.array(offsets)
        )

    schema = "item binary, size long, num_rows long, block int, part int, offset long"
    return items_df.groupBy("block").applyInArrow(partition_block, schema)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
