"""Join and salting utilities for handling data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, count, desc, expr, pmod, xxhash64

from factloom.scratch import materialize_with_count

# Maximum number of keys salted at once, which also limits the rows that ``with_salt_count`` broadcasts.
# Every other key accounts for less than 1/10,000 of the rows and is joined unsalted.
MAX_SPLIT_KEYS = 10_000

# Keys with more rows than this are not sorted in a single task.
HOT_KEY_ROWS = 100_000

# Maximum number of ID and digest rows to broadcast: about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

# Number of narrow rows that can be sorted or grouped in about 100 MB.
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, and no lower than the session's setting.

    Adaptive query execution (AQE) does not add partitions, and coalesces them by compressed size. For narrow rows,
    that is a small fraction of their in-memory size.
    """
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / ROWS_PER_TASK))


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key, using null-safe equality.

    AQE broadcasts the lookup table if it is small and otherwise splits the skewed partitions. Splitting
    requires both sides to come directly from a shuffle, which is not the case for a table that was just
    grouped by the join key. The null-safe comparison forces a separate shuffle on that side.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a broadcast hint if ``num_rows`` is at most ``MAX_BROADCAST_ROWS``; larger joins shuffle both sides."""
    return broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df


def join_with_auto_broadcast(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large or wide ``df`` to a narrow ``lookup`` table with one row per key, using null-safe equality.

    The lookup table is materialized and counted first to decide whether to broadcast it.
    """
    return join_lookup(
        df, broadcast_if_small(*materialize_with_count(lookup, "listed")), on, how
    )


def hash_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, num_lookup_rows: int
) -> DataFrame:
    """Join an unskewed ``df`` to a narrow ``lookup`` table with one row per key.

    Large lookup tables use a shuffle hash join to avoid sorting either side, with enough partitions for each
    task to fit its share of ``num_lookup_rows`` in a hash table.
    """
    if num_lookup_rows <= ROWS_PER_TASK:
        return df.join(lookup, list(on), how)
    num_partitions = estimate_num_partitions(df.sparkSession, num_lookup_rows)
    build_side = lookup.repartition(num_partitions, *on).hint("shuffle_hash")
    return df.repartition(num_partitions, *on).join(build_side, list(on), how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not move a whole group into one task."""
    group_totals = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_lookup(df, group_totals, keys)


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return the largest keys with more than ``rows_per_salt`` rows and their salt bucket count, ``num_salts``."""
    return (
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).cast("int").alias("num_salts"))
        .filter("num_salts > 1")
        .orderBy(desc("num_salts"), *keys)
        .limit(MAX_SPLIT_KEYS)
    )


def with_salt_count(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``num_salts`` from the result of ``hot_keys``, defaulting to 1 for all other keys."""
    return df.join(broadcast(hot), list(keys), "left").fillna({"num_salts": 1})


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key and hot-key rows. The latter is None if no key exceeds ``hot_key_rows`` rows."""
    hot, num_hot_keys = materialize_with_count(
        hot_keys(df, keys, hot_key_rows), "hot-keys"
    )
    if not num_hot_keys:
        return df, None
    with_counts = with_salt_count(df, hot, keys)
    return with_counts.filter("num_salts = 1").drop("num_salts"), with_counts.filter(
        "num_salts > 1"
    ).drop("num_salts")


def hash_salt(*columns: str) -> Column:
    """Compute a row's salt by hashing ``columns``, so it is deterministic across task retries."""
    return pmod(xxhash64(*columns), "num_salts").cast("int")


def explode_salts() -> Column:
    """Return a generator expression that replicates a row for each salt value of its key."""
    return expr("explode(sequence(0, num_salts - 1))")


@dataclass(frozen=True)
class SaltedLayout:
    """Partitioning by key and ``salt``, shared by an aggregation and the join that follows it.

    AQE cannot split skewed partitions in such a join, so the keys in ``hot`` (from ``hot_keys``) are salted first.
    """

    hot: DataFrame
    num_tasks: int

    def deal(self, df: DataFrame, key: str, salt: Column) -> DataFrame:
        """Repartition by ``key`` and a new ``salt`` column, built with ``hash_salt`` or ``explode_salts``."""
        with_counts = with_salt_count(df, self.hot.toDF(key, "num_salts"), [key])
        return (
            with_counts.withColumn("salt", salt)
            .drop("num_salts")
            .repartition(self.num_tasks, key, "salt")
        )
