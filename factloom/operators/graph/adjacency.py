"""Pre-partitioned graphs for iterative message passing between neighbours."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factloom.operators.skew import (
    explode_salts,
    hot_keys,
    hash_salt,
    get_shuffle_partitions,
    with_salt_count,
)
from factloom.scratch import materialize

MIN_ROWS_PER_TASK = 40_000


@dataclass(frozen=True)
class PartitionedRows:
    """Rows pre-partitioned by ``key``, with any ``hot`` keys salted."""

    rows: DataFrame
    key: str
    hot: DataFrame | None

    def attach(self, values: DataFrame) -> DataFrame:
        """Inner-join ``values``, which has one row per key. Only ``values`` is shuffled."""
        if self.hot is None:
            return self.rows.join(values, self.key)
        salted = with_salt_count(values, self.hot, [self.key]).withColumn(
            "salt", explode_salts()
        )
        return self.rows.join(salted, [self.key, "salt"]).drop("salt", "num_salts")


@contextmanager
def keyed_rows(
    rows: DataFrame, key: str, min_rows_per_task: int = MIN_ROWS_PER_TASK
) -> Iterator[PartitionedRows]:
    """Partition and cache materialized rows for repeated joins, salting keys too large for a single task.

    Small inputs use fewer partitions than the session's shuffle setting, so Spark may reshuffle them.
    """
    spark, num_rows = rows.sparkSession, rows.count()
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // min_rows_per_task
    )
    num_partitions = min(get_shuffle_partitions(spark), target_partitions)
    skewed_keys = hot_keys(
        rows, [key], max(min_rows_per_task, num_rows // num_partitions) // 2
    )
    if num_rows <= min_rows_per_task or skewed_keys.isEmpty():
        skewed_keys, partition_cols = None, [key]
    else:
        skewed_keys = materialize(skewed_keys, "hot-keys")
        partition_cols = [key, "salt"]
        rows = with_salt_count(rows, skewed_keys, [key]).select(
            *rows.columns, hash_salt(*rows.columns).alias("salt")
        )
    cached = (
        rows.repartition(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )
    try:
        yield PartitionedRows(cached, key, skewed_keys)
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class MembershipGraph:
    """Two copies of the memberships, one partitioned by vertex and one by group."""

    by_id: PartitionedRows
    by_group: PartitionedRows

    def neighbourhood(self, vertices: DataFrame) -> DataFrame:
        """Return each distinct ``id`` that shares a group with any of ``vertices``, including those vertices."""
        groups = self.by_id.attach(vertices.select("id")).select("group").distinct()
        return self.by_group.attach(groups).select("id").distinct()

    def group_sums(self, values: DataFrame, weight: str = "1") -> DataFrame:
        """For each ``id``, sum the value columns over all members of each of its groups, including itself.

        ``weight`` optionally names a membership column to multiply each group's sum by.
        """
        value_cols = [name for name in values.columns if name != "id"]
        totals = (
            self.by_id.attach(values)
            .groupBy("group")
            .sum(*value_cols)
            .toDF("group", *value_cols)
        )
        weighted = self.by_group.attach(totals).selectExpr(
            "id", *(f"{weight} * {name} AS {name}" for name in value_cols)
        )
        return weighted.groupBy("id").sum(*value_cols).toDF("id", *value_cols)


@contextmanager
def membership_graph(memberships: DataFrame) -> Iterator[MembershipGraph]:
    """Partition and cache materialized memberships for iterative use. Rows with a null group are ignored."""
    valid_memberships = memberships.filter("group IS NOT NULL")
    with keyed_rows(valid_memberships, "id") as by_id, keyed_rows(
        valid_memberships, "group"
    ) as by_group:
        yield MembershipGraph(by_id, by_group)
