"""Ranks, top-k lists and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, zeroifnull

from factloom.operators.skew import join_lookup
from factloom.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a row number limit both before and after the shuffle, so even the largest group
    shuffles only ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def top_k_overall(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading ``rank_column``.

    The limit is applied first, so the single-partition window processes only those rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_column), "*")


def rank_descending(
    df: DataFrame, keys: Sequence[str], score: str, rank_column: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a higher score.

    The window runs over the group's distinct scores instead of its rows, which suits large groups with
    low-cardinality scores such as win rates.
    """
    score_window = Window.partitionBy(*keys).orderBy(desc(score))
    num_higher = F.sum("count").over(score_window) - col("count")
    ranks = (
        df.groupBy(*keys, score)
        .count()
        .select(*keys, score, (num_higher + 1).cast("int").alias(rank_column))
    )
    return join_lookup(df, ranks, [*keys, score])


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the sum of each value over the preceding rows with the same keys. Keys must not be null.

    ``bucket`` must split the sort order into a modest number of ranges and be non-decreasing in that order. Rows
    are sorted only within a bucket and bucket totals are accumulated separately, so no task holds a whole key.
    """
    bucketed = df.withColumn("_cell", bucket)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(*keys, "_cell")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "_cell",
            *(
                F.sum(name).over(preceding_buckets).alias(f"_start_{name}")
                for name in values
            ),
        )
    )
    return (
        bucketed.withColumns(
            {name: F.sum(value).over(preceding_rows) for name, value in values.items()}
        )
        .join(bucket_offsets, [*keys, "_cell"])
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_start_{name}") for name in values}
        )
        .select(*df.columns, *values)
    )


def with_position(df: DataFrame, order_by: Column) -> DataFrame:
    """Add a zero-based ``position`` in the given order, without a single-partition sort."""
    bucketed = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    return with_exclusive_prefix_sums(
        bucketed, [], col("_range"), [order_by], position=lit(1)
    ).drop("_range")
