"""Approximate aggregations using bounded-size sketches that can be merged across tasks and days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from factloom.operators.engagement import fill_missing_dates
from factloom.periods import Period

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error of 0.8%.
_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are cast to strings, preserving full precision."""
    return hll_sketch_agg(col(column).cast("string"), _LG_CONFIG_K)


def rolling_distinct(
    sketches: DataFrame, period: Period, windows: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over each day's trailing windows, given one ``sketch`` per ``event_date``.

    ``windows`` maps each output column to its window length in days.
    """
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")), True)
        ).alias(name)
        for name, days in windows.items()
    )
    counts = (
        sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(windows.values()) - 1}))")
        )
        .withColumn("snapshot_date", date_add("event_date", "age"))
        .filter(period.covers("snapshot_date"))
        .groupBy("snapshot_date")
        .agg(*estimates)
    )
    return fill_missing_dates(counts, period)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values found in at least ``min_share`` of rows, as strings with ``num_rows``.

    The first pass builds a frequent-items sketch of at most ``1 / min_share`` values per column, with no
    false negatives. The second pass counts only those candidates. Neither pass shuffles infrequent values.
    """
    candidates = df.freqItems(list(columns), min_share).first()
    candidate_cols = (
        when(
            col(name).isin([value for value in values if value is not None]),
            col(name).cast("string"),
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    )
    counts = (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("num_rows"))
    )
    return counts.filter(col("num_rows") / df.agg(count("*")).scalar() >= min_share)
