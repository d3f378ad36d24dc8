"""Runs of consecutive equal values in each entity's ordered history (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
)

from factloom.operators.skew import HOT_KEY_ROWS, join_lookup, split_by_hot_keys
from factloom.scratch import materialize


def value_runs(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    day: str,
    then_by: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per maximal run of an entity's rows with the same ``value``, ordered by ``day`` and ``then_by``.

    Each run has a one-based ``run_number``, ``first_date``, ``last_date``, ``num_rows`` and ``next_date``
    (the first date of the following run, or null for the last run).

    Keys with more than ``hot_key_rows`` rows are not sorted in a single task. Their runs are computed
    per day, then merged and renumbered using a summary with one row per day.
    """
    history = materialize(
        df.select(*dict.fromkeys([*keys, value, day, *then_by])), "history"
    )
    non_hot, hot = split_by_hot_keys(history, keys, hot_key_rows)
    runs = _compute_runs(non_hot, keys, value, day, then_by)
    if hot is None:
        return runs
    return runs.unionByName(
        _merge_adjacent_runs(
            _compute_runs(hot, [*keys, day], value, day, then_by), keys, value, day
        )
    )


def _compute_runs(
    df: DataFrame, keys: Sequence[str], value: str, day: str, then_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(day, *then_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = (row_number().over(window) == 1) | ~col(value).eqNullSafe(
        lag(value).over(window)
    )
    return (
        df.withColumn("_changes", is_run_start)
        .withColumn(
            "run_number", count_if("_changes").over(cumulative_window).cast("int")
        )
        .groupBy(*keys, "run_number", value)
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").alias("num_rows"),
        )
        .withColumn(
            "next_date",
            lead("first_date").over(Window.partitionBy(*keys).orderBy("run_number")),
        )
    )


def _merge_adjacent_runs(
    daily_runs: DataFrame, keys: Sequence[str], value: str, day: str
) -> DataFrame:
    """Merge the last run of each day with the first run of the next if their values are equal."""
    window = Window.partitionBy(*keys).orderBy(day)
    continues_run = (row_number().over(window) > 1) & col("opens").eqNullSafe(
        lag("closes").over(window)
    )
    daily_summary = (
        daily_runs.groupBy(*keys, day)
        .agg(
            count("*").alias("num_runs"),
            min_by(value, "run_number").alias("opens"),
            max_by(value, "run_number").alias("closes"),
        )
        .withColumn("new_runs", col("num_runs") - continues_run.cast("int"))
        .select(
            *keys,
            day,
            (F.sum("new_runs").over(window) - col("num_runs")).alias("_runs_before"),
            lead(day).over(window).alias("_next_day"),
        )
    )
    return (
        join_lookup(daily_runs, daily_summary, [*keys, day])
        .groupBy(*keys, expr("int(_runs_before + run_number) AS run_number"), value)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("num_rows").alias("num_rows"),
            max_by(coalesce("next_date", "_next_day"), day).alias("next_date"),
        )
    )
