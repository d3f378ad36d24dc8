"""Reports that read the monthly arrays instead of the raw events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from factloom.functions.bits import count_distinct_days_in_month
from factloom.functions.dates import days_in_month
from factloom.operators.reduced import array_length_profile, sum_arrays, unpivot_array
from factloom.periods import ONE_DAY, Period
from factloom.plans.web.arrays import HitArrayLoader, build_hit_arrays
from factloom.plans.web.model import (
    ARRAY_METRICS,
    HOSTS_REDUCED_ACTIVITY,
    LOG_START,
    SITE_HITS,
    distinct_visits,
    aggregate_host_days,
    read_events,
    read_stored,
    aggregate_user_days,
)
from factloom.sources import Warehouse, read_table


def first_days_hit_totals(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    slots: int = 3,
    month: date = LOG_START,
) -> DataFrame:
    """Sum hits across users for the first ``slots`` days of a month, returning one row per metric and date."""
    period = Period.month_of(month)
    if tables_dir is None:
        arrays = build_hit_arrays(
            aggregate_user_days(read_events(spark, data_dir)), ["user_id"], period
        )
    else:
        arrays = read_table(spark, tables_dir, ARRAY_METRICS, [period.start])
    totals = sum_arrays(arrays, ["metric_name"], "metric_array", slots)
    return unpivot_array(totals, "metric_array", "total_daily_hits").drop(
        "num_rows", "slot"
    )


def host_array_length_profile(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Count hosts_reduced_activity rows by month and by the lengths of the user and hit arrays.

    A consistent month produces a single row with equal lengths. Without ``tables_dir``, the full event log
    is first loaded into a temporary table.
    """
    if tables_dir is None:
        loader = HitArrayLoader(Warehouse(spark).table(HOSTS_REDUCED_ACTIVITY))
        loader.update(
            aggregate_host_days(distinct_visits(read_events(spark, data_dir)))
        )
        arrays = loader.table.read()
    else:
        arrays = read_table(spark, tables_dir, HOSTS_REDUCED_ACTIVITY)
    return array_length_profile(
        arrays, ["month_start"], user_slots="user_array", hit_slots="metric_array"
    )


def metric_arrays_sum(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Sum the stored arrays element-wise across users, per metric and month."""
    totals = sum_arrays(
        read_stored(spark, data_dir, tables_dir, ARRAY_METRICS),
        ["metric_name"],
        "metric_array",
    )
    return totals.withColumnsRenamed(
        {"num_rows": "num_users", "metric_array": "total_metric"}
    )


def metric_arrays_unpivot(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Unpivot the stored arrays into one row per element, with its date."""
    return unpivot_array(
        read_stored(spark, data_dir, tables_dir, ARRAY_METRICS),
        "metric_array",
        "metric_value",
    )


def metric_array_length_profile(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Count the stored arrays by length. Extra elements indicate reruns; missing ones indicate incomplete loads."""
    arrays = read_stored(spark, data_dir, tables_dir, ARRAY_METRICS)
    profile = array_length_profile(
        arrays, ["month_start", "metric_name"], array_length="metric_array"
    )
    return profile.withColumn(
        "is_complete", col("array_length").eqNullSafe(days_in_month("month_start"))
    )


def user_month_over_month(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    month: date = LOG_START,
) -> DataFrame:
    """Compare each user's hits in the event log for ``month`` with their stored array for the previous month."""
    current_month = Period.month_of(month)
    previous_month = Period.month_of(current_month.start - ONE_DAY)
    previous = (
        read_stored(spark, data_dir, tables_dir, ARRAY_METRICS)
        .filter(
            (col("metric_name") == SITE_HITS)
            & (col("month_start") == previous_month.start)
        )
        .withColumn("days", F.slice("metric_array", 1, previous_month.num_days))
        .selectExpr(
            "user_id",
            "aggregate(days, 0D, (total, hits) -> total + coalesce(hits, 0D)) AS previous_hits",
            "array_size(filter(days, hits -> hits > 0)) AS previous_days",
        )
    )
    current = (
        read_events(spark, data_dir)
        .filter(isnotnull("user_id") & current_month.covers("event_time"))
        .groupBy("user_id")
        .agg(
            count("*").cast("double").alias("current_hits"),
            count_distinct_days_in_month("event_time").alias("current_days"),
        )
    )
    return (
        previous.join(current, "user_id", "full")
        .fillna(0, ["previous_hits", "previous_days", "current_hits", "current_days"])
        .withColumn("hits_ratio", try_divide("current_hits", "previous_hits"))
    )
