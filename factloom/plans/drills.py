"""Recovery drills that simulate retries and interruptions of incremental jobs in a scratch warehouse.

Each drill should return the same result as a normal run of its job. Compare the two on your own data to verify
that the job is idempotent. Only the drills repeat work; the jobs themselves do not.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.games.facts import fact_incremental_load
from factloom.plans.graph.increments import graph_incremental_load
from factloom.plans.web.arrays import user_hit_arrays_daily_upsert
from factloom.plans.web.snapshots import user_activity_resume
from factloom.sources import Warehouse


def fact_season_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fact_incremental_load`` twice and return the second result."""
    scratch_dir = Warehouse(spark).path
    fact_incremental_load(spark, data_dir, scratch_dir)
    return fact_incremental_load(spark, data_dir, scratch_dir)


def graph_season_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``graph_incremental_load`` twice and return the changes from both runs."""
    scratch_dir = Warehouse(spark).path
    return graph_incremental_load(spark, data_dir, scratch_dir).union(
        graph_incremental_load(spark, data_dir, scratch_dir)
    )


def hit_arrays_with_a_replayed_day(
    spark: SparkSession, data_dir: str, day: date = date(2023, 2, 2)
) -> DataFrame:
    """Run ``user_hit_arrays_daily_upsert`` through ``day``, then replay that day."""
    scratch_dir = Warehouse(spark).path
    user_hit_arrays_daily_upsert(spark, data_dir, scratch_dir, end=day)
    return user_hit_arrays_daily_upsert(
        spark, data_dir, scratch_dir, start=day, daily_from=day, end=day
    )


def user_activity_after_a_stop(
    spark: SparkSession, data_dir: str, stop_after: date = date(2023, 1, 20)
) -> DataFrame:
    """Run ``user_activity_resume`` through ``stop_after``, then resume from the table's stored state."""
    scratch_dir = Warehouse(spark).path
    user_activity_resume(spark, data_dir, scratch_dir, end=stop_after)
    return user_activity_resume(spark, data_dir, scratch_dir)
