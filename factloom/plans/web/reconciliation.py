"""Reconcile the three user tables by comparing the active dates derived from each."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    explode_outer,
    flatten,
    lit,
    map_values,
)

from factloom.operators.activity_maps import parse_activity_maps
from factloom.operators.ranking import top_k_per_group
from factloom.operators.reduced import unpivot_array
from factloom.plans.web.model import (
    ARRAY_METRICS,
    SITE_HITS,
    USER_CUMULATED,
    USER_DEVICES_CUMULATED,
    read_stored,
    with_text_user_id,
)


def _active_dates_from_snapshots(snapshots: DataFrame) -> DataFrame:
    latest = top_k_per_group(
        snapshots, ["user_id"], [desc("snapshot_date")], 1, "place"
    )
    return latest.select("user_id", explode("dates_active"))


def _active_dates_from_arrays(arrays: DataFrame) -> DataFrame:
    daily_hits = unpivot_array(
        arrays.filter(col("metric_name") == SITE_HITS), "metric_array", "hits"
    )
    return daily_hits.filter(
        "nanvl(hits, 0) > 0 AND daily_date <= last_day(month_start)"
    ).select("user_id", "daily_date")


def _active_dates_from_maps(maps: DataFrame) -> DataFrame:
    return parse_activity_maps(maps, "activity").select(
        "user_id", explode_outer(flatten(map_values("activity")))
    )


_ACTIVITY_SOURCES = {
    "in_snapshots": (USER_CUMULATED, _active_dates_from_snapshots),
    "in_arrays": (ARRAY_METRICS, _active_dates_from_arrays),
    "in_device_maps": (USER_DEVICES_CUMULATED, _active_dates_from_maps),
}


def stored_activity_reconciliation(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return user-days marked active in some, but not all, of the date lists, hit arrays and browser maps.

    Only each user's latest snapshot is used. Array elements past month end and malformed maps are ignored.
    """
    active_date_dfs = (
        extract_active_dates(
            with_text_user_id(read_stored(spark, data_dir, tables_dir, spec))
        )
        .toDF("user_id", "activity_date")
        .withColumn("claim", lit(name))
        for name, (spec, extract_active_dates) in _ACTIVITY_SOURCES.items()
    )
    return (
        reduce(DataFrame.union, active_date_dfs)
        .filter("activity_date IS NOT NULL")
        .groupBy("user_id", "activity_date")
        .agg(*(bool_or(col("claim") == name).alias(name) for name in _ACTIVITY_SOURCES))
        .filter(f"NOT ({' AND '.join(_ACTIVITY_SOURCES)})")
    )
