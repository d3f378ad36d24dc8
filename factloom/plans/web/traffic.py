"""Traffic metrics by host, browser and session."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_divide,
)

from factloom.functions.bits import is_active_within
from factloom.functions.dates import month_start
from factloom.operators.activity import PAGE_SIZE, daily_timeline, hourly_timeline
from factloom.operators.bitmaps import WEEK_DAYS, build_daily_bitmaps
from factloom.operators.sessions import sessionize
from factloom.operators.skew import join_lookup
from factloom.periods import Period
from factloom.plans.web.model import (
    LOG_END,
    LOG_START,
    distinct_events,
    distinct_visits,
    aggregate_host_days,
    read_events,
    aggregate_user_days,
    filter_visits,
)
from factloom.sources import read_source


def user_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per user and day, including duplicates. These counts populate array_metrics."""
    return aggregate_user_days(read_events(spark, data_dir))


def host_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and events per host and day. These counts populate hosts_reduced_activity."""
    return aggregate_host_days(distinct_visits(read_events(spark, data_dir)))


def host_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect sorted event timestamps into one row per host and day."""
    return daily_timeline(read_events(spark, data_dir), ["host"], "event_time")


def host_hourly_timeline(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect sorted, paginated event timestamps per host and hour, for when a daily row would be too large."""
    return hourly_timeline(
        read_events(spark, data_dir), ["host"], "event_time", page_size
    )


def host_rolling_week(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Compute each host's daily and rolling seven-day hits and users, plus the week-over-week hit ratio."""
    period = Period(start, end)
    visits = filter_visits(read_events(spark, data_dir)).filter(
        period.covers("event_time")
    )
    user_counts = (
        build_daily_bitmaps(
            visits, ["host", "user_id"], "event_time", period, WEEK_DAYS
        )
        .groupBy("host", col("snapshot_date").alias("event_date"))
        .agg(
            count_if(is_active_within(col("bits"), 1)).alias("num_users"),
            count("*").alias("users_7d"),
        )
    )
    host_window = Window.partitionBy("host").orderBy("event_date")
    hit_counts = (
        distinct_events(visits)
        .groupBy("host", "event_date")
        .count()
        .groupBy("host")
        .agg(
            map_from_entries(collect_list(struct("event_date", "count"))).alias(
                "hits_by_day"
            )
        )
        .withColumn(
            "event_date",
            explode(sequence(array_min(map_keys("hits_by_day")), lit(end))),
        )
        .selectExpr(
            "host", "event_date", "coalesce(hits_by_day[event_date], 0) AS site_hits"
        )
        .withColumn(
            "hits_7d",
            F.sum("site_hits").over(host_window.rowsBetween(1 - WEEK_DAYS, 0)),
        )
        .withColumn(
            "week_ratio",
            try_divide("hits_7d", lag("hits_7d", WEEK_DAYS).over(host_window)),
        )
    )
    return (
        hit_counts.join(user_counts, ["host", "event_date"], "left")
        .fillna(0, ["num_users", "users_7d"])
        .select(
            "host",
            "event_date",
            "site_hits",
            "num_users",
            "hits_7d",
            "users_7d",
            "week_ratio",
        )
    )


def host_browser_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits and exact distinct users by month, host and browser, including all subtotals.

    A device with multiple browsers is attributed to its minimum ``browser_type``. The ``by_`` flags
    distinguish a null browser from a subtotal across browsers. Events are pre-aggregated by month, host,
    user and device before the cube.
    """
    dimensions = {
        "by_month": "month_start",
        "by_host": "host",
        "by_browser": "browser_type",
    }
    browsers = (
        read_source(spark, data_dir, "devices")
        .groupBy("device_id")
        .agg(F.min("browser_type").alias("browser_type"))
    )
    device_hits = (
        distinct_visits(read_events(spark, data_dir))
        .groupBy(
            month_start("event_date").alias("month_start"),
            "host",
            "user_id",
            "device_id",
        )
        .count()
    )
    return (
        join_lookup(device_hits, browsers, ["device_id"], "left")
        .cube(*dimensions.values())
        .agg(
            *(
                (grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            F.sum("count").alias("num_hits"),
            count_distinct("user_id").alias("num_users"),
        )
        .select(*dimensions, *dimensions.values(), "num_hits", "num_users")
    )


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize user events and return one row per session.

    A session ends after more than ``gap_minutes`` of inactivity. Redelivered events are counted once.
    """
    events = read_events(spark, data_dir).filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    )
    metrics = {"num_events": count("*"), "num_hosts": count_distinct("host")}
    return sessionize(
        events.drop("received_at"), ["user_id"], "event_time", gap_minutes, metrics
    )
