"""Approximate aggregations that are much cheaper to compute than their exact counterparts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_sketch_estimate, percentile_approx

from factloom.functions.bits import count_distinct_days_in_month
from factloom.functions.dates import month_start
from factloom.operators.activity import daily_metrics
from factloom.operators.bitmaps import FLAG_DAYS, MONTH_DAYS
from factloom.operators.sketches import (
    distinct_sketch,
    find_heavy_hitters,
    rolling_distinct,
)
from factloom.periods import Period
from factloom.plans.web.model import (
    LOG_END,
    LOG_START,
    read_events,
    filter_signed_in,
    aggregate_user_days,
    filter_visits,
)
from factloom.sources import TableSpec, Warehouse

DAILY_USER_SKETCHES = TableSpec(
    "daily_user_sketches", "event_date date, sketch binary", key=("event_date",)
)

# Limits a quantile's rank error to 1 / 10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_hits": 0.5, "p90_hits": 0.9, "p99_hits": 0.99}


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = LOG_END,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one HyperLogLog sketch per day.

    The sketches are upserted into daily_user_sketches, so they remain available after the raw events expire.
    """
    table = Warehouse(spark, output_dir).table(DAILY_USER_SKETCHES)
    period = Period(start, end)
    events = filter_signed_in(read_events(spark, data_dir)).filter(
        period.with_trailing(MONTH_DAYS).covers("event_time")
    )
    table.upsert(
        daily_metrics(events, [], "event_time", sketch=distinct_sketch("user_id"))
    )
    return rolling_distinct(table.read(), period, FLAG_DAYS)


def approx_host_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per host and month from events, since daily distinct counts are not additive."""
    return (
        filter_visits(read_events(spark, data_dir))
        .groupBy("host", month_start("event_date").alias("month_start"))
        .agg(
            count_distinct_days_in_month("event_date").alias("active_days"),
            hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_users"),
        )
    )


def approx_daily_hit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of hits per user for each day."""
    quantiles = percentile_approx(
        "num_site_hits", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        aggregate_user_days(read_events(spark, data_dir))
        .groupBy("event_date")
        .agg(
            count("*").alias("num_users"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("num_site_hits").alias("max_hits"),
        )
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters, such as crawlers: users, devices, hosts and URLs in at least ``min_share`` of log rows."""
    heavy_hitters = find_heavy_hitters(
        read_events(spark, data_dir), ["user_id", "device_id", "host", "url"], min_share
    )
    return heavy_hitters.withColumnRenamed("num_rows", "approx_rows")
