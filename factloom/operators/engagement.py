"""Exact engagement metrics from activity bitmaps and date arrays.

The input has one row per entity (and snapshot), so distinct counts reduce to plain counts that can be
partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from factloom.functions.bits import is_active_within, mask_bits_by_age
from factloom.functions.dates import week_start
from factloom.operators.activity import active_dates
from factloom.operators.bitmaps import (
    FLAG_DAYS,
    MONTH_DAYS,
    WEEK_DAYS,
    with_activity_flags,
)
from factloom.periods import Period


def fill_missing_dates(counts: DataFrame, period: Period) -> DataFrame:
    """Return counts for every ``snapshot_date`` in the period, filling missing dates with zeros."""
    calendar = period.calendar(counts.sparkSession, "snapshot_date")
    return calendar.join(counts, "snapshot_date", "left").fillna(0)


def active_counts(bitmaps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count daily, weekly and monthly active entities per ``by`` and ``snapshot_date``."""
    counts = (count_if(flag).alias(flag) for flag in FLAG_DAYS)
    return with_activity_flags(bitmaps).groupBy(*by, "snapshot_date").agg(*counts)


def retention_churn(
    bitmaps: DataFrame, period: Period, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute daily retention and churn between the previous and current windows of ``days`` days."""
    bits = col("bits")
    counts = (
        bitmaps.filter(mask_bits_by_age(bits, days, 2 * days - 1) != 0)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("previous_users"),
            count_if(is_active_within(bits, days)).alias("retained_users"),
        )
    )
    return (
        fill_missing_dates(counts, period)
        .withColumn("churned_users", expr("previous_users - retained_users"))
        .withColumn("retention_rate", try_divide("retained_users", "previous_users"))
        .withColumn("churn_rate", try_divide("churned_users", "previous_users"))
    )


def active_days_distribution(bitmaps: DataFrame, period: Period) -> DataFrame:
    """Count the entities with exactly and at least each number of ``active_days``, per snapshot date."""
    counts = bitmaps.groupBy(
        "snapshot_date", bit_count("bits").alias("active_days")
    ).agg(count("*").alias("num_users"))
    cumulative_window = Window.partitionBy("snapshot_date").orderBy(desc("active_days"))
    return (
        period.calendar(bitmaps.sparkSession, "snapshot_date")
        .withColumn("active_days", expr(f"explode(sequence(1, {MONTH_DAYS}))"))
        .join(counts, ["snapshot_date", "active_days"], "left")
        .fillna(0)
        .withColumn("users_at_least", F.sum("num_users").over(cumulative_window))
    )


def growth_accounting(
    events: DataFrame, keys: Sequence[str], time_col: str, period: Period
) -> DataFrame:
    """Count daily new, retained, resurrected, churned and dormant entities among those seen since the period start."""
    states = {
        "new_users": "snapshot_date = first_day",
        "retained_users": "today AND yesterday",
        "resurrected_users": "today AND NOT yesterday AND snapshot_date > first_day",
        "churned_users": "yesterday AND NOT today",
        "dormant_users": "NOT yesterday AND NOT today",
    }
    counts = (
        active_dates(events.filter(period.covers(time_col)), keys, time_col)
        .withColumn("first_day", array_min("dates_active"))
        .withColumn("snapshot_date", explode(sequence("first_day", lit(period.end))))
        .withColumn("today", expr("array_contains(dates_active, snapshot_date)"))
        .withColumn(
            "yesterday",
            expr("array_contains(dates_active, date_sub(snapshot_date, 1))"),
        )
        .groupBy("snapshot_date")
        .agg(
            *(
                expr(f"count_if({condition}) AS {state}")
                for state, condition in states.items()
            )
        )
    )
    return fill_missing_dates(counts, period)


def weekly_cohorts(
    events: DataFrame, keys: Sequence[str], time_col: str, period: Period
) -> DataFrame:
    """Compute weekly retention through the period's last week, with cohorts by first active week in the period."""
    events_with_week = events.filter(period.covers(time_col)).withColumn(
        "week", week_start(time_col)
    )
    last_offset = (
        datediff(week_start(lit(period.end)), "cohort_week") / WEEK_DAYS
    ).cast("int")
    is_active = array_contains(
        "dates_active", date_add("cohort_week", col("week_offset") * WEEK_DAYS)
    )
    return (
        active_dates(events_with_week, keys, "week")
        .withColumn("cohort_week", array_min("dates_active"))
        .withColumn("week_offset", explode(sequence(lit(0), last_offset)))
        .groupBy("cohort_week", "week_offset")
        .agg(count("*").alias("cohort_size"), count_if(is_active).alias("active_users"))
        .withColumn("retention_rate", expr("active_users / cohort_size"))
    )
