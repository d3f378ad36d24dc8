"""User engagement and retention metrics. A user is active on any day with at least one event."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, shiftleft

from factloom.operators.activity import daily_active
from factloom.operators.bitmaps import (
    WEEK_DAYS,
    build_activity_bitmap,
    explode_activity_calendar,
    with_activity_flags,
    build_daily_bitmaps,
    describe_bitmap,
)
from factloom.operators.engagement import (
    active_counts,
    active_days_distribution,
    growth_accounting,
    fill_missing_dates,
    retention_churn,
    weekly_cohorts,
)
from factloom.operators.skew import join_lookup
from factloom.periods import Period
from factloom.plans.web.model import (
    FIRST_MONTH_END,
    LOG_END,
    LOG_START,
    USER_CUMULATED,
    read_events,
    read_stored,
    with_text_user_id,
)
from factloom.sources import read_source, read_table


def user_bitmaps(events: DataFrame, start: date, end: date) -> DataFrame:
    """Build an activity bitmap for each monthly active user on each day from ``start`` through ``end``."""
    return build_daily_bitmaps(events, ["user_id"], "event_time", Period(start, end))


def _read_activity_bitmaps(
    spark: SparkSession, data_dir: str, tables_dir: str | None, day: date
) -> DataFrame:
    """Return monthly active users' bitmaps from the day's snapshot in ``tables_dir``, or the event log if unset."""
    if tables_dir is None:
        return with_text_user_id(user_bitmaps(read_events(spark, data_dir), day, day))
    snapshot = read_table(spark, tables_dir, USER_CUMULATED, [day])
    return build_activity_bitmap(snapshot).drop("dates_active").filter("bits != 0")


def _build_flag_report(bitmaps: DataFrame) -> DataFrame:
    flags = with_activity_flags(describe_bitmap(bitmaps)).drop("snapshot_date", "bits")
    return flags.orderBy(desc("combined_bits_count"), "user_id")


def user_activity_flags(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    as_of: date = FIRST_MONTH_END,
) -> DataFrame:
    """Return each monthly active user's bitmap and daily, weekly and monthly flags, most active users first."""
    return _build_flag_report(
        _read_activity_bitmaps(spark, data_dir, tables_dir, as_of)
    )


def user_activity_flags_finished_days(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    as_of: date = FIRST_MONTH_END,
) -> DataFrame:
    """Return activity flags over complete days only, treating ``as_of`` as a partial day.

    The flags and the 32-bit bitmap start from the previous day. Activity on ``as_of`` appears only in
    ``total_int_value``, as 2^32.
    """
    return _build_flag_report(
        _read_activity_bitmaps(spark, data_dir, tables_dir, as_of).withColumn(
            "bits", shiftleft("bits", 1)
        )
    )


def user_activity_calendar(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    as_of: date = FIRST_MONTH_END,
) -> DataFrame:
    """Explode each monthly active user's last 31 days into rows with an active flag and the day's bit value."""
    return explode_activity_calendar(
        _read_activity_bitmaps(spark, data_dir, tables_dir, as_of), ["user_id"]
    )


def snapshot_bitmaps(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Pack the date list of every stored snapshot into a 32-bit activity bitmap."""
    bitmaps = build_activity_bitmap(
        read_stored(spark, data_dir, tables_dir, USER_CUMULATED)
    )
    return describe_bitmap(bitmaps).drop("dates_active", "bits")


def active_user_counts(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts (DAU, WAU, MAU) for each day."""
    counts = active_counts(user_bitmaps(read_events(spark, data_dir), start, end))
    return fill_missing_dates(counts, Period(start, end))


def browser_active_users(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Compute exact DAU, WAU and MAU per browser and day, omitting rows where all three are zero."""
    device_days = daily_active(
        read_events(spark, data_dir), ["user_id", "device_id"], "event_time"
    )
    browsers = (
        read_source(spark, data_dir, "devices")
        .select("device_id", "browser_type")
        .dropna()
        .distinct()
    )
    browser_days = join_lookup(device_days, browsers, ["device_id"])
    bitmaps = build_daily_bitmaps(
        browser_days, ["browser_type", "user_id"], "event_date", Period(start, end)
    )
    return active_counts(bitmaps, by=["browser_type"])


def weekly_retention_churn(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Compute week-over-week user retention and churn for the week ending on each day."""
    period = Period(start, end)
    bitmaps = build_daily_bitmaps(
        read_events(spark, data_dir), ["user_id"], "event_time", period, 2 * WEEK_DAYS
    )
    return retention_churn(bitmaps, period, WEEK_DAYS)


def active_days_histogram(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_MONTH_END,
    end: date = LOG_END,
) -> DataFrame:
    """For each day, count users by their number of active days (1 to 31) in the trailing 31-day window."""
    return active_days_distribution(
        user_bitmaps(read_events(spark, data_dir), start, end), Period(start, end)
    )


def user_growth_accounting(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Classify each day's users as new, retained, resurrected, churned or dormant."""
    return growth_accounting(
        read_events(spark, data_dir), ["user_id"], "event_time", Period(start, end)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, start: date = LOG_START, end: date = LOG_END
) -> DataFrame:
    """Group users into cohorts by first active week and compute retention for each subsequent week."""
    return weekly_cohorts(
        read_events(spark, data_dir), ["user_id"], "event_time", Period(start, end)
    )
