"""Specs for the five web activity tables, and event log transformations shared by the web jobs.

Events are dated by ``event_time``, not arrival time. Hosts and browsers are compared without normalization.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from factloom.operators.activity import daily_metrics, with_event_date
from factloom.operators.activity_maps import activity_by_dimension
from factloom.operators.dedup import dedup_exact
from factloom.sources import TableSpec, read_source, read_table

# Default processing dates for the jobs: the event log's first day, the end of its first
# month, and its last day.
LOG_START = date(2023, 1, 1)
FIRST_MONTH_END = date(2023, 1, 31)
LOG_END = date(2023, 2, 14)

SITE_HITS = "site_hits"

USER_CUMULATED = TableSpec(
    name="user_cumulated",
    schema="user_id string, snapshot_date date, dates_active array<date>",
    key=("user_id", "snapshot_date"),
    partition_by="snapshot_date",
)
HOSTS_CUMULATED = TableSpec(
    name="hosts_cumulated",
    schema="host string, snapshot_date date, dates_active array<date>",
    key=("host", "snapshot_date"),
    partition_by="snapshot_date",
)
# The arrays use doubles because floats lose integer precision above 2^24.
ARRAY_METRICS = TableSpec(
    name="array_metrics",
    schema="user_id decimal(20,0), month_start date, metric_name string, metric_array array<double>",
    key=("user_id", "month_start", "metric_name"),
    partition_by="month_start",
)
HOSTS_REDUCED_ACTIVITY = TableSpec(
    name="hosts_reduced_activity",
    schema=(
        "host string, month_start date, metric_name string, user_array array<double>, metric_array array<double>"
    ),
    key=("host", "month_start", "metric_name"),
    partition_by="month_start",
)
USER_DEVICES_CUMULATED = TableSpec(
    name="user_devices_cumulated",
    schema="user_id decimal(20,0), activity string",
    key=("user_id",),
)

_STORED_SOURCES = {
    USER_CUMULATED.name: "stored_user_snapshots",
    ARRAY_METRICS.name: "stored_metric_arrays",
    USER_DEVICES_CUMULATED.name: "stored_device_activity",
}


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read_source(spark, data_dir, "web_events")


def read_stored(
    spark: SparkSession, data_dir: str, tables_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Read a user table from ``tables_dir`` if given, otherwise from the stored source that predates the log."""
    if tables_dir is not None:
        return read_table(spark, tables_dir, spec)
    return read_source(spark, data_dir, _STORED_SOURCES[spec.name])


def with_text_user_id(df: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string to match the snapshot table schema."""
    return df.withColumn("user_id", col("user_id").cast("string"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, ignoring ``received_at`` so that redelivered events count as duplicates."""
    return dedup_exact(events, ignoring=["received_at"])


def filter_visits(events: DataFrame) -> DataFrame:
    """Keep events that count towards host traffic (known user, device and host) and add ``event_date``."""
    return with_event_date(events, ["user_id", "device_id", "host"], "event_time")


def distinct_visits(events: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``filter_visits``."""
    return distinct_events(filter_visits(events))


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``; only these count towards host activity."""
    return events.filter("user_id IS NOT NULL")


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Compute ``num_site_hits`` per user and ``event_date``, including duplicate rows."""
    return daily_metrics(events, ["user_id"], "event_time", num_site_hits=count("*"))


def aggregate_host_days(visits: DataFrame) -> DataFrame:
    """Compute ``num_users`` and ``site_hits`` per host and ``event_date`` from ``distinct_visits`` output.

    The distinct count first shuffles by host, day and user, so a high-traffic host is spread across all tasks.
    """
    return daily_metrics(
        visits,
        ["host"],
        "event_date",
        num_users=count_distinct("user_id"),
        site_hits=count("*"),
    )


def build_browser_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Collect ``dates_active`` in ascending order per user and known browser.

    A device mapped to multiple browsers contributes to each of them.
    """
    browsers = devices.select("device_id", "browser_type").dropna()
    activity = activity_by_dimension(
        events, browsers, "device_id", ["user_id"], "event_time", "browser_type"
    )
    return activity.drop("num_matches")
