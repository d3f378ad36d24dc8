"""Backfills, daily incremental loads and snapshot audits for the cumulative user and host tables."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factloom.operators.activity import activity_streaks
from factloom.operators.cumulative import (
    cumulate_range,
    cumulate_step,
    explode_dates,
    build_last_snapshot,
    repair_snapshots,
    snapshot_counts,
    find_snapshot_problems,
)
from factloom.periods import ONE_DAY, Period
from factloom.plans.web.model import (
    FIRST_MONTH_END,
    HOSTS_CUMULATED,
    LOG_END,
    LOG_START,
    USER_CUMULATED,
    read_events,
    read_stored,
    filter_signed_in,
    with_text_user_id,
)
from factloom.scratch import materialize
from factloom.sources import Table, Warehouse, read_source

_log = logging.getLogger(__name__)


def user_snapshots(
    events: DataFrame, period: Period, seed: DataFrame | None = None
) -> DataFrame:
    """Build the user_cumulated rows for a period, optionally starting from a ``seed`` snapshot."""
    return cumulate_range(
        with_text_user_id(events), ["user_id"], "event_time", period, seed
    )


def host_snapshots(
    events: DataFrame, period: Period, seed: DataFrame | None = None
) -> DataFrame:
    """Build the hosts_cumulated rows for a period, optionally starting from a ``seed`` snapshot."""
    return cumulate_range(
        filter_signed_in(events), ["host"], "event_time", period, seed
    )


def write_daily_snapshot(table: Table, events: DataFrame, day: date) -> DataFrame:
    """Write and return one day's snapshot of a cumulative table, reading only the previous day's partition."""
    previous_day = day - ONE_DAY
    if str(previous_day) not in table.partitions():
        _log.warning(
            "table %s has no snapshot of %s, so every history starts afresh",
            table.spec.name,
            previous_day,
        )
    entity_keys = [name for name in table.spec.key if name != "snapshot_date"]
    table.replace_partitions(
        cumulate_step(
            table.read([previous_day]), events, entity_keys, "event_time", day
        ),
        [day],
    )
    return table.read([day])


def backfill_snapshots(
    table: Table,
    build_snapshots: Callable[[Period, DataFrame], DataFrame],
    through: date,
    days_per_batch: int = 31,
) -> None:
    """Backfill a cumulative table from the day after its latest snapshot up to and including ``through``.

    ``build_snapshots`` takes a period and the preceding day's snapshot and returns the rows for that period.
    Each batch is committed atomically, so the latest partition is always complete and an interruption
    loses at most ``days_per_batch`` days of work.
    """
    if not (partitions := table.partitions()):
        raise ValueError(f"table {table.spec.name} has no snapshot to continue from")
    start = date.fromisoformat(partitions[-1]) + ONE_DAY
    if start > through:
        return
    for period in Period(start, through).split(days_per_batch):
        seed = table.read([period.start - ONE_DAY])
        table.replace_partitions(build_snapshots(period, seed), period.days())


def user_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = FIRST_MONTH_END,
) -> DataFrame:
    """Rebuild user_cumulated with one snapshot per user and day, listing all active dates since ``start``."""
    table = Warehouse(spark, output_dir).table(USER_CUMULATED)
    table.replace(user_snapshots(read_events(spark, data_dir), Period(start, end)))
    return table.read()


def host_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = FIRST_MONTH_END,
) -> DataFrame:
    """Upsert one snapshot per host and day into hosts_cumulated, carrying history forward on inactive days."""
    table = Warehouse(spark, output_dir).table(HOSTS_CUMULATED)
    table.upsert(host_snapshots(read_events(spark, data_dir), Period(start, end)))
    table.declare([end])
    return table.read()


def user_activity_daily_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = LOG_START,
) -> DataFrame:
    """Incrementally load ``day`` into user_cumulated from its events and the previous day's snapshot.

    A new table is seeded from the stored snapshots. Returns the snapshot for ``day``.
    """
    table = Warehouse(spark, output_dir).table(USER_CUMULATED)
    if not table.exists:
        table.replace(read_source(spark, data_dir, "stored_user_snapshots"))
    return write_daily_snapshot(
        table, with_text_user_id(read_events(spark, data_dir)), day
    )


def host_activity_daily_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = FIRST_MONTH_END + ONE_DAY,
    start: date = LOG_START,
) -> DataFrame:
    """Incrementally load ``day`` into hosts_cumulated from its events and the previous day's snapshot.

    A new table is seeded with the previous day's snapshot, built from events since ``start``. Returns
    the snapshot for ``day``.
    """
    table = Warehouse(spark, output_dir).table(HOSTS_CUMULATED)
    events = filter_signed_in(read_events(spark, data_dir))
    if not table.exists and start < day:
        table.replace(
            build_last_snapshot(
                events, ["host"], "event_time", Period(start, day - ONE_DAY)
            )
        )
    return write_daily_snapshot(table, events, day)


def user_activity_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = LOG_END,
) -> DataFrame:
    """Resume the user_cumulated backfill through ``end`` and return that day's snapshot.

    A new table is seeded from the stored snapshot for the day before ``start``. An existing table
    resumes from its last complete day, including after an interrupted run.
    """
    period = Period(start, end)
    table = Warehouse(spark, output_dir).table(USER_CUMULATED)
    if not table.partitions():
        seed_date = period.start - ONE_DAY
        stored = read_source(spark, data_dir, "stored_user_snapshots")
        table.replace_partitions(
            stored.filter(col("snapshot_date") == seed_date), [seed_date]
        )
    backfill_snapshots(
        table, partial(user_snapshots, read_events(spark, data_dir)), end
    )
    return table.read([end])


def host_activity_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end: date = LOG_END,
) -> DataFrame:
    """Resume the hosts_cumulated backfill through ``end`` and return the full table.

    Only the latest snapshot and subsequent events are read, and each host's history is preserved. If the
    table has no partitions yet, ``host_activity_backfill`` runs first.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(HOSTS_CUMULATED)
    if not table.partitions():
        host_activity_backfill(
            spark, data_dir, warehouse.path, end=min(end, FIRST_MONTH_END)
        )
    backfill_snapshots(
        table, partial(host_snapshots, read_events(spark, data_dir)), end
    )
    return table.read()


def host_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's streak of consecutive active days as of each day it was active."""
    return activity_streaks(
        filter_signed_in(read_events(spark, data_dir)), ["host"], "event_time"
    )


def snapshot_dates_explode(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Explode the date lists of the stored snapshot for ``as_of`` (default: latest) into rows."""
    return explode_dates(
        read_stored(spark, data_dir, tables_dir, USER_CUMULATED), ["user_id"], as_of
    )


def user_snapshot_counts(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Count stored snapshots and missing snapshot dates per user."""
    return snapshot_counts(
        read_stored(spark, data_dir, tables_dir, USER_CUMULATED), ["user_id"]
    )


def snapshot_chain_audit(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Find stored snapshots that have an invalid date list, follow a gap, or are missing earlier history."""
    return find_snapshot_problems(
        read_stored(spark, data_dir, tables_dir, USER_CUMULATED), ["user_id"]
    )


def snapshot_chain_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair user_cumulated from its own date lists and return all rows with their ``action``.

    Use this when the source events are no longer available. A new table is seeded from the stored snapshots.
    """
    table = Warehouse(spark, output_dir).table(USER_CUMULATED)
    if not table.exists:
        table.replace(read_source(spark, data_dir, "stored_user_snapshots"))
    repaired = materialize(
        repair_snapshots(table.read(), ["user_id"]), "repaired-snapshots"
    )
    table.replace(repaired)
    return repaired
