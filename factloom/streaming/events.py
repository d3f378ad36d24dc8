"""Streaming tables built from web events. Late-arriving rows are never dropped."""

from abc import abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, to_date

from factloom.operators.activity import active_dates, daily_metrics, with_event_date
from factloom.operators.activity_maps import union_active_dates
from factloom.operators.dedup import dedup_against
from factloom.operators.reduced import merge_partial_arrays
from factloom.periods import ONE_DAY
from factloom.plans.web.arrays import build_hit_arrays_through
from factloom.plans.web.model import (
    ARRAY_METRICS,
    HOSTS_REDUCED_ACTIVITY,
    build_browser_activity,
    filter_signed_in,
    aggregate_user_days,
    filter_visits,
    with_text_user_id,
)
from factloom.scratch import materialize_with_count, materialize_with_metrics, release
from factloom.sources import Table, TableSpec, Warehouse, read_source
from factloom.sources.inputs import SOURCE_SCHEMAS
from factloom.streaming.base import (
    REPLAY_BATCHES,
    AccumulatingModel,
    BatchId,
    StreamingModel,
)

EVENT_SCHEMA = SOURCE_SCHEMAS["web_events"].removesuffix(", received_at timestamp_ntz")


def _get_new_and_existing_events(
    table: Table, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct events not yet in the table, and its existing rows for the input's dates.

    Duplicates share an event date, so only the matching date partitions are scanned.
    """
    counts_by_date = dict(events.groupBy("event_date").count().collect())
    existing_events = table.read(counts_by_date)
    return (
        dedup_against(
            events.drop("received_at"), existing_events, sum(counts_by_date.values())
        ),
        existing_events,
    )


class EventDedup(StreamingModel):
    """Deduplicates events into the unique_events table, regardless of how late duplicates arrive."""

    source = "web_events"
    spec = TableSpec(
        "unique_events", f"{EVENT_SCHEMA}, event_date date", partition_by="event_date"
    )

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        new_events, _ = _get_new_and_existing_events(
            self.table, batch.withColumn("event_date", to_date("event_time"))
        )
        self.table.append(new_events)

    def finish(self) -> DataFrame:
        return self.table.read().drop("event_date")


class UserDailyHits(AccumulatingModel):
    """Maintains hit counts per user and day in the user_daily_hits table."""

    source = "web_events"
    columns = ("user_id", "event_time")
    spec = TableSpec(
        "user_daily_hits",
        "user_id decimal(20,0), event_date date, num_site_hits bigint",
    )
    key = ("user_id", "event_date")

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        self.add(aggregate_user_days(batch), batch_id)


class HostDayClose(StreamingModel):
    """Counts hits per host and day in host_daily_hits, closing each day after a one-day grace period.

    The latest arrival time seen determines the cutoff. A closed day's counts are final: late rows are routed
    to the late_events table instead. The stream should be ordered by arrival time, since a row with an on-time
    timestamp is still treated as late if it is delivered after its day has closed.
    """

    source = "web_events"
    spec = TableSpec(
        name="host_daily_hits",
        schema="host string, event_date date, site_hits bigint",
        key=("host", "event_date"),
        partition_by="event_date",
        audited=False,
    )
    late_spec = TableSpec("late_events", SOURCE_SCHEMAS["web_events"])

    # Rows are on time if they arrive on the event date or the following day.
    OPEN_DAYS = 2

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.late_table = warehouse.table(self.late_spec)

    @property
    def closed_through(self) -> date:
        return date.fromisoformat(
            self.table.progress.get("closed_through", str(date.min))
        )

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(self.table):
            return
        latest_arrival_date = batch.agg(to_date(F.max("received_at"))).first()[0]
        if latest_arrival_date is None:
            return
        events = with_event_date(batch, ["user_id", "host"], "event_time")
        is_late = (
            datediff("received_at", "event_date") >= self.OPEN_DAYS
        ) | self._is_closed()
        # Write late rows first: until committing the counts advances the cutoff, a retry finds the same late rows.
        if not batch_id.is_in(self.late_table):
            self.late_table.append(events.filter(is_late), progress=batch_id.progress)
        counts = daily_metrics(
            events.filter(~is_late), ["host"], "event_date", site_hits=count("*")
        )
        cutoff = max(
            self.closed_through, latest_arrival_date - self.OPEN_DAYS * ONE_DAY
        )
        open_days = self.table.partitions_of(counts)
        combined_counts = self.table.read(open_days).unionByName(counts)
        totals = combined_counts.groupBy(*self.spec.key).agg(
            F.sum("site_hits").alias("site_hits")
        )
        self.table.replace_partitions(
            totals,
            open_days,
            progress=batch_id.progress | {"closed_through": str(cutoff)},
        )

    def _is_closed(self) -> Column:
        return expr(f"event_date <= DATE '{self.closed_through}'")

    def closed_days(self) -> DataFrame:
        """Return the final counts for closed days."""
        return self.table.read().filter(self._is_closed())

    def finish(self) -> DataFrame:
        """Return hit and late-row counts per host and day, including provisional counts for open days.

        The stored cutoff is not advanced, so another feed can continue updating the open days.
        """
        late_counts = daily_metrics(
            self.late_table.read(), ["host"], "event_time", late_rows=count("*")
        )
        return (
            self.table.read()
            .join(late_counts, ["host", "event_date"], "full")
            .fillna(0)
        )


class DateListModel(AccumulatingModel):
    """Maintains distinct ``dates_active`` per key, merging late-arriving dates in sorted order."""

    source = "web_events"
    newest_first: ClassVar[bool] = True

    @abstractmethod
    def dates_in(self, batch: DataFrame) -> DataFrame:
        """Return the active dates per key for this batch only."""

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        self.add(self.dates_in(batch), batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        return union_active_dates(df, self.key, self.newest_first)


class UserActivity(DateListModel):
    """Maintains each user's active dates in the user_active_dates table."""

    spec = TableSpec("user_active_dates", "user_id string, dates_active array<date>")
    key = ("user_id",)
    columns = ("user_id", "event_time")

    def dates_in(self, batch: DataFrame) -> DataFrame:
        return with_text_user_id(active_dates(batch, self.key, "event_time"))


class HostActivity(DateListModel):
    """Maintains the dates on which each host had a signed-in visitor in the host_active_dates table."""

    spec = TableSpec("host_active_dates", "host string, dates_active array<date>")
    key = ("host",)
    columns = ("user_id", "host", "event_time")

    def dates_in(self, batch: DataFrame) -> DataFrame:
        return active_dates(filter_signed_in(batch), self.key, "event_time")


class UserDevices(DateListModel):
    """Maintains each user's active dates per browser in the user_browser_dates table."""

    spec = TableSpec(
        "user_browser_dates",
        "user_id decimal(20,0), browser_type string, dates_active array<date>",
    )
    key = ("user_id", "browser_type")
    columns = ("user_id", "device_id", "event_time")
    newest_first = False

    def __init__(self, warehouse: Warehouse, devices: DataFrame) -> None:
        super().__init__(warehouse)
        self._devices = devices

    def dates_in(self, batch: DataFrame) -> DataFrame:
        return build_browser_activity(batch, self._devices)


class MonthlyArrayModel(AccumulatingModel):
    """Maintains metric arrays per ``entity`` and month, with one element per day through the latest event date."""

    source = "web_events"
    entity: ClassVar[str]

    @property
    def key(self) -> tuple[str, ...]:
        return self.entity, "month_start", "metric_name"

    @property
    def latest_day(self) -> date:
        return date.fromisoformat(self.table.progress.get("latest_day", str(date.min)))

    def add_days(self, daily_df: DataFrame, batch_id: BatchId) -> None:
        """Add a batch's metrics per entity and ``event_date`` to the corresponding array elements."""
        materialized_df, metrics = materialize_with_metrics(
            daily_df, "batch-days", latest=F.max("event_date")
        )
        if metrics["latest"]:
            latest = max(self.latest_day, metrics["latest"])
            self.add(
                build_hit_arrays_through(materialized_df, [self.entity], latest),
                batch_id,
                latest_day=str(latest),
            )
        release(materialized_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_partial_arrays(df, self.key, self.latest_day)


class UserHitArrays(MonthlyArrayModel):
    """Maintains daily hits per user in the user_hit_arrays table. All rows are counted, including duplicates."""

    spec = TableSpec(
        "user_hit_arrays", ARRAY_METRICS.schema, partition_by="month_start"
    )
    entity = "user_id"
    columns = ("user_id", "event_time")

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        self.add_days(aggregate_user_days(batch), batch_id)


class HostReducedActivity(MonthlyArrayModel):
    """Maintains daily counts of distinct users and distinct events per host in the host_hit_arrays table.

    Distinct counts are not additive across batches, but counts of first occurrences are. Processed visits are
    therefore stored by date in unique_visits, and each batch adds only new events and new users per host and day.
    """

    spec = TableSpec(
        "host_hit_arrays", HOSTS_REDUCED_ACTIVITY.schema, partition_by="month_start"
    )
    entity = "host"
    visits_spec = TableSpec(
        "unique_visits", EventDedup.spec.schema, partition_by="event_date"
    )

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        visits_table = self.warehouse.table(self.visits_spec)
        deduped_visits, existing_visits = _get_new_and_existing_events(
            visits_table, filter_visits(batch)
        )
        new_visits, num_new = materialize_with_count(deduped_visits, "new-visits")
        key_cols = ["host", "event_date", "user_id"]
        new_users = dedup_against(
            new_visits.select(key_cols), existing_visits.select(key_cols), num_new
        )
        increments = new_visits.selectExpr(*key_cols, "true AS is_hit").union(
            new_users.selectExpr(*key_cols, "false")
        )
        agg_exprs = {
            "num_users": count_if(~col("is_hit")),
            "site_hits": count_if("is_hit"),
        }
        # Write the counts first: until the visits are stored, a retry identifies the same visits as new.
        self.add_days(
            daily_metrics(increments, ["host"], "event_date", **agg_exprs), batch_id
        )
        visits_table.append(new_visits)
        release(new_visits)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and emit each exactly once, dropping duplicate and redelivered rows."""
    return EventDedup(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_user_daily_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and incrementally update hit counts per user and day."""
    return UserDailyHits(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_host_day_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events, finalize daily host counts after a one-day grace period, and store late rows separately."""
    return HostDayClose(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and incrementally update each user's active dates, sorted newest first."""
    return UserActivity(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_host_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and incrementally update each host's active dates, sorted newest first."""
    return HostActivity(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_user_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events, join them to devices, and incrementally update each user's active dates per browser."""
    devices = read_source(spark, data_dir, "devices")
    return UserDevices(Warehouse(spark, output_dir), devices).replay(data_dir, batches)


def stream_user_hit_arrays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and incrementally update each user's monthly arrays of daily hits."""
    return UserHitArrays(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_host_reduced_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and incrementally update each host's monthly arrays of distinct users and hits."""
    return HostReducedActivity(Warehouse(spark, output_dir)).replay(data_dir, batches)
