"""Streaming operators with watermark-bounded state, for feeds with a known maximum delay.

Spark drops rows older than the watermark. These jobs set the watermark on arrival time, and feeds
deliver rows in arrival order, so no data is lost.
"""

from collections.abc import Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, window
from pyspark.sql.streaming import StreamingQuery

from factloom.functions.dates import SECONDS_PER_DAY, ntz_epoch_seconds
from factloom.operators.skew import get_shuffle_partitions
from factloom.sources import TableSpec, Warehouse
from factloom.streaming.base import REPLAY_BATCHES, BatchId, StreamingModel
from factloom.streaming.events import EVENT_SCHEMA


def _with_watermark(stream: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Watermark on ``_instant``, which is ``time_col`` read as UTC, since watermarks do not support TIMESTAMP_NTZ."""
    utc_timestamp = timestamp_seconds(ntz_epoch_seconds(col(time_col)))
    return stream.withColumn("_instant", utc_timestamp).withWatermark("_instant", delay)


def dedup_within(
    stream: DataFrame, keys: Sequence[str], time_col: str, delay: str
) -> DataFrame:
    """Deduplicate rows that share ``keys`` and have ``time_col`` values within ``delay`` of each other."""
    return (
        _with_watermark(stream, time_col, delay)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_instant")
    )


def daily_counts(
    stream: DataFrame, keys: Sequence[str], time_col: str, delay: str
) -> DataFrame:
    """Compute ``num_rows`` per key and ``day`` in tumbling windows, evicting state ``delay`` after a window ends."""
    return (
        _with_watermark(stream, time_col, delay)
        .groupBy(*keys, window("_instant", "1 day"))
        .count()
        .selectExpr(
            *keys,
            f"date_from_unix_date(int(unix_seconds(window.start) div {SECONDS_PER_DAY})) AS day",
            "count AS num_rows",
        )
    )


class StatefulModel(StreamingModel):
    """A model whose ``prepare`` uses Spark's state store, which binds the model to its first feed.

    Each micro-batch commits every state partition, and the partition count is fixed when the stream first starts.
    The count therefore comes from ``state_partitions`` rather than the session's batch shuffle setting, and
    defaults to one partition per core available to the application when the model is created.
    """

    _starting = Lock()

    def __init__(
        self, warehouse: Warehouse, state_partitions: int | None = None
    ) -> None:
        super().__init__(warehouse)
        self._state_partitions = (
            state_partitions or warehouse.spark.sparkContext.defaultParallelism
        )

    def start(
        self, stream: DataFrame, feed: str = "live", **trigger: Any
    ) -> StreamingQuery:
        if (first_feed := self.table.progress.get("feed", feed)) != feed:
            raise ValueError(
                f"the state behind table {self.spec.name} belongs to feed {first_feed}"
            )
        spark = stream.sparkSession
        # A query copies the session config at startup, so the override can be reverted right afterwards.
        with self._starting:
            original_partitions = get_shuffle_partitions(spark)
            spark.conf.set("spark.sql.shuffle.partitions", self._state_partitions)
            try:
                return super().start(stream, feed, **trigger)
            finally:
                spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class HostDailyArrivals(StatefulModel):
    """Maintains row counts per host and arrival date in the host_daily_arrivals table."""

    source = "web_events"
    spec = TableSpec(
        name="host_daily_arrivals",
        schema="host string, arrival_date date, num_rows bigint",
        key=("host", "arrival_date"),
        partition_by="arrival_date",
        audited=False,
    )
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = daily_counts(
            stream.filter("host IS NOT NULL"), ["host"], "received_at", "1 day"
        )
        return counts.withColumnRenamed("day", "arrival_date")

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        self.table.upsert(batch, progress={"feed": batch_id.feed})


class ResendFilter(StatefulModel):
    """Appends events to the filtered_events table, dropping duplicates that arrive within ``horizon``."""

    source = "web_events"
    spec = TableSpec(
        "filtered_events", f"{EVENT_SCHEMA}, batch_id bigint", partition_by="batch_id"
    )

    def __init__(
        self, warehouse: Warehouse, horizon: str, state_partitions: int | None = None
    ) -> None:
        super().__init__(warehouse, state_partitions)
        self._horizon = horizon

    def prepare(self, stream: DataFrame) -> DataFrame:
        return dedup_within(
            stream, stream.drop("received_at").columns, "received_at", self._horizon
        )

    def apply_batch(self, batch: DataFrame, batch_id: BatchId) -> None:
        batch_with_id = batch.withColumn("batch_id", lit(batch_id.number))
        self.table.replace_partitions(
            batch_with_id, [batch_id.number], progress={"feed": batch_id.feed}
        )

    def finish(self) -> DataFrame:
        return self.table.read().drop("batch_id")


def stream_host_daily_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream web events and count rows per host and arrival date, to help detect a stalled feed."""
    return HostDailyArrivals(Warehouse(spark, output_dir)).replay(data_dir, batches)


def stream_resend_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    horizon: str = "10 days",
) -> DataFrame:
    """Stream web events and drop duplicates that arrive within ``horizon`` of the original, using bounded state.

    Later duplicates may be emitted; ``stream_event_dedup`` drops those too, at the cost of scanning stored partitions.
    """
    return ResendFilter(Warehouse(spark, output_dir), horizon).replay(data_dir, batches)
