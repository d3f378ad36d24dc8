"""Base classes for streaming models: query startup, historical replay and exactly-once aggregation."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from factloom.sources import Table, TableSpec, Warehouse
from factloom.sources.feeds import SourceReplay

REPLAY_BATCHES = 3

# Number of micro-batches between checks of whether an accumulating table needs compaction.
BATCHES_PER_SIZE_CHECK = 16


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch within a feed. Committed with the data so that retries can skip applied batches."""

    feed: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        return {f"batch:{self.feed}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to ``table``.

        Only the latest batch can be redelivered, unless a checkpoint was lost.
        """
        last_committed = table.progress.get(f"batch:{self.feed}", -1)
        if last_committed > self.number:
            raise RuntimeError(
                f"table {table.spec.name} is ahead of the checkpoint of feed {self.feed}"
            )
        return last_committed == self.number


class StreamingModel(ABC):
    """Incrementally maintains the table defined by ``spec`` from a stream of ``source``, reading ``columns``.

    Spark checkpoints the stream's offsets in the warehouse and reprocesses the last micro-batch after a
    failure, so ``apply_batch`` must be idempotent.
    """

    source: ClassVar[str]
    spec: ClassVar[TableSpec]
    columns: ClassVar[tuple[str, ...]] = ("*",)
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.table = warehouse.table(self.spec)
        self._stream_path = f"{warehouse.path}/streams/{self.spec.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the tables."""

    def finish(self) -> DataFrame:
        """Return the final result after the stream has ended."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, feed: str = "live", **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Each ``feed`` has its own checkpoint, so a live stream can take over after a replay.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._stream_path}/checkpoints/{feed}")
            .foreachBatch(
                lambda batch_df, batch_number: self.apply_batch(
                    batch_df, BatchId(feed, batch_number)
                )
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def replay(self, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the entire stored source through the model in micro-batches and return the result.

        The query stops after each part and resumes for the next, so it never reads a partially delivered part.
        A warehouse is backfilled only once: calling this again just resumes an interrupted replay.
        """
        path = f"{self._stream_path}/replay"
        source_replay = SourceReplay(
            self.warehouse.spark, data_dir, self.source, path, batches, self.columns
        )
        for _ in source_replay.deliveries():
            self.start(
                source_replay.stream, "replay", availableNow=True
            ).awaitTermination()
        return self.finish()


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation that reports ``num_rows`` once it is written."""
    observation = Observation()
    return df.observe(observation, count("*").alias("num_rows")), observation


class AccumulatingModel(StreamingModel):
    """A streaming model that maintains a per-key aggregate, such as a sum, across micro-batches.

    Each batch appends partial aggregates for its changed keys exactly once, so its cost scales with batch
    size rather than table size. ``current`` merges them on read. The table is compacted to one row per key
    whenever it has doubled in size (an amortized constant cost per row) and at the end of a replay.
    """

    key: ClassVar[tuple[str, ...]]

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. By default, sum all non-key columns."""
        sums = (F.sum(name).alias(name) for name in df.columns if name not in self.key)
        return df.groupBy(*self.key).agg(*sums)

    def current(self) -> DataFrame:
        """Return the table as of the latest batch, with one row per key."""
        df = self.table.read()
        return df if self._is_compact else self.combine(df)

    def num_rows(self) -> int:
        """Return the number of partial aggregate rows, scanning only if the last load did not record the count."""
        recorded_count = self.table.progress.get("num_rows") if self.table.exists else 0
        return self.table.read().count() if recorded_count is None else recorded_count

    def add(self, changes_df: DataFrame, batch_id: BatchId, **progress: Any) -> None:
        """Append a batch's partial aggregates, unless the batch is already committed."""
        if batch_id.is_in(self.table):
            return
        num_batches = self.table.progress.get("loose_batches", 0) + 1
        num_rows = self.num_rows()
        observed_df, observation = _observe_row_count(changes_df)
        metadata = {
            **batch_id.progress,
            **progress,
            "loose_batches": num_batches,
            "num_rows": None,
        }
        self.table.append(observed_df, progress=metadata)
        num_rows += observation.get["num_rows"]
        self.table.note({"num_rows": num_rows})
        should_check_size = num_batches % BATCHES_PER_SIZE_CHECK == 0
        if should_check_size and num_rows >= 2 * self.table.progress.get(
            "compacted_rows", 0
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per key. External tools should read this compacted form."""
        if not self._is_compact:
            observed_df, observation = _observe_row_count(self.current())
            self.table.replace(
                observed_df,
                progress=self.table.progress | {"loose_batches": 0, "num_rows": None},
            )
            self.table.note(
                dict.fromkeys(
                    ("num_rows", "compacted_rows"), observation.get["num_rows"]
                )
            )

    def finish(self) -> DataFrame:
        self.compact()
        return self.table.read()

    @property
    def _is_compact(self) -> bool:
        return not self.table.progress.get("loose_batches")
