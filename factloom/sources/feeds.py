"""Streaming sources that read from a landing directory or replay a stored table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from factloom.files import Folder
from factloom.functions.dates import ntz_epoch_seconds
from factloom.sources.inputs import SOURCE_SCHEMAS, read_source

# Arrival timestamp column for each source that has one.
_ARRIVAL_TIME_COLUMNS = {"web_events": "received_at"}


def read_feed(
    spark: SparkSession, path: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, using the declared schema of ``source``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[source]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class SourceReplay:
    """Replays a stored source as a stream, in parts, to backfill a streaming job.

    The source is split into equal, ordered arrival time intervals, or by row hash if it has no arrival
    time. Parts are staged under ``path`` and moved into the stream's inbox one at a time, so an interrupted
    replay resumes without delivering duplicates. Staging copies the source, so pass ``columns`` if the job
    only needs a subset.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        source: str,
        path: str,
        num_parts: int,
        columns: Sequence[str] = ("*",),
    ) -> None:
        if num_parts < 1:
            raise ValueError(f"a replay needs at least one part, not {num_parts}")
        self._folder = Folder(spark, path)
        if not self._folder.exists("waiting"):
            source_df = read_source(spark, data_dir, source)
            temp_dir = self._folder.new_name("_draft-")
            part = format_string("%06d", _part_number(source_df, source, num_parts))
            source_df.select(*columns, part.alias("part")).write.partitionBy(
                "part"
            ).parquet(self._folder.path_of(temp_dir))
            self._folder.rename(temp_dir, "waiting")
        self._folder.make("inbox")
        self.stream = read_feed(spark, self._folder.path_of("inbox"), source).select(
            *columns
        )

    def deliveries(self) -> Iterator[str]:
        """Move one part into the inbox per iteration and yield its name.

        On resume, first yield the last delivered part, since the stream may not have finished processing it.
        """
        yield from self._folder.names_in("inbox")[-1:]
        for part in self._folder.names_in("waiting"):
            self._folder.rename(f"waiting/{part}", f"inbox/{part.replace('=', '-')}")
            yield part


def _part_number(df: DataFrame, source: str, num_parts: int) -> Column:
    if source not in _ARRIVAL_TIME_COLUMNS:
        return pmod(xxhash64(*df.columns), lit(num_parts))
    arrival_seconds = ntz_epoch_seconds(col(_ARRIVAL_TIME_COLUMNS[source]))
    min_seconds, max_seconds = df.agg(
        zeroifnull(F.min(arrival_seconds)), zeroifnull(F.max(arrival_seconds))
    ).first()
    return floor(
        (arrival_seconds - min_seconds) * num_parts / (max_seconds - min_seconds + 1)
    )
