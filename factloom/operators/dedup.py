"""Duplicate detection and deduplication. Nulls compare as equal and strings must match exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    count,
    lit,
    xxhash64,
)

from factloom.operators.ranking import top_k_per_group

MAX_BROADCAST_HASHES = 1_000_000


def dedup_exact(df: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop the ``ignoring`` columns and remove exact duplicates, combining them map-side before the shuffle."""
    return df.drop(*ignoring).distinct()


def dedup_against(df: DataFrame, existing: DataFrame, num_rows: int) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``. ``num_rows`` is the row count of ``df``.

    If ``df`` is small enough to broadcast its row hashes, only existing rows with a matching hash are shuffled,
    so a small batch costs no more than a scan of a large history. The comparison is exact either way.
    """
    if num_rows <= MAX_BROADCAST_HASHES:
        row_hash = xxhash64(*df.columns).alias("_hash")
        existing = (
            existing.select("*", row_hash)
            .join(broadcast(df.select(row_hash)), "_hash", "left_semi")
            .drop("_hash")
        )
    combined = df.withColumn("_seen", lit(False)).unionByName(
        existing.withColumn("_seen", lit(True))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on non-key columns (ascending, nulls last).

    The result does not depend on row order or partitioning. Only the keys and ``columns`` (default: all)
    are returned. Tie-breakers apply left to right, so those after the last requested column cannot
    affect the output and are pruned.
    """
    tiebreak_cols = [name for name in df.columns if name not in keys]
    output_cols = df.columns if columns is None else [*keys, *columns]
    while tiebreak_cols and tiebreak_cols[-1] not in output_cols:
        tiebreak_cols.pop()
    if not tiebreak_cols:
        return df.select(*output_cols).distinct()
    return top_k_per_group(
        df, keys, [*order_by, *map(asc_nulls_last, tiebreak_cols)], 1, "_copy"
    ).select(*output_cols)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``num_rows``) and distinct (``num_versions``) row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("num_rows"), count("*").alias("num_versions"))
        .filter("num_rows > 1")
    )
