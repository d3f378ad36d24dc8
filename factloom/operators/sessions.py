"""Sessionization: group each entity's events into sessions using an inactivity timeout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, when

from factloom.functions.dates import ntz_epoch_seconds
from factloom.operators.skew import HOT_KEY_ROWS, join_lookup, split_by_hot_keys
from factloom.scratch import materialize


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_minutes: int,
    metrics: Mapping[str, Column],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per session with ``session_start``, ``session_end`` and ``metrics`` over its distinct events.

    A gap of exactly ``gap_minutes`` continues a session. Events for regular keys are shuffled once, then
    deduplicated, sorted and aggregated in the same task. Keys with more than ``hot_key_rows`` events stay
    distributed: their session boundaries are derived from pre-aggregated time buckets of ``gap_minutes`` each.
    """

    def aggregate_sessions(session_events: DataFrame) -> DataFrame:
        aggregates = (metric.alias(name) for name, metric in metrics.items())
        return session_events.groupBy(*keys, "session_start").agg(
            F.max(time_col).alias("session_end"), *aggregates
        )

    regular, hot = split_by_hot_keys(events, keys, hot_key_rows)
    sessions = aggregate_sessions(
        _with_session_start(
            regular.repartition(*keys).distinct(), keys, time_col, time_col, gap_minutes
        )
    )
    if hot is None:
        return sessions

    # Events in one bucket are never further apart than the gap, so session boundaries only fall between buckets.
    bucket = floor(ntz_epoch_seconds(col(time_col)) / (gap_minutes * 60))
    bucketed = materialize(hot.distinct(), "hot-events").withColumn("_slot", bucket)
    buckets = bucketed.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    session_starts = _with_session_start(buckets, keys, "_first", "_last", gap_minutes)
    return sessions.unionByName(
        aggregate_sessions(join_lookup(bucketed, session_starts, [*keys, "_slot"]))
    )


def _with_session_start(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    """Add ``session_start`` to rows that each represent an interval from ``start_col`` to ``end_col``."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    gap = col(start_col) - lag(end_col).over(window)
    is_same_session = (gap <= expr(f"INTERVAL {gap_minutes} MINUTES")).eqNullSafe(True)
    with_boundaries = df.withColumn(
        "session_start", when(~is_same_session, col(start_col))
    )
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(window)
    )
