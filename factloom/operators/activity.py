"""Aggregate events into daily activity per entity.

An entity is identified by its ``keys`` columns. Events with a null key or time are ignored.
``time_column`` is the name of a timestamp or date column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    flatten,
    hour,
    lag,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from factloom.functions.dates import ntz_epoch_seconds
from factloom.operators.ranking import with_exclusive_prefix_sums
from factloom.operators.skew import (
    HOT_KEY_ROWS,
    split_by_hot_keys,
    estimate_num_partitions,
)

PAGE_SIZE = 100_000


def with_event_date(
    events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Drop events with a null key or time and add an ``event_date`` column."""
    not_null_filter = " AND ".join(
        f"`{name}` IS NOT NULL" for name in (*keys, time_column)
    )
    return events.filter(not_null_filter).withColumn("event_date", to_date(time_column))


def daily_active(events: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return the distinct combinations of entity and ``event_date``."""
    return (
        with_event_date(events, keys, time_column)
        .select(*keys, "event_date")
        .distinct()
    )


def daily_metrics(
    events: DataFrame, keys: Sequence[str], time_column: str, **metrics: Column
) -> DataFrame:
    """Compute the given aggregates per entity and ``event_date``."""
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return (
        with_event_date(events, keys, time_column)
        .groupBy(*keys, "event_date")
        .agg(*aggregates)
    )


def day_masks(events: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Encode each entity's active days as one 64-bit ``mask`` per 64-day ``block``.

    This is the cheapest exact representation to shuffle: a code-generated hash aggregate reduces any number
    of events to one long per entity and block on the map side.
    """
    return (
        with_event_date(events, keys, time_column)
        .groupBy(*keys, expr("shiftright(unix_date(event_date), 6) AS block"))
        .agg(expr("bit_or(shiftleft(1L, unix_date(event_date) & 63)) AS mask"))
    )


def collect_mask_dates(newest_first: bool) -> Column:
    """Return an aggregate expression that decodes ``day_masks`` rows, one per block, into a sorted array of dates."""
    dates = expr("""flatten(transform(
            collect_list(struct(block, mask)),
            days -> transform(
                filter(sequence(0, 63), day -> bit_get(days.mask, day) = 1),
                day -> date_from_unix_date(days.block * 64 + day))))""")
    return sort_array(dates, asc=not newest_first)


def active_dates(
    events: DataFrame, keys: Sequence[str], time_column: str, newest_first: bool = True
) -> DataFrame:
    """Return one row per entity with its distinct active dates in ``dates_active``."""
    dates = collect_mask_dates(newest_first).alias("dates_active")
    return day_masks(events, keys, time_column).groupBy(*keys).agg(dates)


def activity_streaks(
    events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return one row per entity and active day with the consecutive active dates ending on that day, newest first."""
    date_window = Window.partitionBy(*keys).orderBy("event_date")
    is_consecutive = datediff(
        "event_date", lag("event_date").over(date_window)
    ).eqNullSafe(1)
    return (
        daily_active(events, keys, time_column)
        .withColumn("run_start", when(~is_consecutive, col("event_date")))
        .select(
            *keys,
            col("event_date").alias("snapshot_date"),
            sequence("event_date", F.max("run_start").over(date_window)).alias(
                "dates_active"
            ),
        )
    )


def hourly_timeline(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    page_size: int = PAGE_SIZE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Paginate timestamps per entity, ``event_date`` and ``event_hour`` in ascending order, keeping duplicates.

    ``page`` starts at 1, and every page of an hour except the last has exactly ``page_size`` timestamps. Events
    are counted first so that the partition count scales with the input and task size stays bounded. Each hour is
    sorted in a single task unless it has more than ``hot_key_rows`` rows.
    """
    if page_size < 1:
        raise ValueError(f"a page holds at least one time, not {page_size}")
    hour_keys = [*keys, "event_date", "event_hour"]
    timestamps_df = (
        with_event_date(events, keys, time_column)
        .withColumn("event_hour", hour(time_column))
        .select(*hour_keys, time_column)
    )
    num_partitions = estimate_num_partitions(events.sparkSession, timestamps_df.count())
    regular_df, hot_df = split_by_hot_keys(timestamps_df, hour_keys, hot_key_rows)
    pages_df = (
        regular_df.repartition(num_partitions, *hour_keys)
        .withColumn(
            "earlier",
            row_number().over(Window.partitionBy(*hour_keys).orderBy(time_column)) - 1,
        )
        .groupBy(*hour_keys, expr(f"earlier div {page_size} + 1 AS page"))
        .agg(sort_array(collect_list(time_column)).alias("activity_list"))
    )
    return (
        pages_df
        if hot_df is None
        else pages_df.union(
            _paginate_hot_hours(
                hot_df, hour_keys, time_column, page_size, num_partitions
            )
        )
    )


def _paginate_hot_hours(
    timestamps_df: DataFrame,
    hour_keys: Sequence[str],
    time_column: str,
    page_size: int,
    num_partitions: int,
) -> DataFrame:
    """Paginate skewed hours using prefix sums over one-second buckets.

    Duplicate timestamps are shuffled as a single count that may span several pages, so groups stay small even when
    all events share one timestamp.
    """
    counts_df = (
        timestamps_df.groupBy(*hour_keys, time_column)
        .count()
        .withColumn("_second", ntz_epoch_seconds(col(time_column)))
    )
    partitioned_df = counts_df.repartition(num_partitions, *hour_keys, "_second")
    page_numbers_sql = f"sequence(earlier div {page_size} + 1, (earlier + count - 1) div {page_size} + 1)"
    count_on_page_sql = f"least(earlier + count, page * {page_size}) - greatest(earlier, (page - 1) * {page_size})"
    return (
        with_exclusive_prefix_sums(
            partitioned_df,
            hour_keys,
            col("_second"),
            [time_column],
            earlier=col("count"),
        )
        .withColumn("page", explode(expr(page_numbers_sql)))
        .withColumn("repeats", expr(count_on_page_sql).cast("int"))
        .repartition(num_partitions, *hour_keys, "page")
        .groupBy(*hour_keys, "page")
        .agg(
            sort_array(
                flatten(collect_list(array_repeat(time_column, "repeats")))
            ).alias("activity_list")
        )
    )


def daily_timeline(
    events: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Collect timestamps per entity and ``event_date`` in ascending order, keeping duplicates.

    Each hour is collected and sorted separately to spread a busy day across tasks, then the hourly arrays are
    concatenated in order. A full day must still fit in one row; otherwise, use ``hourly_timeline``.
    """
    return (
        with_event_date(events, keys, time_column)
        .groupBy(*keys, "event_date", hour(time_column).alias("hour"))
        .agg(sort_array(collect_list(time_column)).alias("times"))
        .groupBy(*keys, "event_date")
        .agg(map_from_entries(collect_list(struct("hour", "times"))).alias("hours"))
        .selectExpr(
            *keys,
            "event_date",
            "flatten(transform(sort_array(map_keys(hours)), h -> hours[h])) activity_list",
        )
    )
