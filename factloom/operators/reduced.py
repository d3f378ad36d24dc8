"""Reduced fact tables: one row per entity and ``month_start``, with day i of the month in array slot i.

Throughout this module, ``daily`` has one row per entity and ``event_date``. Each of its other columns
becomes an array of doubles with the same name.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofmonth,
    expr,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from factloom.functions.dates import days_in_month, month_start
from factloom.periods import Period

MAX_SLOTS = 31


def slots_through(end_date: date) -> Column:
    """Return the array length for a row's month once all days through ``end_date`` are loaded."""
    return least(
        days_in_month("month_start"), datediff(lit(end_date), "month_start") + 1
    )


def _value_columns(daily: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in daily.columns if name not in (*keys, "event_date")]


def _group_by_month(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by entity and month into ``_days``, a map from day of month to that day's values."""
    entry = struct(dayofmonth("event_date"), struct(*_value_columns(daily, keys)))
    return daily.groupBy(*keys, month_start("event_date").alias("month_start")).agg(
        map_from_entries(collect_list(entry)).alias("_days")
    )


def _daily_value(name: str, slot: Column) -> Column:
    return try_element_at("_days", slot)[name].cast("double")


def reduce_months(daily: DataFrame, keys: Sequence[str], end_date: date) -> DataFrame:
    """Build monthly arrays for all days through ``end_date``, filling missing days with 0."""
    slots = sequence(lit(1), slots_through(end_date))

    def build_array(name: str) -> Column:
        return transform(
            slots, lambda slot: coalesce(_daily_value(name, slot), lit(0.0))
        ).alias(name)

    monthly = _group_by_month(daily.filter(col("event_date") <= end_date), keys)
    return monthly.select(
        *keys, "month_start", *map(build_array, _value_columns(daily, keys))
    )


def _set_slots(
    existing: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    end_date: date,
    how: str,
    reloaded: Period | None,
) -> DataFrame:
    def build_array(name: str) -> Column:
        def merge_slot(slot: Column) -> Column:
            previous = try_element_at(name, slot)
            if reloaded is not None:
                previous = when(
                    ~reloaded.covers(date_add("month_start", slot - 1)), previous
                )
            return coalesce(_daily_value(name, slot), previous, lit(0.0))

        return transform(sequence(lit(1), slots_through(end_date)), merge_slot).alias(
            name
        )

    monthly = existing.join(_group_by_month(daily, keys), [*keys, "month_start"], how)
    return monthly.select(
        *keys, "month_start", *map(build_array, _value_columns(daily, keys))
    )


def reduce_step(
    existing: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    end_date: date,
    reloaded: Period | None = None,
) -> DataFrame:
    """Upsert daily values into existing arrays, with one slot per day through ``end_date``, the latest loaded day.

    Slots are set by position, so loads are idempotent and can run out of order. Pass ``reloaded`` if ``daily``
    is complete for that period: its slots are then reset to 0 wherever ``daily`` has no value.
    """
    return _set_slots(existing, daily, keys, end_date, "full", reloaded)


def patch_slots(
    existing: DataFrame, daily: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Like ``reduce_step``, but return only the rows that ``daily`` has a value for."""
    return _set_slots(existing, daily, keys, end_date, "right", None)


def array_length_profile(
    reduced: DataFrame, keys: Sequence[str], **lengths: str
) -> DataFrame:
    """Count rows by ``keys`` and array lengths, given as ``output_column=array_column``. Null arrays yield null."""
    sizes = (
        array_size(array_column).alias(name) for name, array_column in lengths.items()
    )
    return reduced.groupBy(*keys, *sizes).agg(count("*").alias("num_rows"))


def sum_arrays(
    reduced: DataFrame,
    keys: Sequence[str],
    array_column: str,
    num_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Sum arrays element-wise by ``keys`` and month, with the row count in ``num_rows``.

    The totals cover the month's first ``num_slots`` days, and a slot with no values is null. Each slot is a
    separate aggregate, so no array is exploded and each task shuffles one row per group.
    """
    if not 1 <= num_slots <= MAX_SLOTS:
        raise ValueError(f"a month has 1 to {MAX_SLOTS} slots, not {num_slots}")
    sums = ", ".join(
        f"sum(double(get(`{array_column}`, {index})))" for index in range(num_slots)
    )
    return (
        reduced.groupBy(*keys, "month_start")
        .agg(count("*").alias("num_rows"), expr(f"array({sums})").alias(array_column))
        .withColumn(
            array_column, F.slice(array_column, 1, days_in_month("month_start"))
        )
    )


def merge_partial_arrays(
    partial: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Sum partial arrays element-wise per key, through ``end_date``. ``keys`` must include ``month_start``."""

    def sum_elementwise(array_column: str) -> Column:
        sums = ", ".join(
            f"coalesce(sum(get(`{array_column}`, {index})), 0)"
            for index in range(MAX_SLOTS)
        )
        return F.slice(expr(f"array({sums})"), 1, slots_through(end_date)).alias(
            array_column
        )

    return partial.groupBy(*keys).agg(
        *(sum_elementwise(name) for name in partial.columns if name not in keys)
    )


def unpivot_array(reduced: DataFrame, array_column: str, alias: str) -> DataFrame:
    """Explode an array into one row per element, with its one-based ``slot`` and its ``daily_date``."""
    columns = [name for name in reduced.columns if name != array_column]
    return reduced.select(
        *columns, posexplode(array_column).alias("_index", alias)
    ).selectExpr(
        *columns,
        "_index + 1 AS slot",
        "date_add(month_start, _index) AS daily_date",
        f"double({alias}) AS {alias}",
    )
