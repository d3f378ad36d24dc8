"""Activity maps: a per-entity ``activity`` column that maps attribute values to active dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from factloom.functions.dates import date_key
from factloom.functions.json_text import (
    parse_date_list_entries,
    keep_last_entry_per_key,
)
from factloom.operators.activity import active_dates, collect_mask_dates, day_masks
from factloom.operators.dedup import dedup_exact
from factloom.operators.skew import join_lookup

ACTIVITY_MAP_TYPE = "map<string,array<date>>"


def activity_by_dimension(
    events: DataFrame,
    dimension: DataFrame,
    join_key: str,
    keys: Sequence[str],
    time_col: str,
    attribute_col: str,
) -> DataFrame:
    """Return ascending ``dates_active`` per entity and value of the dimension's ``attribute_col``.

    ``num_matches`` counts the pairs of an active day for a ``join_key`` value and a distinct matching
    dimension row. Unmatched events are dropped. Both sides are pre-aggregated, so the join size does
    not depend on an entity's event volume or on how often a value repeats in the dimension.
    """
    dimension_counts = (
        dedup_exact(dimension)
        .groupBy(join_key, attribute_col)
        .agg(count("*").alias("_listings"))
    )
    return (
        join_lookup(
            day_masks(events, [*keys, join_key], time_col), dimension_counts, [join_key]
        )
        .groupBy(*keys, attribute_col, "block")
        .agg(
            bit_or("mask").alias("mask"),
            expr("sum(bit_count(mask) * _listings)").alias("num_matches"),
        )
        # Few rows remain per entity. Co-locate them so building the date arrays and map needs no further shuffle.
        .repartition(*keys)
        .groupBy(*keys, attribute_col)
        .agg(
            F.sum("num_matches").alias("num_matches"),
            collect_mask_dates(newest_first=False).alias("dates_active"),
        )
    )


def union_active_dates(
    activity: DataFrame, keys: Sequence[str], newest_first: bool = False
) -> DataFrame:
    """Merge any number of ``dates_active`` arrays per key into one sorted, deduplicated array."""
    return active_dates(
        activity.select(*keys, explode("dates_active").alias("day")),
        keys,
        "day",
        newest_first,
    )


def merge_activity(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge both inputs into distinct, ascending ``dates_active`` per key. Keys must be unique in each input."""
    dates = sort_array(array_distinct(flatten(collect_list("dates_active"))))
    combined = left.unionByName(right).filter(size("dates_active") > 0)
    return combined.groupBy(*keys).agg(dates.alias("dates_active"))


def build_activity_map(
    activity: DataFrame,
    keys: Sequence[str],
    attribute_col: str,
    null_label: str | None = None,
) -> DataFrame:
    """Build one activity map per entity, with entries sorted by map key.

    Map keys cannot be null, so rows with a null attribute use ``null_label`` if given and are dropped otherwise.
    """
    labelled = activity.filter(col(attribute_col).isNotNull())
    if null_label is not None:
        null_filled = activity.filter(col(attribute_col).isNull()).withColumn(
            attribute_col, lit(null_label)
        )
        labelled = merge_activity(labelled, null_filled, [*keys, attribute_col])
    entries = sort_array(collect_list(struct(attribute_col, "dates_active")))
    return labelled.groupBy(*keys).agg(map_from_entries(entries).alias("activity"))


def explode_activity_map(
    maps: DataFrame, keys: Sequence[str], attribute_col: str
) -> DataFrame:
    """Explode activity maps into one row per entity and map key, with its ``dates_active``."""
    # With a plain explode, Spark adds a filter for empty maps, which would evaluate each map a second time.
    entries = maps.select(
        *keys, explode_outer("activity").alias(attribute_col, "dates_active")
    )
    return entries.filter(isnotnull(attribute_col))


def datelist_int(maps: DataFrame) -> DataFrame:
    """Convert the dates in each map to YYYYMMDD integers, preserving keys and order."""
    return maps.withColumn(
        "activity",
        transform_values("activity", lambda _, dates: transform(dates, date_key)),
    )


def parse_activity_maps(df: DataFrame, json_col: str) -> DataFrame:
    """Parse unvalidated JSON in ``json_col`` into an ``activity`` column.

    The result is null unless the JSON is an object whose values are all arrays of valid dates. For
    duplicate keys, only the last entry is used.
    """
    all_dates_valid = expr(
        "forall(_typed, entry -> forall(entry.dates, day -> day IS NOT NULL))"
    )
    return (
        df.withColumn("_entries", parse_date_list_entries(json_col))
        .withColumn("_typed", keep_last_entry_per_key(col("_entries")))
        .withColumn("activity", when(all_dates_valid, map_from_entries("_typed")))
        .drop("_entries", "_typed")
    )
