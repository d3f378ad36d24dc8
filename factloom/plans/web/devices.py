"""Jobs that track each user's active dates by browser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, from_json, isnull, to_json

from factloom.operators.activity_maps import (
    ACTIVITY_MAP_TYPE,
    activity_by_dimension,
    build_activity_map,
    datelist_int,
    explode_activity_map,
    merge_activity,
    parse_activity_maps,
)
from factloom.operators.dedup import dedup_exact
from factloom.operators.merge import upsert
from factloom.operators.quality import first_matching_label
from factloom.plans.web.model import (
    USER_DEVICES_CUMULATED,
    build_browser_activity,
    read_events,
    read_stored,
)
from factloom.scratch import materialize, release
from factloom.sources import TableSpec, Warehouse, read_source, read_table

UNREADABLE_DEVICE_ACTIVITY = TableSpec(
    "unreadable_device_activity",
    USER_DEVICES_CUMULATED.schema,
    USER_DEVICES_CUMULATED.key,
)


def to_json_maps(activity: DataFrame) -> DataFrame:
    """Convert ``build_browser_activity`` output to user_devices_cumulated rows, with one JSON map per user."""
    return build_activity_map(activity, ["user_id"], "browser_type").withColumn(
        "activity", to_json("activity")
    )


def from_json_maps(maps: DataFrame) -> DataFrame:
    """Parse JSON activity maps into one row per user and browser; the inverse of ``to_json_maps``."""
    parsed = maps.withColumn("activity", from_json("activity", ACTIVITY_MAP_TYPE))
    return explode_activity_map(parsed, ["user_id"], "browser_type")


def _read_browser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_browser_activity(
        read_events(spark, data_dir), read_source(spark, data_dir, "devices")
    )


def user_browser_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active dates per browser, with unknown browsers grouped together.

    ``num_events`` counts device-days, not hits.
    """
    events = read_events(spark, data_dir)
    devices = read_source(spark, data_dir, "devices")
    activity = activity_by_dimension(
        events, devices, "device_id", ["user_id"], "event_time", "browser_type"
    )
    return activity.withColumnsRenamed(
        {"num_matches": "num_events", "dates_active": "event_dates"}
    )


def user_devices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild user_devices_cumulated, which stores a JSON map of browser to active dates for each user.

    This is a full refresh that drops users without a new map; use ``user_devices_upsert`` to keep them.
    The existing table remains in place until the new one has been written and audited.
    """
    table = Warehouse(spark, output_dir).table(USER_DEVICES_CUMULATED)
    table.replace(to_json_maps(_read_browser_activity(spark, data_dir)))
    return table.read()


def user_devices_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert maps from the event log into user_devices_cumulated and return all rows with their ``action``.

    A new table is seeded from the stored maps. An incoming map overwrites the user's existing map;
    use ``user_devices_history_merge`` to combine them instead.
    """
    table = Warehouse(spark, output_dir).table(USER_DEVICES_CUMULATED)
    if not table.exists:
        table.replace(read_source(spark, data_dir, "stored_device_activity"))
    updates = materialize(
        to_json_maps(_read_browser_activity(spark, data_dir)), "fresh-maps"
    )
    merged = materialize(upsert(table.read(), updates, table.spec.key), "merged-maps")
    table.upsert(updates)
    release(updates)
    return merged


def user_devices_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the event log into user_devices_cumulated, preserving dates that are no longer in the log.

    A new table is seeded from the stored maps. Maps that fail to parse are first quarantined unchanged
    in unreadable_device_activity. Returns the merged dates per user and browser.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(USER_DEVICES_CUMULATED)
    current = (
        table.read()
        if table.exists
        else read_source(spark, data_dir, "stored_device_activity")
    )
    parsed = materialize(
        parse_activity_maps(current.withColumnRenamed("activity", "text"), "text"),
        "stored-maps",
    )
    malformed = parsed.filter("text IS NOT NULL AND activity IS NULL").selectExpr(
        "user_id", "text AS activity"
    )
    warehouse.table(UNREADABLE_DEVICE_ACTIVITY).upsert(malformed)

    history = explode_activity_map(parsed, ["user_id"], "browser_type")
    merged = merge_activity(
        history, _read_browser_activity(spark, data_dir), ["user_id", "browser_type"]
    )
    table.replace(to_json_maps(merged))
    release(parsed)
    return from_json_maps(table.read())


def user_devices_datelist_int(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each user's browser map as JSON, with dates encoded as YYYYMMDD integers."""
    if tables_dir is None:
        maps = build_activity_map(
            _read_browser_activity(spark, data_dir), ["user_id"], "browser_type"
        )
    else:
        maps = parse_activity_maps(
            read_table(spark, tables_dir, USER_DEVICES_CUMULATED), "activity"
        )
    return datelist_int(maps).select(
        "user_id", to_json("activity").alias("datelist_int")
    )


def activity_map_explode(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Explode the parseable stored maps into one row per user and browser, leaving the date lists unchanged."""
    maps = parse_activity_maps(
        read_stored(spark, data_dir, tables_dir, USER_DEVICES_CUMULATED), "activity"
    )
    return explode_activity_map(maps, ["user_id"], "browser_type").withColumnRenamed(
        "dates_active", "date_list"
    )


def device_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-device join coverage, showing where the browser jobs drop or fan out events."""
    event_counts = (
        read_events(spark, data_dir)
        .groupBy("device_id")
        .agg(count("*").alias("num_events"))
    )
    listing_counts = (
        dedup_exact(read_source(spark, data_dir, "devices"))
        .groupBy("device_id")
        .agg(
            count("*").alias("num_listings"),
            count_distinct("browser_type").alias("num_browsers"),
        )
    )
    status = first_matching_label(
        {"unused": isnull("num_events"), "unlisted": isnull("num_listings")}, "matched"
    )
    return (
        event_counts.join(listing_counts, "device_id", "full")
        .filter("device_id IS NOT NULL")
        .select(
            "device_id",
            status.alias("status"),
            "num_events",
            "num_listings",
            "num_browsers",
        )
        .fillna(0)
    )
