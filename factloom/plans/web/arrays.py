"""Load, update and repair the monthly array tables for users and hosts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    to_date,
)

from factloom.functions.dates import month_start
from factloom.operators.reduced import (
    patch_slots,
    reduce_months,
    reduce_step,
    slots_through,
)
from factloom.periods import ONE_DAY, Period
from factloom.plans.web.model import (
    ARRAY_METRICS,
    FIRST_MONTH_END,
    HOSTS_REDUCED_ACTIVITY,
    LOG_START,
    SITE_HITS,
    distinct_visits,
    aggregate_host_days,
    read_events,
    aggregate_user_days,
    filter_visits,
)
from factloom.scratch import materialize_with_metrics, release
from factloom.sources import Table, Warehouse, read_source

# Maps each daily metric to the array column that stores it.
_ARRAY_COLUMN_BY_METRIC = {
    "num_site_hits": "metric_array",
    "site_hits": "metric_array",
    "num_users": "user_array",
}
_SITE_HITS_FILTER = f"metric_name = '{SITE_HITS}'"


def _with_hits_metric_name(arrays: DataFrame) -> DataFrame:
    return arrays.withColumn("metric_name", lit(SITE_HITS))


def build_hit_arrays(
    daily: DataFrame, entity_key: Sequence[str], period: Period
) -> DataFrame:
    """Build monthly arrays from a period of daily user or host aggregates, as if loading an empty table."""
    return build_hit_arrays_through(
        daily.filter(period.covers("event_date")), entity_key, period.end
    )


def build_hit_arrays_through(
    daily: DataFrame, entity_key: Sequence[str], last_day: date
) -> DataFrame:
    """Build monthly arrays like ``build_hit_arrays``, for all days through ``last_day``."""
    return _with_hits_metric_name(
        reduce_months(
            daily.withColumnsRenamed(_ARRAY_COLUMN_BY_METRIC), entity_key, last_day
        )
    )


class HitArrayLoader:
    """Loads an array table's ``site_hits`` rows from ``aggregate_user_days`` or ``aggregate_host_days`` output.

    The table records the latest loaded date as a watermark, and every load keeps all arrays at one element
    per day through that date. Other metrics and months are left unchanged.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self._entity = [
            name
            for name in table.spec.key
            if name not in ("month_start", "metric_name")
        ]

    def loaded_through(self) -> date | None:
        """Return the latest loaded date. For externally written rows, infer it from the array lengths."""
        if watermark := self.table.progress.get("loaded_through"):
            return date.fromisoformat(watermark)
        if not self.table.partitions():
            return None
        last_date_expr = "least(last_day(month_start), date_add(month_start, array_size(metric_array) - 1))"
        return (
            self.table.read()
            .filter(_SITE_HITS_FILTER)
            .agg(F.max(expr(last_date_expr)))
            .first()[0]
        )

    def start_from(self, df: DataFrame, through: date) -> None:
        """Overwrite the table with ``df`` as is and set the watermark to ``through``."""
        self.table.replace(df, progress={"loaded_through": str(through)})

    def load(self, daily: DataFrame, period: Period) -> None:
        """Load or reload all days of a period."""
        self._upsert(
            daily.filter(period.covers("event_date")), period.days(), reloaded=period
        )

    def update(self, daily: DataFrame, through: date | None = None) -> None:
        """Upsert the values in ``daily`` into the arrays and mark all days up to ``through`` as loaded."""
        materialized, metrics = materialize_with_metrics(
            daily, "daily-values", dates=collect_set("event_date")
        )
        if days := [*metrics["dates"], *filter(None, [through])]:
            self._upsert(materialized, days, reloaded=None)
        release(materialized)

    def patch(self, daily: DataFrame) -> None:
        """Correct previously loaded days, upserting only the affected rows."""
        months = self.table.partitions_of(
            daily.select(month_start("event_date").alias("month_start"))
        )
        updates = daily.withColumnsRenamed(_ARRAY_COLUMN_BY_METRIC)
        patched = patch_slots(
            self.table.read(months).filter(_SITE_HITS_FILTER),
            updates,
            self._entity,
            self.loaded_through(),
        )
        self.table.upsert(_with_hits_metric_name(patched))

    def _upsert(
        self, daily: DataFrame, days: list[date], reloaded: Period | None
    ) -> None:
        """Merge by entity, month and metric. Affected partitions are overwritten because all their rows change."""
        updates = daily.withColumnsRenamed(_ARRAY_COLUMN_BY_METRIC)
        prev_watermark = self.loaded_through()
        watermark = max(*days, prev_watermark or date.min)
        months = {day.replace(day=1) for day in days}
        # Pad the arrays of a partially loaded month, even if none of the input days fall in it.
        if (
            prev_watermark
            and prev_watermark < watermark
            and (prev_watermark + ONE_DAY).month == prev_watermark.month
        ):
            months.add(prev_watermark.replace(day=1))
        if set(map(str, months)).isdisjoint(self.table.partitions()):
            arrays = _with_hits_metric_name(
                reduce_months(updates, self._entity, watermark)
            )
        else:
            existing = self.table.read(months)
            merged = reduce_step(
                existing.filter(_SITE_HITS_FILTER),
                updates,
                self._entity,
                watermark,
                reloaded,
            )
            arrays = _with_hits_metric_name(merged).unionByName(
                existing.filter(f"NOT {_SITE_HITS_FILTER}")
            )
        length_rules = {
            f"ragged_{column}": ~expr(_SITE_HITS_FILTER)
            | (array_size(column) == slots_through(watermark))
            for column in updates.columns
            if column in _ARRAY_COLUMN_BY_METRIC.values()
        }
        self.table.replace_partitions(
            arrays,
            months,
            rules=length_rules,
            progress={"loaded_through": str(watermark)},
        )


def user_hit_arrays_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = FIRST_MONTH_END,
) -> DataFrame:
    """Upsert one row per user and month into array_metrics, with an array of daily hit counts."""
    table = Warehouse(spark, output_dir).table(ARRAY_METRICS)
    HitArrayLoader(table).load(
        aggregate_user_days(read_events(spark, data_dir)), Period(start, end)
    )
    return table.read()


def host_reduced_activity_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = FIRST_MONTH_END,
) -> DataFrame:
    """Upsert one row per host and month into hosts_reduced_activity, with arrays of daily user and hit counts."""
    table = Warehouse(spark, output_dir).table(HOSTS_REDUCED_ACTIVITY)
    HitArrayLoader(table).load(
        aggregate_host_days(distinct_visits(read_events(spark, data_dir))),
        Period(start, end),
    )
    return table.read()


def user_hit_arrays_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    daily_from: date = FIRST_MONTH_END,
    end: date = date(2023, 2, 2),
) -> DataFrame:
    """Backfill array_metrics for the days before ``daily_from``, then load incrementally one day at a time.

    A new table is initialized from the stored months before ``start``. Reloading a day is idempotent.
    """
    loader = HitArrayLoader(Warehouse(spark, output_dir).table(ARRAY_METRICS))
    if not loader.table.exists:
        history = read_source(spark, data_dir, "stored_metric_arrays")
        loader.start_from(
            history.filter(col("month_start") < start), through=start - ONE_DAY
        )
    backfill_periods = (
        [Period(start, daily_from - ONE_DAY)] if start < daily_from else []
    )
    daily = aggregate_user_days(read_events(spark, data_dir))
    for period in (*backfill_periods, *Period(daily_from, end).split(1)):
        loader.load(daily, period)
    return loader.table.read()


def host_days_by_arrival(events: DataFrame) -> DataFrame:
    """Count hits and users per host and day, with and without events first received after their event date."""
    visits = filter_visits(events)
    return (
        visits.groupBy(*(name for name in visits.columns if name != "received_at"))
        .agg(expr("date(min(received_at)) <= event_date AS timely"))
        .groupBy("host", "event_date", "user_id")
        .agg(count_if("timely").alias("timely_hits"), count("*").alias("hits"))
        .groupBy("host", "event_date")
        .agg(
            F.sum("timely_hits").alias("hits_before"),
            F.sum("hits").alias("hits_after"),
            expr("count_if(timely_hits > 0)").alias("users_before"),
            count("*").alias("users_after"),
        )
    )


def host_arrays_late_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Merge late-arriving events into hosts_reduced_activity and return the daily host counts that changed.

    Any missing months or recent days are first backfilled without late events, matching what nightly runs
    would have written. Distinct user counts are not additive, so a day with late events is fully
    recomputed.
    If ``since`` is given, only events on or after that date are read.
    """
    events = read_events(spark, data_dir)
    if since is not None:
        events = events.filter(to_date("event_time") >= since)
    daily, metrics = materialize_with_metrics(
        host_days_by_arrival(events), "host-days", latest=F.max("event_date")
    )
    changed = daily.filter("hits_after > hits_before")
    if metrics["latest"] is None:
        return changed

    def select_counts(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            "host",
            "event_date",
            f"users_{suffix} AS num_users",
            f"hits_{suffix} AS site_hits",
        )

    loader = HitArrayLoader(Warehouse(spark, output_dir).table(HOSTS_REDUCED_ACTIVITY))
    missing = daily
    if loaded_through := loader.loaded_through():
        months = [date.fromisoformat(month) for month in loader.table.partitions()]
        missing = daily.filter(
            (col("event_date") > loaded_through)
            | ~month_start("event_date").isin(months)
        )
    if not missing.isEmpty():
        loader.update(
            select_counts(missing.filter("hits_before > 0"), "before"),
            through=metrics["latest"],
        )
    loader.patch(select_counts(changed, "after"))
    return changed
