"""Cumulative snapshots: one row per entity and ``snapshot_date`` with all ``dates_active``, newest first."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from factloom.operators.activity import active_dates
from factloom.operators.quality import all_matching_labels, first_matching_label
from factloom.periods import Period


def cumulate_range(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period: Period,
    seed: DataFrame | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Build all daily snapshots for a period in a single pass over its events.

    Each entity has rows from its first active day through the end of the period. ``seed`` is the snapshot
    for the day before the period: its entities get a row for every day, and its date arrays are appended
    unchanged after the new dates. ``lookback_days`` limits the history retained, for tables that would
    otherwise grow quadratically over time.

    Each entity is shuffled once and then exploded into daily rows.
    """
    entities = active_dates(events.filter(period.covers(time_col)), keys, time_col)
    first_day = array_min("dates_active")
    dates = expr("filter(dates_active, day -> day <= snapshot_date)")
    if seed is not None:
        seed_history = seed.select(
            *keys, col("dates_active").alias("history"), lit(True).alias("seeded")
        )
        entities = entities.join(seed_history, list(keys), "full")
        dates_with_history = concat(dates, coalesce("history", array()))
        dates = when(first_day <= col("snapshot_date"), dates_with_history).otherwise(
            col("history")
        )
        first_day = when(col("seeded"), period.start).otherwise(first_day)
    if lookback_days is not None:
        dates = F.filter(
            dates, lambda day: datediff("snapshot_date", day) < lookback_days
        )
    snapshots = entities.withColumn(
        "snapshot_date", explode(sequence(first_day, lit(period.end)))
    )
    return snapshots.select(*keys, "snapshot_date", dates.alias("dates_active"))


def build_last_snapshot(
    events: DataFrame, keys: Sequence[str], time_col: str, period: Period
) -> DataFrame:
    """Build only the snapshot for the period's last day, which is enough to seed daily incremental runs."""
    entities = active_dates(events.filter(period.covers(time_col)), keys, time_col)
    return entities.select(
        *keys, lit(period.end).alias("snapshot_date"), "dates_active"
    )


def cumulate_step(
    previous_snapshot: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    day: date,
) -> DataFrame:
    """Build the snapshot for ``day`` from the previous day's, prepending ``day`` for active entities."""
    return cumulate_range(
        events, keys, time_col, Period(day, day), seed=previous_snapshot
    )


def cumulate_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str, history_col: str
) -> DataFrame:
    """Build cumulative history from rows keyed by entity and a coarse-grained ``period_col``, such as a season.

    Each entity gets a row for every period in the table from its first onwards. ``history_col`` holds its
    records up to that period, newest first. Both arrays collected here have one element per period.
    """
    value_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    all_periods = totals.agg(collect_set(period_col)).scalar()
    return (
        totals.groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(period_col, *value_cols)), asc=False).alias(
                history_col
            )
        )
        .withColumn("_periods", all_periods)
        .select(*keys, explode("_periods").alias(period_col), history_col)
        .withColumn(
            history_col,
            F.filter(history_col, lambda entry: entry[period_col] <= col(period_col)),
        )
        .filter(size(history_col) > 0)
    )


def _latest_snapshot_date(snapshots: DataFrame) -> Column:
    return snapshots.agg(F.max("snapshot_date")).scalar()


def explode_dates(
    snapshots: DataFrame, keys: Sequence[str], as_of: date | None = None
) -> DataFrame:
    """Explode ``dates_active`` in the ``as_of`` snapshot (default: latest), adding a 1-based ``position``."""
    snapshot_date = _latest_snapshot_date(snapshots) if as_of is None else lit(as_of)
    return (
        snapshots.filter(col("snapshot_date") == snapshot_date)
        .select(
            *keys,
            "snapshot_date",
            posexplode("dates_active").alias("position", "date_active")
        )
        .withColumn("position", col("position") + 1)
    )


def snapshot_counts(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each entity's existing and missing snapshots, from its first through the table's latest date."""
    expected_snapshots = (
        datediff(_latest_snapshot_date(snapshots), "first_snapshot") + 1
    )
    return (
        snapshots.groupBy(*keys)
        .agg(
            count("*").alias("num_snapshots"),
            F.min("snapshot_date").alias("first_snapshot"),
            F.max("snapshot_date").alias("last_snapshot"),
        )
        .withColumn("missing_snapshots", expected_snapshots - col("num_snapshots"))
    )


def find_snapshot_problems(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per snapshot and ``problem``: an invalid date array, a missing day or lost history."""
    entity_window = Window.partitionBy(*keys).orderBy("snapshot_date")
    problem_conditions = {
        "no_dates": "coalesce(array_size(dates_active), 0) = 0",
        "null_date": "array_size(known_dates) < array_size(dates_active)",
        "future_date": "array_max(dates_active) > snapshot_date",
        "bad_order": "known_dates != sort_array(array_distinct(known_dates), false)",
        "gap": "datediff(snapshot_date, previous_date) > 1",
        "history_lost": """datediff(snapshot_date, previous_date) = 1
            AND array_min(array_except(previous_list, coalesce(dates_active, array()))) <= previous_date""",
    }
    problems = all_matching_labels(
        {name: expr(condition) for name, condition in problem_conditions.items()}
    )
    return snapshots.withColumns(
        {
            "known_dates": array_compact("dates_active"),
            "previous_date": lag("snapshot_date").over(entity_window),
            "previous_list": lag("dates_active").over(entity_window),
        }
    ).select(*keys, "snapshot_date", explode(problems).alias("problem"))


def repair_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fix the issues ``find_snapshot_problems`` reports, marking each row ``inserted``, ``kept`` or ``rewritten``.

    An entity's active dates are the union of its date arrays, ignoring dates later than their own snapshot.
    It gets a row for each day in the table's date range from its first active date, or no rows if it has none.
    """
    exploded_dates = snapshots.select(
        *keys, "snapshot_date", explode("dates_active").alias("day")
    )
    date_range = snapshots.agg(
        struct(
            F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
        )
    )
    existing = snapshots.select(
        *keys, "snapshot_date", struct("dates_active").alias("stored")
    )
    actions = {
        "inserted": isnull("stored"),
        "kept": expr("stored.dates_active = dates_active"),
    }
    return (
        active_dates(exploded_dates.filter("day <= snapshot_date"), keys, "day")
        .withColumn("span", date_range.scalar())
        .selectExpr(
            "*",
            "explode(sequence(greatest(array_min(dates_active), span.first), span.last)) AS snapshot_date",
        )
        .withColumn(
            "dates_active", expr("filter(dates_active, day -> day <= snapshot_date)")
        )
        .join(existing, [*keys, "snapshot_date"], "left")
        .select(
            *keys,
            "snapshot_date",
            "dates_active",
            first_matching_label(actions, "rewritten").alias("action")
        )
    )
