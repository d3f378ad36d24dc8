"""Build all five web activity tables in one resumable run."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, zeroifnull

from factloom.concurrency import run_concurrently
from factloom.operators.activity_maps import ACTIVITY_MAP_TYPE
from factloom.periods import Period
from factloom.plans.web import model
from factloom.plans.web.arrays import HitArrayLoader
from factloom.plans.web.devices import to_json_maps
from factloom.plans.web.model import LOG_END, LOG_START
from factloom.plans.web.snapshots import host_snapshots, user_snapshots
from factloom.sources import Table, TableSpec, Warehouse, check_source, read_source

# Per-row SQL expressions for each table type, summed to give ``content_total``.
_DATE_LIST_COUNT_EXPR = "size(dates_active)"
_TOTAL_HITS_EXPR = (
    "aggregate(metric_array, 0L, (total, hits) -> total + bigint(coalesce(hits, 0)))"
)
_DATE_MAP_COUNT_EXPR = (
    f"array_size(flatten(map_values(from_json(activity, '{ACTIVITY_MAP_TYPE}'))))"
)


@dataclass(frozen=True)
class _LoadStep:
    spec: TableSpec
    load: Callable[[Table], None]
    content: str


def _build_load_steps(
    events: DataFrame, devices: DataFrame, period: Period
) -> list[_LoadStep]:
    user_days = model.aggregate_user_days(events)
    host_days = model.aggregate_host_days(model.distinct_visits(events))
    maps = to_json_maps(model.build_browser_activity(events, devices))
    return [
        _LoadStep(
            model.USER_CUMULATED,
            lambda table: table.replace(user_snapshots(events, period)),
            _DATE_LIST_COUNT_EXPR,
        ),
        _LoadStep(
            model.HOSTS_CUMULATED,
            lambda table: table.upsert(host_snapshots(events, period)),
            _DATE_LIST_COUNT_EXPR,
        ),
        _LoadStep(
            model.ARRAY_METRICS,
            lambda table: HitArrayLoader(table).load(user_days, period),
            _TOTAL_HITS_EXPR,
        ),
        _LoadStep(
            model.HOSTS_REDUCED_ACTIVITY,
            lambda table: HitArrayLoader(table).load(host_days, period),
            _TOTAL_HITS_EXPR,
        ),
        _LoadStep(
            model.USER_DEVICES_CUMULATED,
            lambda table: table.replace(maps),
            _DATE_MAP_COUNT_EXPR,
        ),
    ]


def _summarize_table(table: Table, content_expr: str) -> DataFrame:
    return table.read().agg(
        lit(table.spec.name).alias("table_name"),
        count("*").alias("num_rows"),
        count_distinct(table.spec.key[0]).alias("num_entities"),
        zeroifnull(F.sum(expr(content_expr))).alias("content_total"),
    )


def activity_models_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = LOG_START,
    end: date = LOG_END,
    run_id: str | None = None,
) -> DataFrame:
    """Build the five activity tables for a period and return summary counts for each written table.

    Each table records the run that completed it, so retrying a run builds only the incomplete tables.
    A run is identified by its input path, period and ``run_id``. Pass a new ``run_id`` to rebuild the
    tables after the input data has changed.
    """
    period = Period(start, end)
    sources = ("web_events", "devices")
    for name in sources:
        check_source(spark, data_dir, name)
    run_key = [str(data_dir), str(period), run_id]
    warehouse = Warehouse(spark, output_dir)
    steps = _build_load_steps(
        *(read_source(spark, data_dir, name) for name in sources), period
    )

    def run_step(step: _LoadStep) -> None:
        table = warehouse.table(step.spec)
        if table.progress.get("finished_run") != run_key:
            step.load(table)
            table.note({"finished_run": run_key})

    run_concurrently(spark, *(partial(run_step, step) for step in steps))
    return reduce(
        DataFrame.union,
        (_summarize_table(warehouse.table(step.spec), step.content) for step in steps),
    )
