"""Registry of jobs and tables by name, for the CLI, schedulers and ad-hoc SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factloom.plans.games import audits, facts, players, teams
from factloom.plans.graph import increments, loads, lookups, network, staging
from factloom.plans.web import (
    array_reports,
    arrays,
    audiences,
    devices,
    engagement,
    estimates,
    full_run,
    imports,
    predictions,
    reconciliation,
    snapshots,
    traffic,
)
from factloom.sources import Warehouse, read_source
from factloom.sources.inputs import list_sources
from factloom.streaming import edges, events, watermarked

Job = Callable[..., DataFrame]

_GAME_MODULES = (facts, players, teams, audits)
_WEB_TABLE_MODULES = (
    snapshots,
    engagement,
    arrays,
    array_reports,
    devices,
    reconciliation,
    full_run,
)
_WEB_LOG_MODULES = (traffic, audiences, estimates, predictions, imports)
_GRAPH_MODULES = (loads, increments, lookups, staging, network)
_STREAM_MODULES = (events, edges, watermarked)


def _is_job(value: object) -> bool:
    return inspect.isfunction(value) and list(inspect.signature(value).parameters)[
        :2
    ] == ["spark", "data_dir"]


# A job is a public function defined in one of these modules whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Job] = {
    name: value
    for module in (
        *_GAME_MODULES,
        *_WEB_TABLE_MODULES,
        *_WEB_LOG_MODULES,
        *_GRAPH_MODULES,
        *_STREAM_MODULES,
    )
    for name, value in vars(module).items()
    if _is_job(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}


def create_views(
    spark: SparkSession, data_dir: str | None = None, tables_dir: str | None = None
) -> None:
    """Register a temporary view for each source in ``data_dir`` and each table in ``tables_dir``."""
    if data_dir is not None:
        for name in list_sources(spark, data_dir):
            read_source(spark, data_dir, name).createOrReplaceTempView(name)
    if tables_dir is not None:
        for name in Warehouse(spark, tables_dir).table_names():
            spark.read.parquet(f"{tables_dir}/{name}").createOrReplaceTempView(name)
