"""Tests that reports return the same results from loaded tables as from source data."""

import inspect
from functools import partial

import pytest

from factloom.catalog import JOBS
from factloom.concurrency import run_concurrently
from factloom.plans.web import model
from factloom.sources import Warehouse
from tests.comparison import assert_rows
from tests.sample_data import jan

REPORTS = [
    name
    for name, job in JOBS.items()
    if "tables_dir" in inspect.signature(job).parameters
]

# By default, these reports read the stored tables that predate the event log.
REPORTS_ON_STORED_ROWS = {
    "activity_map_explode",
    "metric_array_length_profile",
    "metric_arrays_sum",
    "metric_arrays_unpivot",
    "snapshot_bitmaps",
    "snapshot_chain_audit",
    "snapshot_dates_explode",
    "stored_activity_reconciliation",
    "user_month_over_month",
    "user_snapshot_counts",
}


@pytest.fixture(scope="module")
def loaded_dir(spark, awkward_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("loaded"))
    loads = (
        JOBS["fact_game_details_load"],
        partial(JOBS["graph_build"], plays_on=True),
        JOBS["activity_models_run"],
    )
    run_concurrently(
        spark, *(partial(load, spark, awkward_dir, tables_dir) for load in loads)
    )
    JOBS["host_arrays_late_repair"](spark, awkward_dir, tables_dir)
    return tables_dir


@pytest.fixture(scope="module")
def stored_dir(spark, awkward_dir):
    warehouse = Warehouse(spark)
    for spec in (
        model.USER_CUMULATED,
        model.ARRAY_METRICS,
        model.USER_DEVICES_CUMULATED,
    ):
        warehouse.table(spec).replace(model.read_stored(spark, awkward_dir, None, spec))
    return warehouse.path


def test_report_raises_when_table_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_game_details"):
        JOBS["player_absence_report"](spark, awkward_dir, str(tmp_path))


def test_reports_reject_unloaded_edge_type_but_accept_empty_load(
    spark, awkward_dir, empty_dir, tmp_path
):
    JOBS["graph_build"](spark, awkward_dir, tmp_path)
    for name in ("team_rosters", "edge_type_counts", "graph_integrity_audit"):
        with pytest.raises(FileNotFoundError, match="plays_on"):
            JOBS[name](spark, awkward_dir, str(tmp_path))
    JOBS["graph_build"](spark, empty_dir, tmp_path, plays_on=True)
    assert_rows(JOBS["team_rosters"](spark, awkward_dir, str(tmp_path)), [])


def test_mismatched_host_array_lengths_are_reported_in_any_month(
    spark, frame, empty_dir, tmp_path
):
    lengths = [
        ("a", jan(1), 2, 2),
        ("b", jan(1), 2, 2),
        ("a", jan(152), 3, 3),
        ("b", jan(152), 3, 4),
    ]
    rows = [
        (host, month, "site_hits", [1.0] * users, [1.0] * hits)
        for host, month, users, hits in lengths
    ]
    spec = model.HOSTS_REDUCED_ACTIVITY
    Warehouse(spark, tmp_path).table(spec).replace(frame(spec.schema, rows))
    profile = JOBS["host_array_length_profile"](spark, empty_dir, str(tmp_path))
    assert_rows(profile, [(jan(1), 2, 2, 2), (jan(152), 3, 3, 1), (jan(152), 3, 4, 1)])
