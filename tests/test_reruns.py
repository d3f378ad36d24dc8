"""Tests that jobs writing tables are idempotent, resume after interruption, and preserve unrelated data."""

from pathlib import Path

import pytest

from factloom import Period
from factloom.catalog import JOBS
from factloom.operators.reduced import reduce_months
from factloom.plans.games.facts import fact_incremental_load
from factloom.plans.games.model import FACT_GAME_DETAILS
from factloom.plans.graph import increments, loads, staging
from factloom.plans.graph.model import EDGES, VERTICES
from factloom.plans.web import arrays, devices, imports, model, snapshots
from factloom.plans.web.full_run import activity_models_run
from factloom.sources import SchemaMismatch, Warehouse
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.sample_data import detail, event, game, jan


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path).table


def list_input_files(df):
    return sorted(df.inputFiles())


def test_failed_user_devices_reload_preserves_existing_rows(
    spark, awkward_dir, sources, tmp_path, table
):
    devices.user_devices_load(spark, awkward_dir, tmp_path)
    corrupt_dir = sources()
    Path(corrupt_dir, "web_events.parquet").write_text(
        "a file that is broken for this test"
    )
    with pytest.raises(Exception, match="web_events"):
        devices.user_devices_load(spark, corrupt_dir, tmp_path)
    assert_matches_sql(
        table(model.USER_DEVICES_CUMULATED).read(), awkward_dir, "user_devices_load"
    )


def test_host_activity_resumes_from_table_without_earlier_events(
    spark, sources, tmp_path, table
):
    january = [event(1, 30, host="idle"), event(1, 29, host="back")]
    february = [event(1, 33, host="back"), event(1, 32, host="new")]
    snapshots.host_activity_backfill(spark, sources(web_events=january), tmp_path)
    files_before = list_input_files(table(model.HOSTS_CUMULATED).read())
    expected = collect_sorted_rows(
        snapshots.host_activity_backfill(
            spark, sources(web_events=january + february), end=jan(34)
        )
    )
    for _ in range(2):
        resumed = snapshots.host_activity_resume(
            spark, sources(web_events=february), tmp_path, end=jan(34)
        )
        assert collect_sorted_rows(resumed) == expected
    last_snapshot = [
        ("idle", jan(34), [jan(30)]),
        ("back", jan(34), [jan(33), jan(29)]),
        ("new", jan(34), [jan(32)]),
    ]
    assert_rows(table(model.HOSTS_CUMULATED).read([jan(34)]), last_snapshot)
    assert set(files_before) < set(list_input_files(resumed))


def test_interrupted_graph_load_applies_season_exactly_once(
    spark, sources, tmp_path, table, stop_before_publishing
):
    old = dict(
        games=[game(1, 1)],
        game_details=[
            detail(1, 1, 7, pts=3),
            detail(1, None, 8),
            detail(None, 1, 7, pts=1),
        ],
    )
    new = dict(
        games=[game(2, 400, season=2023)],
        game_details=[detail(2, 2, 7, pts=4, name="Z"), detail(2, 3, 8)] * 2,
    )
    loads.graph_build(spark, sources(**old), tmp_path, plays_on=True)
    stop_before_publishing("edges")
    with pytest.raises(InterruptedError):
        increments.graph_incremental_load(spark, sources(**new), tmp_path)
    changes = increments.graph_incremental_load(spark, sources(**new), tmp_path)
    edge_properties = '{"num_games":2,"subject_points":null,"object_points":7}'
    assert_rows(
        changes.filter("action = 'updated'").select("identifier", "properties"),
        [("8", edge_properties)],
    )

    rebuilt = Warehouse(spark)
    loads.graph_build(
        spark,
        sources(**{name: old[name] + new[name] for name in old}),
        rebuilt.path,
        plays_on=True,
    )
    for spec in (VERTICES, EDGES):
        assert collect_sorted_rows(table(spec).read()) == collect_sorted_rows(
            rebuilt.table(spec).read()
        )


def test_snapshot_repair_passes_audit_and_is_idempotent(
    spark, sources, tmp_path, table
):
    stored = [("a", [jan(1), None, jan(9)], jan(2)), ("a", [jan(4)], jan(4))]
    data_dir = sources(
        stored_user_snapshots=[*stored, ("b", None, jan(3)), ("c", [jan(4)], jan(4))]
    )
    expected = [
        ("a", jan(2), [jan(1)], "rewritten"),
        ("a", jan(3), [jan(1)], "inserted"),
        ("a", jan(4), [jan(4), jan(1)], "rewritten"),
        ("c", jan(4), [jan(4)], "kept"),
    ]
    assert_rows(snapshots.snapshot_chain_repair(spark, data_dir, tmp_path), expected)
    assert_rows(snapshots.snapshot_chain_audit(spark, data_dir, str(tmp_path)), [])
    assert_rows(
        snapshots.snapshot_chain_repair(spark, data_dir, tmp_path),
        [(*row[:3], "kept") for row in expected],
    )
    assert_rows(table(model.USER_CUMULATED).read(), [row[:3] for row in expected])


def test_vertex_loads_share_a_table(spark, awkward_dir, tmp_path, table):
    for vertex_type in ("game", "player", "team", "game"):
        JOBS[f"{vertex_type}_vertices_load"](spark, awkward_dir, tmp_path)
    assert_matches_sql(table(VERTICES).read(), awkward_dir, "all_vertices")


def test_player_totals_count_each_game_once_with_dedup(spark, awkward_dir):
    player = (
        loads.player_vertices_load(spark, awkward_dir, dedup=True)
        .filter("identifier = '7'")
        .first()
    )
    assert (
        player.properties
        == '{"player_name":"P7","number_of_games":5,"total_points":42,"teams":[1,3]}'
    )


def test_incremental_fact_load_preserves_other_season_partitions(
    spark, awkward_dir, tmp_path, table
):
    fact_incremental_load(spark, awkward_dir, tmp_path)
    files_before = list_input_files(table(FACT_GAME_DETAILS).read([2022, None]))
    fact_incremental_load(spark, awkward_dir, tmp_path)
    assert list_input_files(table(FACT_GAME_DETAILS).read([2022, None])) == files_before
    assert_matches_sql(
        table(FACT_GAME_DETAILS).read(), awkward_dir, "fact_game_details_load"
    )


def test_daily_step_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path, table
):
    stored_days = Period(jan(-3), jan(0)).days()
    snapshots.user_activity_daily_step(spark, awkward_dir, tmp_path)
    rows = collect_sorted_rows(table(model.USER_CUMULATED).read())
    files = list_input_files(table(model.USER_CUMULATED).read(stored_days))
    snapshots.user_activity_daily_step(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(table(model.USER_CUMULATED).read()) == rows
    assert list_input_files(table(model.USER_CUMULATED).read(stored_days)) == files


def test_arrays_stay_aligned_with_skipped_or_out_of_order_days(
    spark, sources, tmp_path
):
    data_dir = sources(web_events=[event(1, 3), event(2, 1), event(1, 33)])
    for day in (3, 33, 1):
        result = arrays.user_hit_arrays_load(
            spark, data_dir, tmp_path, jan(day), jan(day)
        )
    expected = [
        (1, [0.0, 0.0, 1.0] + [0.0] * 28),
        (2, [1.0] + [0.0] * 30),
        (1, [0.0, 1.0]),
    ]
    assert_rows(result.selectExpr("int(user_id)", "metric_array"), expected)


def test_hit_array_load_preserves_other_metrics_in_same_month(
    spark, sources, frame, tmp_path, table
):
    table(model.ARRAY_METRICS).replace(
        frame(model.ARRAY_METRICS.schema, [(1, jan(1), "searches", [4.0])])
    )
    result = arrays.user_hit_arrays_load(
        spark, sources(web_events=[event(1, 2)]), tmp_path, end=jan(2)
    )
    assert_rows(
        result.select("metric_name", "metric_array"),
        [("searches", [4.0]), ("site_hits", [0.0, 1.0])],
    )


def test_daily_reload_does_not_truncate_existing_arrays(
    spark, sources, frame, tmp_path, table
):
    table(model.ARRAY_METRICS).replace(
        frame(model.ARRAY_METRICS.schema, [(1, jan(1), "site_hits", [4.0, 5.0, 6.0])])
    )
    result = arrays.user_hit_arrays_load(
        spark, sources(web_events=[event(1, 1)]), tmp_path, end=jan(1)
    )
    assert_rows(result.select("metric_array"), [([1.0, 5.0, 6.0],)])


@pytest.mark.parametrize("loaded_days", [0, 20, 31])
def test_late_data_repair_matches_full_rebuild(
    spark, medium_dir, tmp_path, table, loaded_days
):
    if loaded_days:
        arrays.host_reduced_activity_load(
            spark, medium_dir, tmp_path, end=jan(loaded_days)
        )
    daily = model.aggregate_host_days(
        model.distinct_events(model.filter_visits(model.read_events(spark, medium_dir)))
    )
    rebuilt = collect_sorted_rows(reduce_months(daily, ["host"], jan(45)))
    for _ in range(2):
        changed = arrays.host_arrays_late_repair(spark, medium_dir, tmp_path)
        assert_matches_sql(changed, medium_dir, "host_arrays_late_repair")
        assert (
            collect_sorted_rows(
                table(model.HOSTS_REDUCED_ACTIVITY).read().drop("metric_name")
            )
            == rebuilt
        )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (devices.user_devices_upsert, model.USER_DEVICES_CUMULATED),
        (staging.graph_vertices_upsert, VERTICES),
    ],
)
def test_upsert_writes_returned_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path, table, job, spec
):
    returned_rows = collect_sorted_rows(
        job(spark, awkward_dir, tmp_path).drop("action")
    )
    assert job(spark, awkward_dir, tmp_path).filter("action = 'inserted'").isEmpty()
    assert collect_sorted_rows(table(spec).read()) == returned_rows


def test_rejected_graph_rows_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path, table
):
    staging.graph_vertices_upsert(spark, awkward_dir, tmp_path)
    reasons = table(staging.REJECTED_VERTICES).read().groupBy("reason").count()
    assert_rows(
        reasons,
        [("null_key", 2), ("bad_type", 1), ("bad_json", 3), ("duplicate_key", 2)],
    )
    validated = staging.staged_edges_validation(spark, awkward_dir, tmp_path)
    assert table(staging.ACCEPTED_EDGES).read().count() == 2
    assert collect_sorted_rows(
        table(staging.REJECTED_EDGES).read()
    ) == collect_sorted_rows(validated.filter("verdict != 'ok'"))


def test_history_merge_is_idempotent_and_quarantines_malformed_maps(
    spark, awkward_dir, tmp_path, table
):
    devices.user_devices_history_merge(spark, awkward_dir, tmp_path)
    merged = devices.user_devices_history_merge(spark, awkward_dir, tmp_path)
    assert_matches_sql(merged, awkward_dir, "user_devices_history_merge")
    malformed = dict(table(devices.UNREADABLE_DEVICE_ACTIVITY).read().collect())
    assert sorted(malformed) == [3, 21, 22, 23, 24, 25, 27, 28]
    assert malformed[25] == '{"A":["2022-12-01"]} junk'


def test_import_is_idempotent_per_export_name(spark, awkward_dir, tmp_path, table):
    for name in ("monday", "monday", "tuesday"):
        imports.event_imports_conform(spark, awkward_dir, tmp_path, export_name=name)
    assert_rows(
        table(imports.IMPORTED_EVENTS).read().groupBy("export_name").count(),
        [("monday", 4), ("tuesday", 4)],
    )
    rejected = table(imports.REJECTED_IMPORTS).read(["monday"]).filter("line_id = 6")
    assert_rows(
        rejected.select("user_id", "bad_columns"),
        [("1.2E+3", ["user_id", "device_id", "event_time"])],
    )


def test_import_rejects_export_with_missing_column(spark, awkward_dir, tmp_path):
    export = spark.read.parquet(f"{awkward_dir}/event_imports.parquet")
    export.drop("host").write.parquet(f"{tmp_path}/event_imports.parquet")
    with pytest.raises(SchemaMismatch, match="host"):
        imports.event_imports_conform(spark, str(tmp_path))


def test_resumed_full_run_skips_completed_tables(
    spark, awkward_dir, tmp_path, table, stop_before_publishing
):
    stop_before_publishing("array_metrics")
    with pytest.raises(InterruptedError):
        activity_models_run(spark, awkward_dir, tmp_path)
    completed_files = list_input_files(table(model.USER_CUMULATED).read())
    assert completed_files and not table(model.ARRAY_METRICS).exists

    assert_matches_sql(
        activity_models_run(spark, awkward_dir, tmp_path),
        awkward_dir,
        "activity_models_run",
    )
    assert list_input_files(table(model.USER_CUMULATED).read()) == completed_files


def test_full_run_rejects_end_before_start(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="before its start"):
        activity_models_run(spark, awkward_dir, tmp_path, start=jan(2), end=jan(1))
    assert not list(tmp_path.iterdir())
