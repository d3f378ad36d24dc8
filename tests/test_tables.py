"""Tests for output table loads and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from factloom.files import Folder
from factloom.scratch import materialize_with_metrics, new_scratch_path, release
from factloom.sources import (
    LoadRefused,
    SchemaMismatch,
    TableSpec,
    Warehouse,
    check_source,
    read_table,
)
from tests.comparison import assert_rows

SCHEMA = "id int, kind string, value string"
PARTITIONED_SPEC = TableSpec(
    "things", SCHEMA, ("id", "kind"), "kind", domains={"kind": ("a", "b", "c d=/")}
)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Warehouse(spark, tmp_path).table(PARTITIONED_SPEC)
    table.replace(frame(SCHEMA, [(1, "a", "old"), (2, "a", "old"), (1, "b", "old")]))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Warehouse(spark, tmp_path).table(PARTITIONED_SPEC)
    assert not table.exists
    assert table.read().dtypes == [
        ("id", "int"),
        ("kind", "string"),
        ("value", "string"),
    ]
    assert_rows(table.read(), [])


def test_replace_resolves_columns_by_name_and_overwrites_rows_and_progress(
    table, frame
):
    table.note({"step": 1})
    table.replace(
        frame("extra int, value int, kind string, id bigint", [(0, 5, "c d=/", 9)])
    )
    assert_rows(table.read(["c d=/"]), [(9, "c d=/", "5")])
    assert (table.partitions(), table.progress) == (["c d=/"], {})


def test_replace_partitions_with_empty_input_clears_only_target_partition(table, frame):
    table.replace_partitions(frame(SCHEMA, []), ["a"], progress={"step": 2})
    assert_rows(table.read(), [(1, "b", "old")])
    assert table.progress == {"step": 2}


def test_upsert_overwrites_with_null_and_rewrites_only_affected_partitions(
    table, frame
):
    untouched_files = table.read(["b"]).inputFiles()
    for _ in range(2):
        table.upsert(frame(SCHEMA, [(2, "a", None), (3, "a", "new")]))
        assert_rows(
            table.read(),
            [(1, "a", "old"), (2, "a", None), (3, "a", "new"), (1, "b", "old")],
        )
    assert table.read(["b"]).inputFiles() == untouched_files


def test_premerged_upsert_validates_keys_and_rewrites_only_updated_partitions(
    table, frame, tmp_path
):
    existing = [
        (1, "a", "old", "kept"),
        (2, "a", None, "updated"),
        (1, "b", "old", "kept"),
    ]
    schema = f"{SCHEMA}, action string"
    new = (2, "b", "new", "inserted")
    files_before = set(tmp_path.rglob("*"))
    for invalid, reason in (
        (new, "duplicate_key"),
        ((None, *new[1:]), "null_key"),
        ((2, None, *new[2:]), "null_key"),
    ):
        with pytest.raises(LoadRefused, match=reason):
            table.upsert(frame(schema, [*existing, new, invalid]), is_merged=True)
    assert set(tmp_path.rglob("*")) == files_before

    untouched_files = set(table.read(["b"]).inputFiles())
    file_names = table.upsert(frame(schema, [*existing, new]), is_merged=True)
    assert_rows(table.read(), [row[:3] for row in (*existing, new)])
    assert {name.partition("-")[0] for name in file_names} == {"inserted", "updated"}
    assert untouched_files < set(table.read(["b"]).inputFiles())


def test_external_readers_see_no_stale_or_unpublished_rows(
    spark, table, frame, stop_before_publishing, tmp_path
):
    table.replace(table.read())
    table.upsert(frame(SCHEMA, [(2, "a", "new")]))
    stop_before_publishing("things")
    with pytest.raises(InterruptedError):
        table.append(frame(SCHEMA, [(3, "a", "unpublished")]))
    expected = [(1, "a", "old"), (1, "b", "old"), (2, "a", "new")]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/things").select("id", "kind", "value"), expected
    )
    duckdb_result = duckdb.sql(
        f"SELECT id, kind, value FROM '{tmp_path}/things/**/*.parquet' ORDER BY ALL"
    )
    assert duckdb_result.fetchall() == expected


@pytest.mark.parametrize("moves_made", range(7))
def test_next_writer_completes_load_interrupted_between_renames(
    spark, table, frame, monkeypatch, tmp_path, moves_made
):
    original_rename = Folder.rename
    allowed_renames = iter(range(moves_made))

    def failing_rename(folder, source, target):
        if (
            "pending" in source + target.removesuffix("pending")
            and next(allowed_renames, None) is None
        ):
            raise InterruptedError
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", failing_rename)
        table.replace(frame(SCHEMA, [(7, "a", "new")]), progress={"step": 2})
    with pytest.raises(BlockingIOError, match="being moved in"):
        read_table(spark, str(tmp_path), PARTITIONED_SPEC)
    reopened = Warehouse(spark, tmp_path).table(PARTITIONED_SPEC)
    assert reopened.progress == {"step": 2}
    assert_rows(read_table(spark, str(tmp_path), PARTITIONED_SPEC), [(7, "a", "new")])


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([(None, "a", "x")], "null_key"),
        ([(5, None, "x")], "null_key"),
        ([(5, "a", "x"), (5, "a", "y")], "duplicate_key"),
        ([(1, "a", "x")], "duplicate_key"),
        ([(5, "A", "x")], "bad_kind"),
    ],
)
def test_rejected_load_leaves_files_unchanged(table, frame, tmp_path, rows, reason):
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(LoadRefused, match=reason):
        table.append(frame(SCHEMA, rows))
    assert set(tmp_path.rglob("*")) == files_before


def test_loads_enforce_target_partitions_rules_and_schema(table, frame):
    with pytest.raises(LoadRefused, match="other partitions"):
        table.replace_partitions(frame(SCHEMA, [(5, "b", "x")]), ["a"])
    with pytest.raises(LoadRefused, match="too_long"):
        table.replace_partitions(
            frame(SCHEMA, [(5, "b", "long")]),
            ["b"],
            rules={"too_long": length("value") < 4},
        )
    with pytest.raises(ValueError, match="missing columns: value"):
        table.append(frame("id int, kind string", [(5, "a")]))
    assert table.read().count() == 3


def test_task_failure_during_load_leaves_table_unchanged(table, spark):
    ids = spark.range(4, numPartitions=4)
    failing_df = ids.selectExpr(
        "id", "'a' AS kind", "if(id = 3, raise_error('lost'), '') AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_key_without_partition_column_is_unique_across_partitions(
    spark, tmp_path, frame
):
    table = Warehouse(spark, tmp_path).table(
        TableSpec("things", SCHEMA, ("id",), "kind")
    )
    table.replace(frame(SCHEMA, [(1, None, "x"), (2, "a", "x")]))
    with pytest.raises(LoadRefused, match="duplicate_key"):
        table.replace_partitions(frame(SCHEMA, [(1, "b", "x")]), ["b"])
    table.upsert(frame(SCHEMA, [(2, "b", "moved")]))
    assert_rows(table.read(), [(1, None, "x"), (2, "b", "moved")])


def test_folder_does_not_delete_or_overwrite_preexisting_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, tmp_path)
    with pytest.raises(PermissionError):
        folder.discard("theirs")
    with pytest.raises(FileExistsError):
        folder.write_text("theirs", "lost")
    assert folder.read_text("theirs") == "kept"


def test_check_source_reports_type_mismatches_and_missing_columns(
    spark, tmp_path, frame
):
    frame("device_id string, browser_type string, os_type string", []).write.parquet(
        f"{tmp_path}/devices.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="device_id should be bigint but is string; device_type .* missing",
    ):
        check_source(spark, str(tmp_path), "devices")


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    materialized, metrics = materialize_with_metrics(
        spark.range(5), "numbers", total=F.sum("id")
    )
    assert metrics == {"total": 10}
    (scratch_dir,) = {
        Path(urlparse(path).path).parent for path in materialized.inputFiles()
    }
    assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    release(materialized)
    assert not scratch_dir.exists()


def _session_without_checkpoint_folder(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="test",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert (
        Path(new_scratch_path(_session_without_checkpoint_folder("local[2]"), "x"))
        .parents[1]
        .is_dir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_session_without_checkpoint_folder("yarn"), "x")
