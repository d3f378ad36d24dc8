"""Tests for running corpus jobs from the CLI."""

import runpy

from factloom import cli


def test_cli_runs_job_and_saves_result(
    spark, medium_dir, tmp_path, monkeypatch, stored
):
    output_path = str(tmp_path / "result")
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            "document_fingerprints",
            "--data-dir",
            medium_dir,
            "--save-to",
            output_path,
        ],
    )
    runpy.run_module("factloom.llm", run_name="__main__")
    assert spark.read.parquet(output_path).count() == len(stored("documents"))
