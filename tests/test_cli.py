"""Tests for the command-line interface."""

from datetime import date

import pytest

from factloom import cli
from factloom.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(
        ["cohort_retention", "--data-dir", "d", "--end", "2023-03-01"]
    ).end == date(2023, 3, 1)
    assert parse(["player_vertices_load", "--data-dir", "d", "--dedup"]).dedup is True
    assert (
        parse(["approx_heavy_keys", "--data-dir", "d", "--min-share", "0.5"]).min_share
        == 0.5
    )


def test_result_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys):
    command = ["top_scoring_performances", "--data-dir", awkward_dir, "--places", "2"]
    cli.main(command)
    assert "player_name" in capsys.readouterr().out
    cli.main([*command, "--save-to", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2


def test_sql_command_queries_sources_and_loaded_tables(spark, awkward_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "result")
    cli.main(
        ["team_vertices_load", "--data-dir", awkward_dir, "--output-dir", tables_dir]
    )
    query = "SELECT count(DISTINCT identifier) AS n FROM vertices JOIN games ON identifier = string(home_team_id)"
    cli.main(
        [
            "sql",
            "--query",
            query,
            "--data-dir",
            awkward_dir,
            "--tables-dir",
            tables_dir,
            "--save-to",
            result_dir,
        ]
    )
    assert spark.read.parquet(result_dir).first().n == 2
