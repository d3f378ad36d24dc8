"""Test that incremental graph loads avoid redundant shuffles, scans and JSON parsing."""

import pytest
from pyspark.sql.functions import col
from factloom.plans.graph import increments, loads, model
from tests.measuring import rows_read, rows_shuffled
from tests.sample_data import detail, game


@pytest.fixture
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_reading_changes_does_not_shuffle_unchanged_edges(
    no_broadcasts, sources, tmp_path
):
    old_dir = sources(
        games=[game(1, 1)], game_details=[detail(1, 1, player) for player in range(200)]
    )
    new_dir = sources(
        games=[game(2, 400, season=2023)],
        game_details=[detail(2, 1, 7), detail(2, 1, 8)],
    )
    loads.graph_build(no_broadcasts, old_dir, tmp_path)
    changes = increments.graph_incremental_load(no_broadcasts, new_dir, tmp_path)
    rows = []
    assert rows_shuffled(no_broadcasts, lambda: rows.extend(changes.collect())) < 100
    assert sorted(row.action for row in rows) == ["inserted"] * 3 + ["updated"] * 3


def test_stored_and_new_properties_are_each_parsed_once(spark, capsys):
    matched = spark.createDataFrame(
        [("", "", "", "")],
        "kind string, stored string, properties string, action string",
    )
    increments._merge_stored_totals(matched, col("kind")).select("properties").explain()
    assert capsys.readouterr().out.count("from_json(") == 2


def test_new_edges_are_scanned_only_for_audit_and_output(spark, sources, tmp_path):
    new_dir = sources(
        games=[game(1, 1)], game_details=[detail(1, 1, player) for player in range(200)]
    )
    num_pairs = 200 * 199 // 2
    assert (
        rows_read(
            spark,
            lambda: increments.graph_incremental_load(
                spark, new_dir, tmp_path
            ).collect(),
        )
        < 2.5 * num_pairs
    )


def test_build_player_pairs_scans_input_at_most_twice(spark):
    appearances = spark.range(1_000).selectExpr(
        "id div 50 AS game_id", "id AS player_id", "'T' AS team_abbreviation"
    )
    assert (
        rows_read(spark, lambda: model.build_player_pairs(appearances).count()) < 2_100
    )
