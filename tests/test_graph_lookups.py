"""Test that joining edges to subject vertices avoids reshuffling player pairs and skew from high-degree players."""

import pytest
from pyspark.sql.functions import spark_partition_id

from factloom.plans.graph import lookups, model
from tests.measuring import rows_shuffled
from tests.sample_data import detail


@pytest.fixture
def large_scale(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_pairs_are_shuffled_once(large_scale, sources):
    data_dir = sources(game_details=[detail(1, 1, player) for player in range(200)])
    rows = []
    num_shuffled = rows_shuffled(
        large_scale,
        lambda: rows.extend(
            lookups.edges_with_subject(large_scale, data_dir).collect()
        ),
    )
    assert len(rows) == 200 + 200 * 199 // 2
    assert num_shuffled < 1.1 * len(rows)


def test_high_degree_player_pairs_are_salted_across_partitions(
    large_scale, sources, monkeypatch
):
    monkeypatch.setattr(model, "GAMES_PER_SALT", 10)
    data_dir = sources(
        game_details=[
            detail(game, 1, player) for game in range(500) for player in (game, 999)
        ]
    )
    edges = lookups.edges_with_subject(large_scale, data_dir).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        row["count"]
        for row in edges.filter("object_type = 'player'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 500
    assert max(partition_sizes) < 250
