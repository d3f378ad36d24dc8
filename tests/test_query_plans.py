"""Tests that physical plans are suitable for large and skewed datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from factloom.catalog import JOBS
from factloom.operators.graph.adjacency import keyed_rows
from factloom.operators.pairs import cooccurrences
from factloom.operators.quality import find_candidate_violation_hashes
from factloom.operators.skew import with_group_totals
from factloom.periods import Period
from factloom.plans.web.arrays import build_hit_arrays
from factloom.plans.web.model import distinct_visits, aggregate_host_days, read_events
from tests.sample_data import jan


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large_scale(spark):
    """Return a session that simulates large data by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "64",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("snapshot_bitmaps", 0),
        ("metric_arrays_unpivot", 0),
        ("activity_map_explode", 0),
        ("metric_arrays_sum", 1),
        ("snapshot_chain_audit", 1),
        ("user_activity_calendar", 1),
        ("user_activity_flags", 2),
        ("host_activity_streaks", 2),
        ("stored_activity_reconciliation", 2),
        ("user_devices_datelist_int", 6),
    ],
)
def test_number_of_shuffles(large_scale, medium_dir, plan_of, name, shuffles):
    assert plan_of(JOBS[name](large_scale, medium_dir)).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "active_days_histogram",
        "browser_active_users",
        "host_audience_overlap",
        "player_opponents",
        "player_seasons_cumulated",
        "team_standings",
        "user_sessions",
        "user_snapshot_counts",
    ],
)
def test_no_cross_joins_or_python_udfs(large_scale, awkward_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        plan_of(JOBS[name](large_scale, awkward_dir)),
    )


def test_scan_pushes_down_period_filter_and_prunes_columns(
    large_scale, medium_dir, plan_of
):
    plan = plan_of(JOBS["active_user_counts"](large_scale, medium_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time.*LessThan\(event_time", plan
    )
    assert "ReadSchema: struct<user_id:decimal(20,0),event_time:timestamp_ntz>" in plan


def test_dedup_applies_partial_group_limit_before_shuffle(
    large_scale, medium_dir, plan_of
):
    plan = plan_of(JOBS["game_details_enriched"](large_scale, medium_dir))
    assert len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)) == 2


def test_key_audit_shuffles_hashes_instead_of_keys(large_scale, medium_dir, plan_of):
    plan = plan_of(
        find_candidate_violation_hashes(
            read_events(large_scale, medium_dir), ["host", "url"], {}
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L, 64\)", plan) == [
        "_groupingexpression"
    ]


def test_with_group_totals_uses_skew_join_for_hot_key(large_scale, plan_of):
    ids = large_scale.range(90_000, numPartitions=8)
    skewed_df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")
    joined = with_group_totals(skewed_df, ["key"], size=count("*")).agg(
        F.max("size"), count("*"), F.max("value")
    )
    assert joined.collect()[0][:2] == (30_000, 90_000)
    assert "skew=true" in plan_of(joined)


def test_graph_iteration_shuffles_only_attached_values(large_scale, plan_of):
    edges = large_scale.range(6_400).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS other"
    )
    with keyed_rows(edges, "key", min_rows_per_task=100) as keyed:
        joined = keyed.attach(large_scale.range(10).toDF("key"))
        joined.collect()
        final_plan = plan_of(joined).partition("\n+- == Initial Plan")[0]
    assert final_plan.count("ENSURE_REQUIREMENTS") == 1


def test_daily_array_load_scans_only_target_day(large_scale, medium_dir, plan_of):
    daily = aggregate_host_days(distinct_visits(read_events(large_scale, medium_dir)))
    plan = plan_of(build_hit_arrays(daily, ["host"], Period(jan(9), jan(9))))
    assert re.search(
        r"GreaterThanOrEqual\(event_time,2023-01-09T00:00\), LessThan\(event_time,2023-01-10T00:00",
        plan,
    )


def test_cooccurrences_spreads_skewed_groups_and_members_across_partitions(large_scale):
    hot_group = large_scale.range(2_000).selectExpr("0 AS group", "id")
    hot_member = large_scale.range(1, 30_000).selectExpr(
        "id AS group", "explode(array(0L, id)) AS id"
    )
    for members in (hot_group, hot_member):
        partition_sizes = (
            cooccurrences(members, ["group"], "id")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes.selectExpr("max(count) / sum(count)").first()[0] < 0.2
