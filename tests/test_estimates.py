"""Test that approximate aggregates match the exact results within their error bounds."""

from collections import defaultdict

import pytest

from factloom.plans.web import estimates
from tests.comparison import assert_rows, connect, fetch_sql_rows


def close_to(expected):
    return pytest.approx(expected, rel=0.03)


def test_active_users(run, data_dir):
    estimated = {
        day: counts
        for day, *counts in run(estimates.approx_active_users, data_dir).collect()
    }
    exact = {
        row.pop("snapshot_date"): list(row.values())
        for row in fetch_sql_rows(data_dir, "active_user_counts")
    }
    assert estimated == {day: close_to(counts) for day, counts in exact.items()}


def test_persisted_sketches_work_without_source_events(
    spark, large_dir, empty_dir, tmp_path
):
    estimates.approx_active_users(spark, large_dir, tmp_path)
    estimated = estimates.approx_active_users(spark, empty_dir, tmp_path).select(
        "snapshot_date", "monthly_active"
    )
    exact = {
        row["snapshot_date"]: row["monthly_active"]
        for row in fetch_sql_rows(large_dir, "active_user_counts")
    }
    assert dict(estimated.collect()) == close_to(exact)


def test_host_monthly_users(run, data_dir):
    days, users = defaultdict(set), defaultdict(set)
    for row in fetch_sql_rows(data_dir, "distinct_visits"):
        host_month = row["host"], row["event_date"].replace(day=1)
        days[host_month].add(row["event_date"])
        users[host_month].add(row["user_id"])
    rows = run(estimates.approx_host_monthly_users, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        key: (len(days[key]), close_to(len(users[key]))) for key in days
    }


def test_daily_hit_quantiles(run, data_dir):
    hits = defaultdict(list)
    for row in fetch_sql_rows(data_dir, "user_daily_hits"):
        hits[row["event_date"]].append(row["num_site_hits"])
    rows = run(estimates.approx_daily_hit_quantiles, data_dir).collect()
    assert sorted(row.event_date for row in rows) == sorted(hits)
    for day, num_users, *quantiles, max_hits in rows:
        counts = sorted(hits[day])
        assert (num_users, max_hits) == (len(counts), counts[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank for rank, count in enumerate(counts, start=1) if count == value
            ]
            assert (
                min(abs(rank - probability * num_users) for rank in ranks)
                <= 0.001 * num_users + 1
            )


def test_heavy_keys(run, data_dir):
    connection, expected = connect(data_dir), []
    for column in ("user_id", "device_id", "host", "url"):
        expected += connection.sql(
            f"""SELECT '{column}', {column}::TEXT, count(*) FROM web_events WHERE {column} IS NOT NULL
            GROUP BY {column} HAVING 100 * count(*) >= (SELECT count(*) FROM web_events)"""
        ).fetchall()
    assert_rows(run(estimates.approx_heavy_keys, data_dir), expected)
