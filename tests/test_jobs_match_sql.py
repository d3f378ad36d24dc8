"""Test that each job with an equivalent SQL query returns the same results as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from factloom.catalog import JOBS
from factloom.equivalent_sql import has_sql
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
DATA_SETS = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single job on small data leaves most cores idle."""

    def compare(job_name, data_dir):
        assert_matches_sql(JOBS[job_name](spark, data_dir), data_dir, job_name)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data_set"]): pool.submit(
            inheritable_thread_target(spark)(compare),
            case["name"],
            request.getfixturevalue(case["data_set"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("player_absence_report", "pct_games_missed"),
        ("user_activity_flags", "combined_bits_count"),
        ("player_best_game_points", "max_points_in_a_game"),
    ],
)
def test_reports_are_sorted_descending_with_nulls_first(
    spark, medium_dir, name, column
):
    values = [row[column] for row in JOBS[name](spark, medium_dir).collect()]
    assert values == sorted(
        values, key=lambda value: float("inf") if value is None else value, reverse=True
    )
