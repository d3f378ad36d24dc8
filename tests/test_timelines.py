"""Tests that hourly timelines limit rows per task and paginate hot and normal keys consistently."""

from datetime import datetime

from factloom.operators.activity import hourly_timeline
from factloom.operators.skew import ROWS_PER_TASK
from tests.comparison import assert_rows


def test_partition_count_scales_with_event_count(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    time = "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ '2023-01-01 00:00:00') AS time"
    pages = hourly_timeline(
        session.range(2 * ROWS_PER_TASK + 1).selectExpr("id % 500 AS host", time),
        ["host"],
        "time",
    )
    tasks = (
        pages.selectExpr("spark_partition_id() AS task", "size(activity_list) AS size")
        .groupBy("task")
        .sum("size")
    )
    sizes = [size for _, size in tasks.collect()]
    assert sum(sizes) == 2 * ROWS_PER_TASK + 1 and max(sizes) <= ROWS_PER_TASK


def test_pagination_is_consistent_for_hot_and_normal_keys(frame):
    early, tied, late = (datetime(2023, 1, 1, 5, minute) for minute in (0, 1, 59))
    hits = [
        (host, time)
        for host, repeats in (("hot", 9), ("calm", 3))
        for time in (late, *[tied] * repeats, early)
    ]
    pages = hourly_timeline(
        frame("host string, time timestamp_ntz", hits),
        ["host"],
        "time",
        4,
        hot_key_rows=5,
    )
    first_page = [early, *[tied] * 3]
    expected = [
        ("hot", 1, first_page),
        ("hot", 2, [tied] * 4),
        ("hot", 3, [tied, tied, late]),
    ]
    assert_rows(
        pages.select("host", "page", "activity_list"),
        [*expected, ("calm", 1, first_page), ("calm", 2, [late])],
    )
