"""Tests for skew-tolerant joins and prefix sums."""

import pytest
from pyspark.sql.functions import col, desc, expr

from factloom.operators import skew
from factloom.operators.ranking import with_position, with_exclusive_prefix_sums
from tests.comparison import assert_rows


@pytest.mark.parametrize("limit", [0, 10])
def test_join_returns_same_rows_with_and_without_broadcast(frame, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = frame("id int", [(1,), (2,), (2,), (None,)])
    lookup_df = frame("id int", [(2,), (None,)])
    assert_rows(
        skew.join_with_auto_broadcast(df, lookup_df, ["id"]), [(2,), (2,), (None,)]
    )
    assert_rows(skew.join_with_auto_broadcast(df, lookup_df, ["id"], "anti"), [(1,)])


def test_prefix_sums_accumulate_across_buckets(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    totals = with_exclusive_prefix_sums(
        df, ["key"], expr("id div 7"), ["id"], before=col("id")
    )
    assert_rows(totals, [(n, n % 2, sum(range(n % 2, n, 2))) for n in range(100)])
    assert_rows(
        with_position(spark.range(50), desc("id")), [(n, 49 - n) for n in range(50)]
    )
