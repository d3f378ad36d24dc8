"""Tests for the DataFrame helpers shared by the corpus operators."""

from factloom.llm import frames
from tests.comparison import assert_rows, collect_sorted_rows


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows(malformed_df.select(frames.sanitize_text("text")), [("a�b",)])


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "greatest(id, 1000) AS id", "if(id < 1007, 'rare', 'common') AS label"
    )
    first, second = (
        frames.sample_per_label(df.repartition(num_partitions), "label", "id", 50)
        for num_partitions in (1, 6)
    )
    assert_rows(first.groupBy("label").count(), [("rare", 7), ("common", 50)])
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
