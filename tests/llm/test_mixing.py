"""Tests that source targets match the weights and that samples match the targets and inclusion probabilities."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, length, lit

from factloom.llm import jobs
from factloom.llm.frames import uniform_hash
from factloom.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def assert_meets_targets(rows, weights):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )


def test_weights_cycle_by_code_point_with_null_last(frame):
    docs = frame(
        "source string", [(name,) for name in (None, "b", "😀", "B", "￮", "", "b")]
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("￮", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_redistributes_excess_budget_from_capped_sources(frame):
    counts = {"tiny": 5, "small": 160, "hot": 2000, None: 700, "unlisted": 50}
    rows = [
        (f"{source}{n}", source, 1 + n * 37 % 90)
        for source, count in counts.items()
        for n in range(count)
    ]
    weights = {"tiny": 5.0, "small": 1.0, "hot": 1.0, None: 2.0}
    docs = frame("id string, source string, words long", rows)
    weights_df = frame(WEIGHTS_SCHEMA, list(weights.items()))
    first, second = (
        plan_mix(docs.repartition(count), weights_df, col("words"), ["id"])
        for count in (1, 5)
    )
    assert_meets_targets(first.collect(), weights | {"unlisted": 0})
    assert_rows(
        first.filter("source IN ('tiny', 'small')").select("copies").distinct(), [(3,)]
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_matches_standard_pareto_sampling_for_unit_sizes(spark, frame):
    # Sample 3,000 of 8,000 rows: the top quarter by preference is always included, and the rest supply the other 1,000.
    probabilities = {1: 0.05, 3: 0.15, 6: 0.3, 100: 1.0}
    docs = spark.range(8000).selectExpr(
        "id", "'a' AS source", "array(1, 3, 6, 100)[int(id % 4)] AS liking"
    )
    weights = frame(WEIGHTS_SCHEMA, [("a", 1.0)])
    plan = plan_mix(
        docs, weights, lit(1), ["id"], preference=col("liking"), budget_share=1.375
    )
    rows = plan.withColumn("u", uniform_hash(lit(0), "id")).collect()

    def pareto_rank(row):
        return (
            row.u
            / (1 - row.u)
            * (1 - probabilities[row.liking])
            / probabilities[row.liking]
        )

    assert {row.id for row in rows if row.copies == 2} == {
        row.id for row in sorted(rows, key=pareto_rank)[:3000]
    }
    sampled = Counter(row.liking for row in rows if row.copies == 2)
    assert {
        preference: count / 2000 for preference, count in sampled.items()
    } == pytest.approx(probabilities, abs=0.03)
    assert_rows(repeat_rows(plan).groupBy("copy").count(), [(0, 8000), (1, 3000)])


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    def build_plan(docs):
        return plan_mix(
            docs,
            assign_cyclic_weights(docs, (5, 2, 1)),
            length("text"),
            ["doc_id", "text"],
        )

    plan = build_plan(odd_docs)
    assert_rows(plan.select(no_docs.columns), EDGE_CASE_DOCUMENTS)
    assert plan.columns == [
        *odd_docs.drop("size", "copies").columns,
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert_meets_targets(plan.collect(), {"": 5, "a": 2, "b": 1, "c": 5, None: 2})
    assert_rows(repeat_rows(build_plan(no_docs)), [])


def test_job_mixes_sources_by_word_count(spark, medium_dir, stored):
    rows = jobs.source_mix(spark, medium_dir).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in stored("documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(
        rows, dict(zip(sorted({row.source for row in rows}), cycle((5, 2, 1))))
    )
