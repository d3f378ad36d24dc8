"""Tests that each pipeline stage processes the previous stage's output. All documents, including junk, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from factloom.llm.corpus import read_corpus
from factloom.scratch import materialize
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, random_text

CLEAN = range(240)
JUNK = range(240, 300)
COPY = 300
NEAR_COPY = 301
LEAK = 302
BENCHMARK_TEXT = random_text(9000, 30)


@pytest.fixture(scope="module")
def planted_dir(corpus):
    texts = [random_text(n + 10, 60 + n % 90) for n in CLEAN] + [
        random_text(n, 80).upper().replace(" ", "$$$ ") for n in JUNK
    ]
    texts += [texts[0], f"{texts[1]} indeed", f"{random_text(9001)} {BENCHMARK_TEXT}"]
    return corpus(
        documents=[
            (n, text, "en", "abc"[n % 3], len(text)) for n, text in enumerate(texts)
        ],
        labels=[(n, int(n in CLEAN), 0) for n in range(0, 300, 2)],
        benchmark=[(0, BENCHMARK_TEXT)],
    )


def test_each_stage_produces_expected_output(spark, planted_dir):
    results = [read_corpus(spark, planted_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], planted_dir), name))
    documents, filtered, deduplicated, decontaminated, mixed, sharded = results
    assert (
        filtered.dtypes
        == deduplicated.dtypes
        == decontaminated.dtypes
        == mixed.dtypes
        == documents.dtypes
    )
    assert_rows(
        filtered.select("doc_id"), [(n,) for n in (*CLEAN, COPY, NEAR_COPY, LEAK)]
    )
    assert_rows(deduplicated.select("doc_id"), [(n,) for n in (*CLEAN, LEAK)])
    assert_rows(decontaminated.select("doc_id"), [(n,) for n in CLEAN])

    words_by_source = Counter()
    budget = sum(len(row.text.split()) for row in decontaminated.collect())
    for row in mixed.collect():
        words_by_source[row.source] += len(row.text.split())
    assert words_by_source == pytest.approx(
        {"a": budget * 5 / 8, "b": budget * 2 / 8, "c": budget / 8}, abs=75
    )
    assert collect_sorted_rows(
        sharded.select(documents.columns)
    ) == collect_sorted_rows(mixed)
    assert_rows(sharded.select("shard").distinct(), [(shard,) for shard in range(16)])
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, planted_dir)
    ) == collect_sorted_rows(sharded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_does_not_modify_edge_case_rows(
    spark, planted_dir, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, planted_dir)
    assert sorted(result.columns) == sorted(odd_docs.columns)
    rows = collect_sorted_rows(result.select(no_docs.columns))
    assert (
        {EDGE_CASE_DOCUMENTS[0], EDGE_CASE_DOCUMENTS[3], EDGE_CASE_DOCUMENTS[5]}
        <= set(rows)
        <= set(EDGE_CASE_DOCUMENTS)
    )
    assert rows.count(EDGE_CASE_DOCUMENTS[0]) == {
        "near_dedup": 1,
        "source_mixing": 6,
    }.get(name, 2)


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert_rows(corpus_pipeline.run_pipeline(spark, corpus()), [])
