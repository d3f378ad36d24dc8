"""Tests for the quality classifier's document statistics, training and calibration."""

import math
import zlib

import numpy as np
import pytest

from factloom.llm import jobs
from factloom.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.comparison import assert_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS

EXAMPLES_SCHEMA = "statistics array<float>, label int"


def make_circles(seed, num_samples):
    """Generate points that are not linearly separable: mostly labelled 1 near the centre and 0 elsewhere."""
    rng = np.random.default_rng(seed)
    points = np.zeros((num_samples, len(STATISTICS)), np.float32)
    points[:, :2] = rng.normal(size=(num_samples, 2))
    probabilities = np.where(np.square(points).sum(axis=1) < 1.4, 0.9, 0.2)
    return points, probabilities, (rng.random(num_samples) < probabilities).astype(int)


def test_statistics_match_hand_computed_values(texts_frame):
    texts = ["Go go go go!\n12.", None, "", LONG_TEXT + " #" * 1000]
    rows = (
        texts_frame(texts)
        .orderBy("doc_id")
        .select(document_statistics("text"))
        .collect()
    )
    short, null, empty, long = (
        dict(zip(STATISTICS, values, strict=True)) for (values,) in rows
    )
    char_counts = dict(
        lower_case=7,
        upper_case=1,
        digits=2,
        punctuation=1,
        symbols=1,
        spaces=3,
        line_breaks=1,
    )
    word_counts = dict(
        short_words=5,
        distinct_words=3,
        commonest_word=2,
        doubled_words=2,
        repeated_phrases=0,
    )
    expected = {name: n / 16 for name, n in char_counts.items()} | {
        name: n / 5 for name, n in word_counts.items()
    }
    assert short == pytest.approx(
        expected | {"num_words": math.log(6), "word_length": math.log(1 + 12 / 5)}
    )
    assert set(null.values()) == set(empty.values()) == {0}
    assert long["symbols"] == pytest.approx(1000 / len(texts[3]))
    assert long["num_words"] == pytest.approx(math.log(111_001))


def test_isotonic_fit_pools_adjacent_violators():
    bins = np.array([[1, 1, 0], [0, 0, 0], [1, 2, 1], [3, 9, 1], [2, 8, 2]], float)
    assert [values.tolist() for values in fit_isotonic_curve(bins)] == [
        [1, 2.75, 4],
        [0, 0.5, 1],
    ]


def test_distributed_fit_matches_ridge_solution_and_scores_are_calibrated(frame):
    points, _, labels = make_circles(0, 5000)
    model = fit_quality_model(
        frame(
            EXAMPLES_SCHEMA, list(zip(points.tolist(), labels.tolist(), strict=True))
        ).repartition(5)
    )
    features = model.features(points.astype(float))
    expected = np.linalg.solve(
        features.T @ features + 0.05 * np.eye(features.shape[1]),
        features.T @ (labels - labels.mean()),
    )
    assert model.weights == pytest.approx(expected, abs=1e-6)
    squared_distances = np.square(
        (points[:200] - points[0]) / model.features.spread
    ).sum(axis=1)
    assert features[:200] @ features[0] == pytest.approx(
        np.exp(-squared_distances / (2 * 4.0**2)), abs=0.08
    )

    points, probabilities, _ = make_circles(1, 2000)
    scored = frame(
        EXAMPLES_SCHEMA, [(point, None) for point in points.tolist()]
    ).select(model.score("statistics"))
    scores = np.ravel(scored.collect())
    assert np.mean((scores >= 0.5) == (probabilities > 0.5)) > 0.93
    assert np.abs(scores - probabilities).mean() < 0.07


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    statistics = document_statistics("text")
    model = fit_quality_model(odd_docs, statistics, odd_docs.doc_id % 3)
    scores = odd_docs.select("text", model.score(statistics)).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({(text or "", round(score, 9)) for text, score in scores}) == len(
        {text or "" for text, _ in scores}
    )

    untrained_model = fit_quality_model(no_docs, statistics, "doc_id")
    assert_rows(odd_docs.select(untrained_model.score(statistics)).distinct(), [(0.5,)])
    assert_rows(no_docs.select(model.score(statistics)), [])


def test_job_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, stored, corpus
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    true_labels = {row["doc_id"]: row["quality"] for row in stored("labels")}
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label, None)
        for doc_id, label in true_labels.items()
    ]
    documents = [tuple(row.values()) for row in stored("documents")]
    rows = jobs.quality_scores(
        spark, corpus(documents=documents, labels=flipped_labels)
    ).collect()
    assert len(rows) == len(documents)
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.97
    )
