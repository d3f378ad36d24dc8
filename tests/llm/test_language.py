"""Tests for language identification on synthetic languages and the generated corpus."""

import zlib

import numpy as np
import pytest

from factloom.llm import jobs
from factloom.llm.language import fit_language_model, fit_svm
from tests.comparison import assert_rows
from tests.llm.samples import SYLLABLES, random_text

# Two language families and one isolate. Languages within a family differ by only a few syllables.
LANGUAGES = {
    "north-a": SYLLABLES[:22],
    "north-b": SYLLABLES[2:24],
    "north-c": SYLLABLES[4:26],
    "south-a": SYLLABLES[40:62],
    "south-b": SYLLABLES[42:64],
    "island": ["жа", "ло", "ми", "ту"],
}
FAMILIES = {"north": ("north-a", "north-b", "north-c"), "south": ("south-a", "south-b")}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (random_text(seed, 80, syllables), name)
        for name, syllables in LANGUAGES.items()
        for seed in range(150)
    ]
    return fit_language_model(
        frame("text string, lang string", rows), families=FAMILIES, examples_per_side=90
    )


def test_svm_maximizes_margin():
    points = np.array([[0.6, 0.8], [1, 0], [-0.6, 0.8], [-0.8, 0.6]])
    assert fit_svm(points, np.array([1, 1, -1, -1]), cost=100) == pytest.approx(
        [1 / 0.6, 0], abs=0.02
    )


def test_trains_svms_between_and_within_families(model):
    assert model.families == [
        ["island"],
        ["north-a", "north-b", "north-c"],
        ["south-a", "south-b"],
    ]
    assert (len(model.between), [len(svms) for svms in model.within]) == (3, [0, 3, 1])


def test_distinguishes_similar_languages_on_unseen_texts(frame, model):
    rows = [
        (random_text(seed, 80, syllables), name)
        for name, syllables in LANGUAGES.items()
        for seed in range(500, 550)
    ]
    predictions = (
        frame("text string, lang string", rows)
        .select("lang", model.predict("text"))
        .collect()
    )
    assert (
        np.mean(
            [prediction.language == language for language, prediction in predictions]
        )
        > 0.97
    )


def test_prediction_uses_full_text(texts_frame, model):
    text = f"{random_text(1, 50_000, LANGUAGES['north-a'])} {random_text(2, 200_000, LANGUAGES['south-b'])}"
    assert (
        texts_frame([text]).select(model.predict("text")).first()[0].language
        == "south-b"
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    predictions = odd_docs.select(
        "text", fit_language_model(odd_docs).predict("text")
    ).collect()
    assert len(predictions) == odd_docs.count()
    for text, prediction in predictions:
        if any(map(str.isalpha, text or "")):
            assert prediction.language in ("en", "fr") and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0)
    empty_model = fit_language_model(no_docs)
    assert_rows(
        odd_docs.select(empty_model.predict("text")["language"]).distinct(), [("und",)]
    )
    assert_rows(no_docs.select(empty_model.predict("text")), [])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, stored, corpus
):
    true_labels = {row["doc_id"]: row["lang"] for row in stored("documents")}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = (
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in stored("documents")
    )
    documents = [tuple(row.values()) for row in masked_rows]
    rows = jobs.language_predictions(spark, corpus(documents=documents)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
