"""Tests for the toxicity classifier. The insults and group names in the test data are made-up words."""

import random
import zlib

import numpy as np
import pytest

from factloom.llm import jobs, toxicity
from factloom.llm.toxicity import fit_toxicity_model
from tests.comparison import assert_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, random_text, random_words

LABELS_SCHEMA = "doc_id bigint, toxic int"
FILLER_WORDS = random_words(0, 300)


@pytest.fixture
def fit(frame, texts_frame):
    def fit_model(examples, **options):
        texts, labels = zip(*examples, strict=True)
        return fit_toxicity_model(
            texts_frame(texts), frame(LABELS_SCHEMA, list(enumerate(labels))), **options
        )

    return fit_model


@pytest.fixture
def scores(texts_frame):
    return lambda model, texts: np.ravel(
        texts_frame(texts).orderBy("doc_id").select(model.score("text")).collect()
    )


def slur(seed):
    """Generate a labelled text. Each insult is toxic for only one of two groups, so no single word predicts the label."""
    rng = random.Random(seed)
    insult, group = rng.randrange(2), rng.randrange(2)
    return " ".join(
        [*rng.sample(FILLER_WORDS, 15), ("xob", "qix")[insult], ("wuh", "yaj")[group]]
    ), int(insult == group)


def test_factors_capture_term_interactions_that_linear_model_misses(fit, scores):
    examples, (texts, labels) = [slur(seed) for seed in range(1500)], zip(
        *map(slur, range(2000, 2400)), strict=True
    )
    assert np.mean((scores(fit(examples), texts) >= 0.5) == labels) > 0.97
    assert (
        np.mean((scores(fit(examples, num_factors=0), texts) >= 0.5) == labels) < 0.65
    )


def test_prunes_spurious_factors_from_long_texts(fit, scores):
    noise_words = [f"a{chr(0x4E00 + n)}" for n in range(4000)]

    def make_example(seed):
        (text, label), rng = slur(seed), random.Random(-seed)
        return (
            " ".join([text, *rng.sample(noise_words, 3000 if seed % 16 == 0 else 60)]),
            label,
        )

    model, (texts, labels) = fit([*map(make_example, range(4000))]), zip(
        *map(make_example, range(5000, 5400)), strict=True
    )
    assert np.count_nonzero(model.factors.any(axis=1)) < 20
    assert np.mean((scores(model, texts) >= 0.5) == labels) > 0.99


def test_detects_unseen_form_of_toxic_stem_at_end_of_long_text(fit, scores):
    toxic_examples = [
        (f"{random_text(n, 30)} xwhj{random_text(n + 5000, 1)}", 1)
        for n in range(0, 3000, 8)
    ]
    model = fit(
        toxic_examples + [(random_text(n, 30), 0) for n in range(3000) if n % 8],
        examples_per_label=400,
    )
    toxic_score, clean_score = scores(
        model,
        [f"{' '.join(FILLER_WORDS) * 400} XWHJuuu!", " ".join(FILLER_WORDS) * 400],
    )
    assert toxic_score > 0.5 > clean_score


def test_learns_rare_and_cooccurring_insults_from_small_training_set(fit, scores):
    common = [(f"{random_text(n, 40)} xob qix wuh", 1) for n in range(30)]
    rare = [(f"{random_text(n, 40)} yajjo yajji", 1) for n in range(30, 34)]
    model = fit(common + rare + [(random_text(n, 40), 0) for n in range(34, 300)])
    toxic_scores = scores(
        model,
        [f"{random_text(900, 40)} yajju yajje", f"qix {random_text(901, 40)} qix qix"],
    )
    assert (
        toxic_scores.min()
        > 0.5
        > scores(model, [random_text(n, 40) for n in range(900, 1100)]).max()
    )


def test_learns_term_that_is_toxic_only_when_repeated(fit, scores):
    def make_example(seed):
        repeats = (0, 0, 1, 3)[seed % 4]
        return " ".join(
            random.Random(seed).sample(FILLER_WORDS, 15) + ["xob"] * repeats
        ), int(repeats == 3)

    texts, labels = zip(*map(make_example, range(1000, 1100)), strict=True)
    assert (
        tuple(scores(fit([make_example(seed) for seed in range(400)]), texts) >= 0.5)
        == labels
    )


def test_near_duplicate_examples_do_not_outweigh_rare_insults(fit, scores):
    long_text = random_text(7000, 2000)
    near_duplicates = [
        (f"{long_text} xob qix wuh {random_text(n + 8000, 3)}", 1) for n in range(200)
    ]
    common = [(f"{random_text(n, 40)} xob qix wuh", 1) for n in range(30)]
    rare = [(f"{random_text(n, 40)} yajjo yajji", 1) for n in range(30, 38)]
    model = fit(
        near_duplicates
        + common
        + rare
        + [(random_text(n, 40), 0) for n in range(38, 400)]
    )
    toxic_score, clean_score = scores(
        model, [f"{random_text(900, 40)} yajjo yajji", long_text]
    )
    assert toxic_score > 0.5 > clean_score


def test_learns_every_insult_in_large_vocabulary(fit, scores):
    insults = [f"x{chr(0x4E00 + n)}" for n in range(3200)]
    shuffled = [
        insult
        for seed in range(8)
        for insult in random.Random(seed).sample(insults, len(insults))
    ]
    toxic_examples = [
        (" ".join(shuffled[start : start + 100]), 1)
        for start in range(0, len(shuffled), 100)
    ]
    model = fit(toxic_examples + [(random_text(n, 40), 0) for n in range(1500)])
    baseline_score, *toxic_scores = scores(model, ["", *insults])
    assert min(toxic_scores) > baseline_score


def test_tolerates_hash_collisions_when_table_is_full(monkeypatch, fit, scores):
    monkeypatch.setattr(toxicity, "_TABLE_BITS", 13)
    model = fit(
        [(f"{random_text(n, 40)} xob qix wuh", 1) for n in range(40)]
        + [(random_text(n, 40), 0) for n in range(40, 300)]
    )
    toxic_score, clean_score = scores(
        model, [f"{random_text(900, 40)} xob qix wuh", random_text(900, 40)]
    )
    assert model.vocabulary.max() < 1 << 13 and toxic_score > 0.5 > clean_score


def test_learns_cooccurring_insult_from_large_training_set(fit, scores):
    toxic_examples = [
        (f"{random_text(n, 20)} xob qix wuh xeb qux wah xub qex", 1)
        for n in range(1000)
    ]
    model = fit(toxic_examples + [(random_text(n, 20), 0) for n in range(1000, 3000)])
    toxic_score, clean_score = scores(
        model, [f"qix {random_text(5000, 20)} qix", random_text(5000, 20)]
    )
    assert toxic_score > 0.5 > clean_score


def test_batch_schedule_uses_every_example_equally_often():
    batches = toxicity._schedule_batches(
        np.arange(40_000), 600, np.random.default_rng(0)
    )
    assert (
        len(batches) >= 600
        and np.bincount(np.concatenate(batches)).tolist() == [2] * 40_000
    )


def test_handles_edge_cases_and_empty_input(frame, odd_docs, no_docs):
    labels = frame(
        LABELS_SCHEMA,
        [
            (1, 1),
            (1, 1),
            (3, 0),
            (4, 0),
            (5, None),
            (None, 1),
            (7, 2),
            (-8, 0),
            (99, 1),
        ],
    )
    model = fit_toxicity_model(odd_docs, labels, num_steps=100)
    rows = odd_docs.select("text", model.score("text")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert dict(rows)[None] == dict(rows)[""] and LONG_TEXT in dict(rows)

    (baseline_row,) = (
        odd_docs.select(
            fit_toxicity_model(no_docs, frame(LABELS_SCHEMA, [])).score("text")
        )
        .distinct()
        .collect()
    )
    assert baseline_row[0] < 0.5
    assert_rows(no_docs.select(model.score("text")), [])


def test_job_is_accurate_on_holdout_without_label_leakage(spark, large_dir, corpus):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = dict(
        spark.read.parquet(f"{large_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    flipped_labels = [
        (doc_id, None, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in true_labels.items()
    ]
    documents = spark.read.parquet(f"{large_dir}/documents.parquet").collect()
    rows = jobs.toxicity_scores(
        spark, corpus(documents=documents, labels=flipped_labels)
    ).collect()
    assert len(rows) == len(documents) and all(
        row.held_out == is_held_out(row.doc_id) for row in rows
    )
    holdout_results = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert np.mean([predicted for predicted, label in holdout_results if label]) > 0.8
    assert np.mean([label for predicted, label in holdout_results if predicted]) > 0.95
