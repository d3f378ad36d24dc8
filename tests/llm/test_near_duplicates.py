"""Tests that signatures estimate weighted Jaccard similarity and that clusters match an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from factloom.llm import jobs, near_duplicates
from factloom.llm.dart_minhash import count_shingles, compute_signatures
from factloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from factloom.llm.text import mix_hash
from tests.comparison import assert_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    random_text,
    shingles,
    random_words,
)


def is_similar(left, right):
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection) >= 0.8


def brute_force_clusters(texts):
    """Return the smallest index in each text's cluster by comparing every pair that shares a shingle."""
    counts = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    labels = list(range(len(texts)))
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        low, high = sorted((labels[left], labels[right]))
        if low != high and is_similar(counts[left], counts[right]):
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate(words, seed, num_edits):
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        edited[rng.randrange(len(words))] = f"x{rng.random()}"
    return edited


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 300, [1] * 200 + [0] * 100),
        ([1], [4]),
        ([900, 1, 30], [100, 7, 30]),
        ([0.3, 2.5], [1.7, 2.0]),
        ([5, 0], [0, 5]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    weights = np.array([one, other], float)
    doc_ids, elements = np.nonzero(weights)
    first, second = compute_signatures(
        doc_ids, mix_hash(elements.astype(np.uint64)), weights[doc_ids, elements], 4000
    )
    assert np.mean(first == second) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", random_text(1, 4), "a b c d e " * 50, random_text(2, 3000)]
    batched = compute_signatures(*count_shingles(texts, 5), 125)
    assert batched.tolist() == [
        compute_signatures(*count_shingles([text], 5), 125)[0].tolist()
        for text in texts
    ]
    for text in (*texts, LONG_TEXT):
        assert sorted(count_shingles([text], 5)[2]) == sorted(shingles(text).values())


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(num_bands=8, band_width=1)],
    ids=["default", "crowded"],
)
def test_finds_all_duplicates_near_similarity_threshold(
    texts_frame, monkeypatch, likeness
):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 4)
    chain = [random_words(1, 150)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    variants = [
        make_near_duplicate(random_words(base_seed, 120), seed, 1 + seed % 3)
        for base_seed in (2, 3)
        for seed in range(50)
    ]
    with_passage = [
        random_words(4, 90) + random_words(100 + n, 4 + n) for n in range(40)
    ]
    boundary_cases = [
        random_words(5, 44),
        random_words(5, 36),
        random_words(6, 44),
        random_words(6, 35),
    ]
    repetitive = [random_words(7, 6) * count for count in (10, 11, 30)]
    texts = [
        " ".join(words)
        for words in (
            *chain,
            *variants,
            *with_passage,
            *boundary_cases,
            *repetitive,
            *chain[:3],
        )
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = near_duplicate_classes(texts_frame(texts), likeness=likeness).drop(
        "text_digest"
    )
    assert_rows(
        actual,
        [
            (n, label, expected.count(label), n == label)
            for n, label in enumerate(expected)
        ],
    )


def test_comparison_count_is_bounded_for_large_clusters_and_shared_passages(
    texts_frame, monkeypatch
):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    variants = [
        " ".join(make_near_duplicate(random_words(1, 200), seed, 1))
        for seed in range(1500)
    ]
    with_passage = [
        f"{random_text(2, 80)} {random_text(100 + n, 25)}" for n in range(1500)
    ]
    clusters = near_duplicate_classes(
        texts_frame([random_text(3)] * 1500 + variants + with_passage)
    )
    assert_rows(
        clusters.filter("is_first").groupBy("class_size").count(),
        [(1500, 2), (1, 1500)],
    )
    assert sum(pair_counts) < 8 * 3000


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    clusters = near_duplicate_classes(odd_docs).select(
        "doc_id", "class_id", "class_size"
    )
    blank_rows = [(doc_id, 4, 4) for doc_id in (None, 4, 5, 6)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (3, 3, None, 7, -8)]
    assert_rows(clusters, [(1, 1, 3), (1, 1, 3), (2, 1, 3), *blank_rows, *singletons])
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows(
        deduplicated.select(no_docs.columns),
        [EDGE_CASE_DOCUMENTS[index] for index in (0, 3, 4, 5, 7, 10, 11)],
    )
    assert_rows(drop_near_duplicates(no_docs), [])


def test_job_matches_brute_force_clusters(spark, medium_dir, stored):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in stored("documents")),
        strict=True,
    )
    labels = brute_force_clusters(texts)
    sizes = Counter(labels)
    expected = [
        (ids[n], ids[label], sizes[label], n == label) for n, label in enumerate(labels)
    ]
    assert_rows(jobs.near_duplicates(spark, medium_dir), expected)
