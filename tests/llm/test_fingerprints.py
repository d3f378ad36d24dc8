"""Tests that MinHash fingerprints give unbiased Jaccard similarity estimates for long and very short texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, replace, upper

from factloom.llm import jobs
from factloom.llm.fingerprints import OnePermutationMinHash, to_hex
from tests.comparison import assert_rows
from tests.llm.samples import random_text, shingles, random_words


def jaccard(text_a, text_b):
    shingles_a = shingles(text_a).keys()
    shingles_b = shingles(text_b).keys()
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimation_errors(frame, minhash, pairs):
    pairs_df = frame("one string, other string", pairs)
    estimates_df = pairs_df.select(
        "*",
        minhash.similarity(minhash.fingerprint("one"), minhash.fingerprint("other")),
    )
    return np.array(
        [
            estimate - jaccard(text_a, text_b)
            for text_a, text_b, estimate in estimates_df.collect()
        ]
    )


@pytest.mark.parametrize(
    ("num_words", "bits"), [(9, 4), (40, 4), (1500, 4), (200, 1), (200, 16)]
)
def test_similarity_estimates_are_unbiased(frame, num_words, bits):
    num_shared = num_words * 3 // 4
    pairs = [
        (
            random_text(n, num_words),
            " ".join(
                random_words(n, num_shared)
                + random_words(n + 999, num_words - num_shared)
            ),
        )
        for n in range(80)
    ]
    errors = estimation_errors(frame, OnePermutationMinHash(bits=bits), pairs)
    assert abs(errors.mean()) < 0.02
    assert errors.std() < (0.08 if bits == 1 else 0.045)


def test_unrelated_single_shingle_texts_have_low_similarity(frame):
    assert (
        estimation_errors(
            frame, OnePermutationMinHash(), [(f"a{n}", f"b{n}") for n in range(200)]
        ).max()
        < 0.08
    )


def test_non_empty_bin_stores_low_bits_of_min_hash(texts_frame):
    minhash = OnePermutationMinHash(num_bins=16)
    columns = minhash._shingle_hashes("text"), to_hex(minhash.fingerprint("text"))
    hashes, fingerprint_hex = (
        texts_frame([random_text(1, 500)]).select(*columns).first()
    )
    min_hashes = [
        min(value for value in hashes if value >> 58 == bin_idx)
        for bin_idx in range(16)
    ]
    assert fingerprint_hex == "".join(f"{value >> 1 & 15:x}" for value in min_hashes)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprint = to_hex(OnePermutationMinHash().fingerprint("text"))
    reformatted_docs = odd_docs.withColumn(
        "text", upper(replace("text", lit(" "), lit(" \n")))
    )
    rows = odd_docs.union(reformatted_docs).select("text", fingerprint).collect()
    distinct_pairs = {(frozenset(shingles(text)), value) for text, value in rows}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len(set(dict(distinct_pairs).values()))
        == 7
    )
    assert {len(value) for _, value in distinct_pairs} == {256}
    assert_rows(no_docs.select(fingerprint), [])


def test_query_plan_has_no_python_udf_or_shuffle(spark, medium_dir, capsys):
    jobs.document_fingerprints(spark, medium_dir).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        OnePermutationMinHash(num_bins=100)
