"""Tests that chunked tokenization gives exactly the same token counts as tokenizing the full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factloom.llm import jobs, token_counts
from factloom.llm.encoders import load_encoder
from factloom.llm.token_counts import count_tokens
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, random_text

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# Synthetic fragments whose tokenization depends on the surrounding context.
FRAGMENTS = [
    " ",
    " ",
    " ",
    "   ",
    "\n",
    "\n\n ",
    "\t",
    " ",
    "\x1c",
    "'ll",
    "'s",
    "'",
    "<|endoftext|>",
    "<|endof",
    "</s>",
    "word",
    "Token",
    "é",
    "😀",
    "漢字",
    "123456",
    "...",
    "aaaa",
]


def random_fragment_text(seed, num_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=num_fragments))


def make_reference_counter(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(texts_frame, vocabulary, name):
    texts = [random_fragment_text(seed, 40 * seed) for seed in range(80)]
    counts = count_tokens(
        texts_frame(texts), vocabulary(name), chunk_chars=131, overlap=110
    )
    reference_counter = make_reference_counter(vocabulary(name))
    assert_rows(
        counts,
        [
            (doc_id, len(text.encode()), reference_counter(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_cached_word_counts_match_full_text_counts(spark, vocabulary):
    texts = [random_fragment_text(seed, seed % 30) for seed in range(3000)]
    path = vocabulary(BYTE_LEVEL_TOKENIZER)
    encoder = load_encoder(spark.sparkContext, path)
    assert encoder.count(texts) == list(map(make_reference_counter(path), texts))
    for text in texts:
        (count, words), (full_count, all_words) = (
            encoder.encode(text, middle) for middle in (range(9, 50), range(0))
        )
        actual, expected = set(zip(*words, strict=True)), set(
            zip(*all_words, strict=True)
        )
        assert (
            count == full_count
            and {word for word in expected if not 9 <= word[0] <= 50}
            <= actual
            <= expected
        )


def test_overlap_grows_until_it_spans_long_word(texts_frame, vocabulary, monkeypatch):
    overlaps = []
    original_encode_chunks = token_counts._encode_chunks

    def encode_chunks_spy(texts, encoder, chunk_chars, overlap):
        overlaps.append(overlap)
        return original_encode_chunks(texts, encoder, chunk_chars, overlap)

    monkeypatch.setattr(token_counts, "_encode_chunks", encode_chunks_spy)
    texts = [
        f"{random_text(1, 300)} {'ab' * 90} {random_text(2, 300)}",
        "a" * 1500,
        " " * 1500 + "x",
    ]
    counts = count_tokens(
        texts_frame(texts),
        vocabulary(BYTE_LEVEL_TOKENIZER),
        chunk_chars=100,
        overlap=64,
    )
    assert_rows(
        counts.drop("n_bytes"),
        list(
            enumerate(
                map(make_reference_counter(vocabulary(BYTE_LEVEL_TOKENIZER)), texts)
            )
        ),
    )
    assert overlaps == [64, 256, 1024]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    reference_counter = make_reference_counter(vocabulary(BYTE_LEVEL_TOKENIZER))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        count_tokens(
            odd_docs, vocabulary(BYTE_LEVEL_TOKENIZER), chunk_chars=256, overlap=128
        ),
        expected,
    )
    assert_rows(count_tokens(no_docs, vocabulary(BYTE_LEVEL_TOKENIZER)), [])


def test_job_counts_tokens_for_every_document(spark, medium_dir, stored, vocabulary):
    reference_counter = make_reference_counter(vocabulary(BYTE_LEVEL_TOKENIZER))
    expected = [
        (row["doc_id"], len(row["text"].encode()), reference_counter(row["text"]))
        for row in stored("documents")
    ]
    assert_rows(
        jobs.token_counts(spark, medium_dir), [(*row, row[2] > 512) for row in expected]
    )
