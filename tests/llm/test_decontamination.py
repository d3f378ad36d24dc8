"""Tests that the q-gram filter finds every match a full alignment does. Benchmark items and edits are synthetic."""

import random

import numpy as np
import pytest

from factloom.llm import jobs, qgram_filter
from factloom.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from factloom.llm.qgram_filter import PassageIndex, normalised
from factloom.llm.text import BLOCK_BYTES, BLOCK_ROWS
from tests.comparison import assert_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, SYLLABLES, random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP matrix."""
    characters = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        candidate_costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (characters != character), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(candidate_costs - columns) + columns
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    edit_types = rng.choice(["i", "d", "s", "ids"])
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[pos : pos + (edit_type != "i")] = [] if edit_type == "d" else ["x"]
    return "".join(chars)


@pytest.mark.parametrize(
    ("syllables", "hits_at_once"), [(SYLLABLES, 1 << 21), (SYLLABLES[:3], 500)]
)
def test_qgram_filter_with_banded_alignment_matches_full_alignment(
    monkeypatch, syllables, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    passages = [
        random_text(n, 40, syllables)[:length].strip()
        for n, length in enumerate((80, 80, 61, 40))
    ]
    leaks = [apply_random_edits(rng.choice(passages), n % 13, rng) for n in range(250)]
    texts = [
        f"{random_text(n + 9, n % 4 * 6, syllables)} {leak} {random_text(n + 999, n % 3, syllables)}"
        for n, leak in enumerate(leaks)
    ]
    actual = {}
    for match in PassageIndex(passages, LeakRule()).matches(texts):
        actual[match.text, match.item] = min(
            match.edits, actual.get((match.text, match.item), 99)
        )
    expected = {
        (text_idx, item_idx): edits
        for text_idx, text in enumerate(texts)
        for item_idx, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, normalised(text) + " "))
        <= len(passage) // 10
    }
    assert actual == expected and 100 < len(expected) < 250


@pytest.mark.parametrize(
    ("syllables", "at_once"), [(SYLLABLES, 1 << 12), (SYLLABLES[:3], 500)]
)
def test_finds_passages_at_every_offset_of_long_item(monkeypatch, syllables, at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_filter, "_BANDS_AT_ONCE", at_once)
    rng = random.Random(1)
    items = [
        random_text(n, 60, syllables)[:length].strip()
        for n, length in enumerate((131, 97, 83))
    ]
    passages = [
        (item_idx, item[pos : pos + 80])
        for item_idx, item in enumerate(items)
        for pos in range(len(item) - 79)
    ]
    # Corrupt the passages with edit counts both below and above the edit distance threshold.
    leaks = [
        apply_random_edits(rng.choice(passages)[1], 6 + n % 5, rng) for n in range(40)
    ]
    texts = [
        f"{random_text(n + 9, n % 3, syllables)} {leak} {random_text(n + 99, n % 2)}"
        for n, leak in enumerate(leaks)
    ]
    actual, expected = {}, {}
    for match in PassageIndex(items, LeakRule()).matches(texts):
        actual[match.text, match.item] = min(
            match.edits, actual.get((match.text, match.item), 99)
        )
    for text_idx, text in enumerate(texts):
        for item_idx, passage in passages:
            if (edits := substring_edit_distance(passage, normalised(text) + " ")) <= 8:
                expected[text_idx, item_idx] = min(
                    edits, expected.get((text_idx, item_idx), 99)
                )
    assert actual == expected and 20 < len(expected) < 40


@pytest.mark.parametrize("chars_per_block", [500_000, 250])
def test_span_offsets_refer_to_original_text(frame, texts_frame, chars_per_block):
    items = [random_text(seed, 40) for seed in (11, 12, 13)]
    reformatted = items[1].upper().replace(" ", " ,\n")
    with_typos = "".join(
        "x" if pos % 20 == 10 else char for pos, char in enumerate(items[2])
    )
    texts = [
        f"😀 {items[0]}. {random_text(20)} {reformatted}!",
        with_typos,
        f"{random_text(21)} {items[0][:50]} {random_text(22)}",
        random_text(23),
    ]
    benchmark = frame(BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(
        texts_frame(texts), benchmark, chars_per_block=chars_per_block
    ).collect()
    actual = sorted(
        (row.doc_id, row.item_id, texts[row.doc_id][row.start : row.end], row.edits)
        for row in leaks
    )
    assert actual == [
        (0, 0, items[0], 0),
        (0, 1, reformatted, 0),
        (1, 2, with_typos, 4),
    ]


@pytest.mark.parametrize(("blocks_per_scan", "num_scans"), [(64, 1), (4, 2)])
def test_processes_multiple_benchmark_blocks_per_scan(
    frame, texts_frame, blocks_per_scan, num_scans
):
    items = [random_text(seed, 40)[:99] + "a" for seed in range(100, 124)]
    docs = texts_frame(
        [LONG_TEXT, *(f"{random_text(n + 200)} {item}" for n, item in enumerate(items))]
    )
    benchmark = frame(BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(
        docs, benchmark, chars_per_block=300, blocks_per_scan=blocks_per_scan
    )
    assert_rows(
        leaks.select("doc_id", "item_id"), [(n + 1, n) for n in range(len(items))]
    )
    assert len({path.rpartition("/")[0] for path in leaks.inputFiles()}) == num_scans


def test_finds_leak_across_chunks_but_not_across_documents():
    passage = random_text(7, 30)[:80].strip()
    index = PassageIndex([passage], LeakRule())
    start = BLOCK_BYTES + BLOCK_ROWS - 40
    matches = index.matches([f"{LONG_TEXT[: start - 1]} {passage} {LONG_TEXT}"])
    assert {(match.start, match.end) for match in matches if not match.edits} == {
        (start, start + len(passage))
    }
    assert not list(index.matches([passage[:40], passage[40:]]))


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        LeakRule(q=10, error_rate=0.1)


def test_handles_edge_cases_and_empty_input(frame, odd_docs, no_docs):
    items = [
        (1, random_text(2, 20)),
        (1, random_text(2, 20)),
        (None, random_text(5, 9)),
        (3, random_text(4, 30)),
        (4, LONG_TEXT[-200:]),
    ]
    benchmark = frame(BENCHMARK_SCHEMA, [*items, (5, None), (6, ""), (7, "12 + 34")])
    leaks = find_leaks(odd_docs, benchmark).select("doc_id", "item_id")
    assert_rows(leaks, [(1, 1), (1, 1), (2, 1), (None, None), (3, 3), (-8, 4)])
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert_rows(
        clean_docs.select(no_docs.columns),
        [EDGE_CASE_DOCUMENTS[3], *EDGE_CASE_DOCUMENTS[6:11]],
    )
    assert drop_contaminated(odd_docs, frame(BENCHMARK_SCHEMA, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert_rows(drop_contaminated(no_docs, benchmark), [])


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir, stored):
    items = [row["text"].upper() for row in stored("benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"].upper() for item in items))
        for row in stored("documents")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows(
        jobs.benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )
