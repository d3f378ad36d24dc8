"""Tests for the dedup, upsert, ranking, run, session and pair operators against plain Python reference results."""

from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import count

from factloom.operators.dedup import (
    MAX_BROADCAST_HASHES,
    dedup_against,
    dedup_by_key,
    dedup_exact,
    find_duplicate_keys,
)
from factloom.operators.merge import upsert
from factloom.operators.pairs import add_reverse_edges, cooccurrences
from factloom.operators.ranking import rank_descending
from factloom.operators.runs import value_runs
from factloom.operators.sessions import sessionize
from tests.comparison import assert_rows
from tests.sample_data import jan

ROWS_WITH_DUPLICATES = [
    (1, None, 1),
    (1, "b", 2),
    (1, "B", None),
    (1, "B", 3),
    (1, "B", 3),
    (None, "", 1),
    (None, "", 1),
]


def test_dedup_by_key_keeps_min_row_regardless_of_input_order(frame):
    for rows in (ROWS_WITH_DUPLICATES, ROWS_WITH_DUPLICATES[::-1]):
        df = frame("key int, text string, number int", rows).repartition(3)
        assert_rows(dedup_by_key(df, ["key"]), [(1, "B", 3), (None, "", 1)])
        assert_rows(dedup_by_key(df, ["key"], ["number"]), [(1, 3), (None, 1)])
        assert_rows(
            dedup_by_key(df, ["key"], order_by=["number"]),
            [(1, "B", None), (None, "", 1)],
        )


def test_exact_duplicates_are_distinguished_from_conflicting_rows(frame):
    df = frame("key int, text string, number int", ROWS_WITH_DUPLICATES)
    assert_rows(dedup_exact(df), list(set(ROWS_WITH_DUPLICATES)))
    assert_rows(find_duplicate_keys(df, ["key"]), [(1, 5, 4), (None, 2, 1)])


@pytest.mark.parametrize(
    "num_rows", [len(ROWS_WITH_DUPLICATES) + 1, MAX_BROADCAST_HASHES + 1]
)
def test_dedup_against_drops_seen_rows_but_keeps_hash_collisions(frame, num_rows):
    schema = "key int, text string, number int"
    seen = [(1, "B", 3), (None, "", 1), (9, "", 9), (None, None, 7)]
    rows = [*ROWS_WITH_DUPLICATES, (7, None, None)]
    assert_rows(
        dedup_against(frame(schema, rows), frame(schema, seen), num_rows),
        list(set(rows) - set(seen)),
    )


def test_upsert_updates_only_listed_columns_for_matched_keys(frame):
    schema = "id int, a string, b string"
    target = frame(schema, [(1, "a", "b"), (2, None, None), (3, "a", None)])
    updates = frame(schema, [(1, None, "n"), (3, "n", "n"), (4, "n", "n")])
    assert_rows(
        upsert(target, updates, ["id"], ["a"]),
        [
            (1, None, "b", "updated"),
            (2, None, None, "kept"),
            (3, "n", None, "updated"),
            (4, "n", "n", "inserted"),
        ],
    )


def test_ties_share_a_rank_and_leave_a_gap(frame):
    scores = frame("season int, score double", [(1, 0.5), (1, 0.9), (1, 0.9), (2, 0.1)])
    ranked = rank_descending(scores, ["season"], "score", "rank")
    assert_rows(ranked, [(1, 0.5, 3), (1, 0.9, 1), (1, 0.9, 1), (2, 0.1, 1)])


@given(
    st.lists(
        st.tuples(
            st.integers(1, 2), st.integers(0, 20), st.sampled_from([None, 0, 0, 0, 1])
        ),
        min_size=25,
    )
)
@example([(1, day, 0) for day in range(20)])
def test_value_runs_matches_reference_for_normal_and_hot_keys(frame, history):
    rows = sorted(
        (key, jan(day), position, value)
        for position, (key, day, value) in enumerate(history)
    )
    expected = []
    for key, key_rows in groupby(rows, key=lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, key=lambda row: row[3])
        ]
        for run_number, (value, days) in enumerate(runs, start=1):
            next_run_start = runs[run_number][1][0] if run_number < len(runs) else None
            expected.append(
                (key, run_number, value, days[0], days[-1], len(days), next_run_start)
            )
    df = frame("key int, day date, position int, value int", rows)
    assert_rows(
        value_runs(df, ["key"], "value", "day", ["position"], hot_key_rows=12), expected
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.integers(-15, 15), st.integers(-1, 1)),
        min_size=20,
    )
)
@example(
    [(key, slot, 0) for key, step in ((1, 2), (2, 6)) for slot in range(-12, 13, step)]
)
def test_sessionize_matches_reference_for_normal_and_hot_keys(frame, hits):
    gap = timedelta(minutes=30)
    rows = [
        (key, datetime(1970, 1, 1) + slot * gap / 2 + timedelta(microseconds=jitter))
        for key, slot, jitter in hits
    ]
    expected = []
    for key, time in sorted(set(rows)):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    events = frame("key int, time timestamp_ntz", rows)
    assert_rows(
        sessionize(events, ["key"], "time", 30, {"events": count("*")}, hot_key_rows=9),
        expected,
    )


def test_cooccurrences_emits_each_pair_once_across_blocks(frame):
    groups = {"large": range(40), "small": range(3), "single": [5]}
    members = frame(
        "name string, id int",
        [(name, member) for name, ids in groups.items() for member in ids],
    )
    pairs = cooccurrences(members, ["name"], "id", block_size=6).select(
        "name", "subject.id", "object.id"
    )
    assert_rows(
        pairs,
        [(name, b, a) for name, ids in groups.items() for a, b in combinations(ids, 2)],
    )


def test_add_reverse_edges_swaps_only_listed_columns(frame):
    edges = frame("a int, weight int, b int", [(1, 9, 2)])
    assert_rows(add_reverse_edges(edges, ("a", "b")), [(1, 9, 2), (2, 9, 1)])
