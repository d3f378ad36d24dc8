"""Example-based and property-based tests for snapshots, bitmaps, monthly arrays and activity maps."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from factloom import Period
from factloom.operators.activity import active_dates, activity_streaks
from factloom.operators.activity_maps import (
    build_activity_map,
    datelist_int,
    explode_activity_map,
)
from factloom.operators.bitmaps import (
    build_activity_bitmap,
    with_activity_flags,
    build_daily_bitmaps,
    describe_bitmap,
)
from factloom.operators.cumulative import cumulate_range, cumulate_step, explode_dates
from factloom.operators.reduced import (
    array_length_profile,
    patch_slots,
    reduce_months,
    reduce_step,
    sum_arrays,
    unpivot_array,
)
from tests.comparison import assert_rows, collect_sorted_rows
from tests.sample_data import jan

EVENTS_SCHEMA = "id int, day date"
SNAPSHOTS_SCHEMA = "id int, snapshot_date date, dates_active array<date>"
DAILY_SCHEMA = "id int, event_date date, hits bigint"
ARRAYS_SCHEMA = "id int, month_start date, hits array<double>"

FOUR_DAYS = Period(jan(1), jan(4))
VISITS = [
    (1, jan(1)),
    (1, jan(1)),
    (1, jan(2)),
    (1, jan(4)),
    (2, jan(3)),
    (None, jan(3)),
    (3, None),
]


def visits_between(first_day, last_day):
    return st.lists(
        st.tuples(st.integers(1, 4), st.integers(first_day, last_day).map(jan)),
        min_size=12,
    )


def days(*day_numbers):
    return [jan(day) for day in day_numbers]


def test_period_validation_split_and_month_length():
    with pytest.raises(ValueError, match="before its start"):
        Period(jan(2), jan(1))
    assert list(FOUR_DAYS.split(3)) == [Period(jan(1), jan(3)), Period(jan(4), jan(4))]
    assert Period.month_of(date(2024, 2, 10)).num_days == 29


def test_inactive_day_preserves_history_but_resets_streak(frame):
    events = frame(EVENTS_SCHEMA, VISITS)
    common_rows = [(1, jan(1), days(1)), (1, jan(2), days(2, 1)), (2, jan(3), days(3))]
    carried_forward = [
        (1, jan(3), days(2, 1)),
        (1, jan(4), days(4, 2, 1)),
        (2, jan(4), days(3)),
    ]
    assert_rows(
        cumulate_range(events, ["id"], "day", FOUR_DAYS), common_rows + carried_forward
    )
    assert_rows(
        activity_streaks(events, ["id"], "day"), [*common_rows, (1, jan(4), days(4))]
    )


def test_lookback_window_limits_date_lists(frame):
    snapshots = cumulate_range(
        frame(EVENTS_SCHEMA, VISITS), ["id"], "day", FOUR_DAYS, lookback_days=3
    )
    expected = [(1, jan(4), 1, jan(4)), (1, jan(4), 2, jan(2)), (2, jan(4), 1, jan(3))]
    assert_rows(explode_dates(snapshots, ["id"], as_of=jan(4)), expected)


@given(visits_between(0, 5))
def test_incremental_snapshots_match_backfill(frame, visits):
    events = frame(EVENTS_SCHEMA, visits)
    seed = [(1, jan(0), [jan(-3), None, jan(0)]), (2, jan(0), None), (9, jan(0), None)]
    previous, incremental_rows = seed, []
    for day in FOUR_DAYS.days():
        previous = collect_sorted_rows(
            cumulate_step(frame(SNAPSHOTS_SCHEMA, previous), events, ["id"], "day", day)
        )
        incremental_rows += previous
    assert_rows(
        cumulate_range(events, ["id"], "day", FOUR_DAYS, frame(SNAPSHOTS_SCHEMA, seed)),
        incremental_rows,
    )


def test_active_dates_supports_full_date_range(frame):
    dates = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        *days(*range(130)),
        date(9999, 12, 31),
    ]
    assert_rows(
        active_dates(frame(EVENTS_SCHEMA, [(1, day) for day in dates]), ["id"], "day"),
        [(1, dates[::-1])],
    )


@given(visits_between(-40, 110), st.integers(1, 32))
@example([(1, jan(day)) for day in range(-40, 110)], 32)
@example([(1, jan(-30)), (2, jan(-29)), (3, jan(100)), (4, jan(101))], 31)
def test_daily_bitmaps_encode_activity_within_window(frame, visits, window_days):
    period = Period(jan(1), jan(100))
    expected = Counter()
    for entity, day in set(visits):
        for snapshot_date in period.days():
            if 0 <= (age := (snapshot_date - day).days) < window_days:
                expected[entity, snapshot_date] += 2 ** (31 - age)
    bitmaps = build_daily_bitmaps(
        frame(EVENTS_SCHEMA, visits), ["id"], "day", period, window_days
    )
    assert_rows(bitmaps, [(*key, bits) for key, bits in expected.items()])


@pytest.mark.parametrize(
    ("top_bit", "expected"),
    [
        (31, [(1, 2952790016, "1011", 3, True), (2, 1073741824, "0100", 1, False)]),
        (32, [(1, 5905580032, "0110", 2, False), (2, 2147483648, "1000", 1, True)]),
    ],
)
def test_top_bit_controls_whether_snapshot_date_is_counted(frame, top_bit, expected):
    snapshots = frame(
        SNAPSHOTS_SCHEMA, [(1, jan(4), days(4, 2, 1)), (2, jan(4), days(3))]
    )
    flags = with_activity_flags(
        describe_bitmap(build_activity_bitmap(snapshots, top_bit=top_bit))
    )
    actual = flags.selectExpr(
        "id",
        "total_int_value",
        "left(total_bit_value, 4)",
        "combined_bits_count",
        "daily_active",
    )
    assert_rows(actual, expected)


@given(visits_between(30, 33))
def test_incremental_array_load_is_idempotent_and_matches_full_load(frame, visits):
    daily = [(*key, hits) for key, hits in Counter(visits).items()]
    stored = []
    for day in days(30, 31, 32, 33, 33):
        batch = frame(DAILY_SCHEMA, [row for row in daily if row[1] == day])
        stored = collect_sorted_rows(
            reduce_step(frame(ARRAYS_SCHEMA, stored), batch, ["id"], day)
        )
    full_load = reduce_months(frame(DAILY_SCHEMA, daily), ["id"], jan(33))
    assert_rows(full_load, stored)
    unpivoted = (
        unpivot_array(full_load, "hits", "value")
        .filter("value > 0")
        .selectExpr("id", "daily_date", "bigint(value)")
    )
    assert_rows(unpivoted, daily)


def test_reload_overwrites_day_while_patch_upserts(frame):
    stored = frame(
        ARRAYS_SCHEMA, [(1, jan(1), [1.0, 2.0, 3.0]), (2, jan(1), [4.0, 5.0, 6.0])]
    )
    daily = frame(DAILY_SCHEMA, [(2, jan(2), 9), (3, jan(2), 7)])
    changed = [(2, jan(1), [4.0, 9.0, 6.0]), (3, jan(1), [0.0, 7.0, 0.0])]
    assert_rows(patch_slots(stored, daily, ["id"], jan(3)), changed)
    reloaded = reduce_step(
        stored, daily, ["id"], jan(3), reloaded=Period(jan(2), jan(2))
    )
    assert_rows(reloaded, [(1, jan(1), [1.0, 0.0, 3.0]), *changed])


def test_arrays_handle_leap_day_and_counts_beyond_float32_precision(frame):
    february, hits = date(2024, 2, 1), 2**24 + 1
    arrays = reduce_months(
        frame(DAILY_SCHEMA, [(1, date(2024, 2, 29), hits)]), ["id"], date(2024, 3, 5)
    )
    assert_rows(
        sum_arrays(arrays, [], "hits"), [(february, 1, [0.0] * 28 + [float(hits)])]
    )


def test_array_length_profile_reports_mismatched_lengths(frame):
    df = frame(
        "a array<int>, b array<int>",
        [([1], [1]), ([2], [2]), ([1], []), (None, [None])],
    )
    assert_rows(
        array_length_profile(df, [], a_length="a", b_length="b"),
        [(1, 1, 2), (1, 0, 1), (None, 1, 1)],
    )


def test_activity_maps(frame):
    non_null_rows = [(1, "b", days(2)), (1, "a", days(1, 33))]
    activity = frame(
        "id int, browser string, dates_active array<date>",
        [*non_null_rows, (1, None, days(2, 3))],
    )
    maps = build_activity_map(activity, ["id"], "browser")
    assert_rows(explode_activity_map(maps, ["id"], "browser"), non_null_rows)
    assert datelist_int(maps).first().activity == {
        "a": [20230101, 20230202],
        "b": [20230102],
    }
    labelled = build_activity_map(activity, ["id"], "browser", null_label="b")
    assert labelled.first().activity == {"a": days(1, 33), "b": days(2, 3)}
