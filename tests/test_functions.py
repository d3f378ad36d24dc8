"""Tests for the column expressions. The malformed input strings are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from factloom.functions.bits import (
    is_active_within,
    to_bit_string,
    mask_bits_by_age,
    pack_dates,
)
from factloom.functions.dates import (
    ntz_epoch_seconds,
    date_key,
    days_in_month,
    week_start,
)
from factloom.functions.json_text import is_json_object, json_field, json_object
from factloom.functions.text import (
    contains_text,
    parse_date,
    parse_digits,
    parse_minutes,
    parse_timestamp,
)
from tests.sample_data import jan


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression on column ``x`` against ``(input, expected)`` pairs."""

    def assert_cases(expression, data_type, cases):
        rows = (
            frame(f"x {data_type}", [(value,) for value, _ in cases])
            .select("x", expression)
            .collect()
        )
        assert [tuple(row) for row in rows] == cases

    return assert_cases


def test_parse_minutes_accepts_mm_ss_or_plain_number(check):
    valid_cases = [
        ("30:30", 30.5),
        ("7", 7.0),
        (" 12.000000:15 ", 12.25),
        ("9:60", 10.0),
        ("0:7.5", 0.125),
    ]
    invalid = [None, "", "n/a", "5:", ":5", "1:2:3", "-1", "1e1", "7\n", "٧", "1 :2"]
    check(
        parse_minutes("x"), "string", valid_cases + [(text, None) for text in invalid]
    )


def test_contains_text_is_case_sensitive_and_never_null(check):
    check(
        contains_text("x", "DNP"),
        "string",
        [("a DNP b", True), ("dnp", False), ("", False), (None, False)],
    )


def test_parse_digits_rejects_overflow_and_non_digits(check):
    cases = [
        ("007", 7),
        (str(2**63 - 1), 2**63 - 1),
        (str(2**63), None),
        ("+1", None),
        ("1.0", None),
        ("", None),
    ]
    check(parse_digits(col("x"), 19, "bigint"), "string", cases)


def test_parse_date_requires_valid_yyyy_mm_dd(check):
    invalid = [
        "2023-02-29",
        "2023-1-1",
        "2023-01",
        "0000-01-01",
        "2023-01-01 ",
        "2023-01-01T00:00:00",
    ]
    check(
        parse_date(col("x")),
        "string",
        [("2024-02-29", date(2024, 2, 29))] + [(text, None) for text in invalid],
    )


def test_parse_timestamp_requires_valid_time_without_timezone(check):
    invalid = [
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-01-01 00:00",
        "2023-01-01 00:00:00+01:00",
    ]
    dst_gap_case = ("2023-03-12T02:30:00.25", datetime(2023, 3, 12, 2, 30, 0, 250_000))
    check(
        parse_timestamp(col("x")),
        "string",
        [dst_gap_case] + [(text, None) for text in invalid],
    )


def test_is_json_object_requires_single_well_formed_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"v": "}]"}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    trailing_content = ["{} x", "{}{}", "{},{}", "{}]", "{}}", '{},"w":{}']
    check(
        is_json_object("x"),
        "string",
        [(text, text in valid) for text in valid + invalid + trailing_content],
    )


def test_json_object_preserves_nulls_and_uses_minimal_escaping(check):
    check(
        json_object("x"),
        "string",
        [(None, '{"x":null}'), ('é/🐦"\\\n', '{"x":"é/🐦\\"\\\\\\n"}')],
    )


def test_json_field_distinguishes_null_from_quoted_null(check):
    cases = [
        ('{"a":"null"}', "null"),
        ('{"a":null}', None),
        ('{"b":"1"}', None),
        ('{"a":""}', ""),
    ]
    check(json_field("x", "a", "string"), "string", cases)


def test_calendar_expressions(check):
    leap_day = date(2024, 2, 29)
    check(date_key("x"), "date", [(leap_day, 20240229), (date(2022, 12, 31), 20221231)])
    check(days_in_month("x"), "date", [(leap_day, 29), (date(2023, 2, 1), 28)])
    check(
        week_start("x"), "date", [(jan(1), jan(1)), (jan(7), jan(1)), (jan(8), jan(8))]
    )


def test_ntz_epoch_seconds_ignores_dst(check):
    times = [datetime(2023, 3, 12, hour) for hour in (1, 2, 3)] + [
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.max,
    ]
    cases = [
        (time, (time - datetime(1970, 1, 1)) // timedelta(seconds=1)) for time in times
    ]
    check(ntz_epoch_seconds(col("x")), "timestamp_ntz", cases)


def test_pack_dates_ignores_order_duplicates_nulls_and_out_of_range_dates(check):
    cases = [
        ([jan(30)], 2**30),
        ([jan(1), jan(31), jan(31), None], 2**31 + 2),
        ([jan(0), jan(32), jan(-33)], 0),
        ([], 0),
        (None, 0),
    ]
    check(pack_dates("x", lit(jan(31)), 31), "array<date>", cases)


def test_bitmask_boundaries(check):
    check(
        is_active_within(col("x"), 7),
        "bigint",
        [(2 ** (31 - 6), True), (2 ** (31 - 7), False)],
    )
    check(
        to_bit_string(col("x")),
        "bigint",
        [(2**30, "01" + "0" * 30), (2**32 + 1, "0" * 31 + "1")],
    )
    with pytest.raises(ValueError, match="ages"):
        mask_bits_by_age(col("x"), 16, 32)
