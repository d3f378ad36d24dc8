"""Strict parsers for string columns. Each returns null for malformed input.

Spark's built-in casts are lenient (they accept ``1e3`` as an id and ``2023-01`` as a date), so the format
is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    split_part,
    trim,
    when,
    zeroifnull,
)

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def contains_text(text: Column | str, substring: str) -> Column:
    """Return whether the text contains ``substring`` (case-sensitive); false for null."""
    return coalesce(contains(text, lit(substring)), lit(False))


def parse_minutes(text: Column | str) -> Column:
    """Parse ``M:S`` or ``M`` into minutes as a double, ignoring leading and trailing spaces."""
    trimmed = trim(text)
    minutes, seconds = (
        split_part(trimmed, lit(":"), lit(part)).try_cast("double") for part in (1, 2)
    )
    return when(
        _matches(trimmed, f"{_NUMBER}(?::{_NUMBER})?"),
        minutes + zeroifnull(seconds) / 60,
    )


def parse_digits(text: Column, max_digits: int, data_type: str) -> Column:
    """Parse an unsigned integer of at most ``max_digits`` ASCII digits that fits in ``data_type``."""
    return when(_matches(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return when(_matches(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date, a space or T, and HH:MM:SS with up to six fractional digits as a TIMESTAMP_NTZ."""
    return when(_matches(text, f"{_DATE}[ T]{_TIME}"), text.try_cast("timestamp_ntz"))
