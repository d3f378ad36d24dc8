"""Expressions for JSON string columns, such as graph properties and activity maps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    concat,
    element_at,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from factloom.functions.text import parse_date

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def json_object(*fields: Column | str) -> Column:
    """Serialize columns to a compact JSON object keyed by column name, preserving order and nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_field(text: Column | str, name: str, data_type: str) -> Column:
    """Extract a field from a JSON object. Return null if it is missing, null or of another type."""
    return from_json(text, f"struct<`{name}`: {data_type}>").getField(name)


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is exactly one well-formed JSON object; false for null.

    Spark stops parsing after the first value and would accept ``{} junk``. The text is therefore parsed
    twice, as the only element of an array and as the value of a field: no trailing content is valid
    in both contexts.
    """
    in_array = from_json(
        concat(lit("["), text, lit("]")), "array<struct<>>", _STANDARD_JSON
    )
    in_field = from_json(
        concat(lit('{"v":'), text, lit("}")), "map<string,struct<>>", _STANDARD_JSON
    )
    return array_size(in_array).eqNullSafe(1) & in_field["v"].isNotNull()


def parse_date_list_entries(text: Column | str) -> Column:
    """Parse a JSON object into an array of (``key``, ``dates``) structs. Return null for any other input.

    ``dates`` is null if the value is not an array, and elements that are not valid dates become null. Values
    are first parsed as strings, which makes an array indistinguishable from a string containing a serialized
    array. Every string literal is therefore prefixed with an underscore so it cannot be parsed as an array.
    """
    prefixed = regexp_replace(text, _STRING_LITERAL, '"_$1"')

    def strip_prefix(string: Column) -> Column:
        return substr(string, lit(2))

    def parse_entry(entry: Column) -> Column:
        dates = transform(
            from_json(entry["value"], "array<string>"),
            lambda day: parse_date(strip_prefix(day)),
        )
        return struct(strip_prefix(entry["key"]).alias("key"), dates.alias("dates"))

    return when(
        is_json_object(text),
        transform(map_entries(from_json(prefixed, "map<string,string>")), parse_entry),
    )


def keep_last_entry_per_key(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence as JSON parsers do."""
    reversed_keys = reverse(entries["key"])
    return transform(
        array_distinct(entries["key"]),
        lambda key: element_at(
            entries, -array_position(reversed_keys, key).cast("int")
        ),
    )
