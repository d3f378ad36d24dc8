"""Data quality checks for schemas, keys and value domains, since Parquet enforces none of them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    expr,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``. Drop extra columns and raise if any are missing."""
    if missing := set(schema.names) - set(df.columns):
        raise ValueError(f"missing columns: {', '.join(sorted(missing))}")
    return df.selectExpr(
        *(
            f"cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the keys that violate a primary key or check constraint, with ``violation`` and ``num_rows``.

    ``violation`` is ``null_key``, ``duplicate_key``, or the name of the first of the ``rules`` that the
    key's row fails.
    """
    rules = rules or {}
    rule_failures = (
        bool_or(~rule.eqNullSafe(True)).alias(name) for name, rule in rules.items()
    )
    violation = first_matching_label(
        {
            "null_key": any_null(keys),
            "duplicate_key": expr("num_rows > 1"),
            **{name: col(name) for name in rules},
        }
    )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("num_rows"), *rule_failures)
        .select(*keys, violation.alias("violation"), "num_rows")
        .filter("violation IS NOT NULL")
    )


def find_candidate_violation_hashes(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the ``key_hash`` of every key that ``find_key_violations`` may report. Only hashes are shuffled."""
    is_invalid = reduce(
        or_, (~rule.eqNullSafe(True) for rule in rules.values()), any_null(keys)
    )
    is_candidate = (count("*") > 1) | bool_or(is_invalid)
    return (
        df.groupBy(xxhash64(*keys).alias("key_hash"))
        .agg(is_candidate.alias("is_suspect"))
        .filter("is_suspect")
    )


def find_first_violation(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> Row | None:
    """Return one row of ``find_key_violations``, or None. Only keys with candidate hashes are compared exactly."""
    candidate_hashes = find_candidate_violation_hashes(df, keys, rules)
    if candidate_hashes.orderBy("key_hash").first() is None:
        return None
    candidate_rows = df.join(
        candidate_hashes, xxhash64(*keys) == col("key_hash"), "left_semi"
    )
    return find_key_violations(candidate_rows, keys, rules).orderBy("violation").first()


def count_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the values outside each column's domain in a single scan. Null is always a violation."""
    allowed = create_map(
        *(
            lit(part)
            for name, values in domains.items()
            for part in (name, list(values))
        )
    )
    return (
        df.unpivot([], list(domains), "column_name", "bad_value")
        .filter(
            ~array_contains(allowed[col("column_name")], col("bad_value")).eqNullSafe(
                True
            )
        )
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("num_rows"))
    )
