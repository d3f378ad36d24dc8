"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    floor,
    least,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    try_divide,
    unhex,
    xxhash64,
)

from factloom.operators.ranking import with_exclusive_prefix_sums
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize

_SAMPLE_BUCKETS = 256


def sanitize_text(column: Column | str) -> Column:
    """Prepare text for the corpus operators: convert null to an empty string and replace invalid UTF-8 bytes."""
    return coalesce(make_valid_utf8(column), lit(""))


def digest_of(text: Column | str) -> Column:
    """Return a 16-byte digest of the text, so rows can be grouped without shuffling the full text."""
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number strictly between 0 and 1 that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``result_columns``, replacing any of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def sample_per_label(
    df: DataFrame, label: str, key: str, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct rows per label by a hash of ``key``, and add a 1-based ``rank``.

    Labels must not be null. Keys are counted per label first, so little more than the sample is shuffled.
    """
    rate = least(
        try_divide(lit(1.1 * max_per_label + 100), approx_count_distinct(key, 0.02)),
        lit(1.0),
    )
    rates_df = materialize(df.groupBy(label).agg(rate.alias("_rate")), "sample-rates")
    hashed_df = join_lookup(df, rates_df, [label]).withColumn(
        "_draw", uniform_hash(key)
    )
    candidates_df = materialize(
        hashed_df.filter("_draw < _rate").distinct(), "sample-candidates"
    )
    bucket = floor(col("_draw") / col("_rate") * _SAMPLE_BUCKETS)
    ranked_df = with_exclusive_prefix_sums(
        candidates_df, [label], bucket, ["_draw"], _earlier=lit(1)
    )
    return ranked_df.filter(col("_earlier") < max_per_label).select(
        *df.columns, (col("_earlier") + 1).alias("rank")
    )
