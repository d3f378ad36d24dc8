"""Parse, validate and load text exports of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, struct, trim
from pyspark.sql.types import StructType

from factloom.concurrency import run_concurrently
from factloom.functions.text import parse_digits, parse_timestamp
from factloom.operators.quality import all_matching_labels, conform_to_schema
from factloom.scratch import materialize
from factloom.sources import Table, TableSpec, Warehouse, check_source, read_source
from factloom.sources.inputs import SOURCE_SCHEMAS

# Line numbers are only unique within an export, so the export name is part of the key.
IMPORTED_EVENTS = TableSpec(
    name="imported_events",
    schema=(
        "export_name string, line_id bigint, user_id decimal(20,0), device_id bigint, host string, url string, "
        "event_time timestamp_ntz"
    ),
    key=("export_name", "line_id"),
    partition_by="export_name",
)
REJECTED_IMPORTS = TableSpec(
    name="rejected_imports",
    schema=f"export_name string, {SOURCE_SCHEMAS['event_imports']}, bad_columns array<string>",
    key=("export_name", "line_id"),
    partition_by="export_name",
)

_PARSERS = {
    "user_id": lambda text: parse_digits(text, 20, "decimal(20,0)"),
    "device_id": lambda text: parse_digits(text, 19, "bigint"),
    "event_time": parse_timestamp,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into typed columns, keeping the raw text in ``original``.

    Unparseable values become null. ``bad_columns`` lists the non-blank columns that failed to parse, and
    ``accepted`` is true when that list is empty. Columns are resolved by name; a missing column raises an error.
    """
    conformed = conform_to_schema(
        lines, StructType.fromDDL(SOURCE_SCHEMAS["event_imports"])
    )
    parse_failures = {
        name: (trim(f"original.{name}") != "") & isnull(name) for name in _PARSERS
    }
    return (
        conformed.withColumn("original", struct(*_PARSERS))
        .withColumns({name: parse(trim(name)) for name, parse in _PARSERS.items()})
        .withColumn("bad_columns", all_matching_labels(parse_failures))
        .selectExpr(
            *conformed.columns,
            "size(bad_columns) = 0 AS accepted",
            "bad_columns",
            "original",
        )
    )


def _append_new_lines(table: Table, lines: DataFrame, export_name: str) -> None:
    if export_name in table.partitions():
        lines = lines.join(table.read([export_name]), "line_id", "left_anti")
    table.append(lines.withColumn("export_name", lit(export_name)))


def event_imports_conform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_name: str = "event_imports",
) -> DataFrame:
    """Parse and load an export, returning each line with its validation result.

    Accepted lines are appended to imported_events. Rejected lines are appended to rejected_imports with
    their original text. Lines already in the target table for this export are skipped.
    """
    check_source(spark, data_dir, "event_imports")
    lines = materialize(
        parse_lines(read_source(spark, data_dir, "event_imports")), "parsed-lines"
    )
    rejected = lines.filter("NOT accepted").select(
        "line_id", "host", "url", "original.*", "bad_columns"
    )
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: _append_new_lines(
            warehouse.table(IMPORTED_EVENTS), lines.filter("accepted"), export_name
        ),
        lambda: _append_new_lines(
            warehouse.table(REJECTED_IMPORTS), rejected, export_name
        ),
    )
    return lines.drop("original")
