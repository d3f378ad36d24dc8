"""Validate and apply staged vertices and edges submitted by external editors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from factloom.functions.json_text import is_json_object
from factloom.operators.dedup import dedup_exact
from factloom.operators.graph.properties import EDGE_KEY, OBJECT, SUBJECT, VERTEX_KEY
from factloom.operators.merge import upsert
from factloom.operators.quality import (
    any_null,
    count_domain_violations,
    first_matching_label,
)
from factloom.operators.skew import join_lookup
from factloom.plans.graph.model import (
    EDGES,
    VERTEX_TYPES,
    VERTICES,
    all_vertices,
    read_graph_sources,
)
from factloom.scratch import materialize, release
from factloom.sources import TableSpec, Warehouse, read_source
from factloom.sources.inputs import SOURCE_SCHEMAS

ACCEPTED_EDGES = TableSpec(
    "accepted_edges", SOURCE_SCHEMAS["staged_edges"], EDGE_KEY, domains=EDGES.domains
)
REJECTED_EDGES = TableSpec(
    "rejected_edges", f"{SOURCE_SCHEMAS['staged_edges']}, verdict string"
)
REJECTED_VERTICES = TableSpec(
    "rejected_vertices", f"{SOURCE_SCHEMAS['staged_vertices']}, reason string"
)


def _has_invalid_json() -> Column:
    return isnotnull("properties_json") & ~is_json_object("properties_json")


def _flag_duplicate_keys(
    df: DataFrame, reference_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Add a ``repeated`` column that is true for rows whose key occurs more than once in ``reference_df``."""
    duplicate_keys = (
        reference_df.groupBy(*key)
        .agg(expr("count(*) > 1 AS repeated"))
        .filter("repeated")
    )
    return join_lookup(df, duplicate_keys, key, "left")


def validate_edges(staged: DataFrame, vertices: DataFrame) -> DataFrame:
    """Deduplicate staged edges and add a ``verdict`` column with the first failed check, or ``ok``."""
    edges = dedup_exact(staged)
    edges = _flag_duplicate_keys(edges, edges, EDGE_KEY)
    vertex_keys = vertices.select(*VERTEX_KEY, lit(True))
    for join_key, flag in ((SUBJECT, "has_subject"), (OBJECT, "has_object")):
        edges = join_lookup(edges, vertex_keys.toDF(*join_key, flag), join_key, "left")
    checks = {
        "null_key": any_null(EDGE_KEY),
        "bad_type": ~least(
            *(col(name).isin(*values) for name, values in EDGES.domains.items())
        ),
        "bad_json": _has_invalid_json(),
        "duplicate_key": col("repeated"),
        "missing_subject": isnull("has_subject"),
        "missing_object": isnull("has_object"),
    }
    return edges.select(
        *staged.columns, first_matching_label(checks, default="ok").alias("verdict")
    )


def validate_vertices(staged: DataFrame) -> DataFrame:
    """Deduplicate staged vertices and add a rejection ``reason`` column, which is null for valid rows.

    Otherwise valid rows that share a key are all rejected, since there is no way to tell which is correct.
    """
    key = ("vertex_identifier", "vertex_type")
    checks = {
        "null_key": any_null(key),
        "bad_type": ~col("vertex_type").isin(*VERTEX_TYPES),
        "bad_json": _has_invalid_json(),
    }
    checked = dedup_exact(staged).withColumn("reason", first_matching_label(checks))
    reason = coalesce("reason", when(col("repeated"), "duplicate_key"))
    return _flag_duplicate_keys(checked, checked.filter("reason IS NULL"), key).select(
        *staged.columns, reason.alias("reason")
    )


def graph_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid vertex and edge type values in the staged rows."""

    def count_violations(source: str, domains: dict[str, tuple[str, ...]]) -> DataFrame:
        violations = count_domain_violations(
            read_source(spark, data_dir, source), domains
        )
        return violations.select(lit(source).alias("table_name"), "*")

    return count_violations("staged_vertices", {"vertex_type": VERTEX_TYPES}).union(
        count_violations("staged_edges", EDGES.domains)
    )


def staged_edges_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the staged edges' keys, types, JSON and endpoints, and write the accepted and rejected tables."""
    vertices = all_vertices(*read_graph_sources(spark, data_dir))
    validated = materialize(
        validate_edges(read_source(spark, data_dir, "staged_edges"), vertices),
        "judged-edges",
    )
    warehouse = Warehouse(spark, output_dir)
    warehouse.table(ACCEPTED_EDGES).replace(validated.filter("verdict = 'ok'"))
    warehouse.table(REJECTED_EDGES).replace(validated.filter("verdict != 'ok'"))
    return validated


def graph_vertices_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged corrections into the vertices table and return the table with each row's ``action``.

    A new table is first initialized from the sources. Rejected corrections are written to rejected_vertices.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(VERTICES)
    if not table.exists:
        table.replace(all_vertices(*read_graph_sources(spark, data_dir)))
    validated = materialize(
        validate_vertices(read_source(spark, data_dir, "staged_vertices")),
        "judged-vertices",
    )
    warehouse.table(REJECTED_VERTICES).replace(validated.filter("reason IS NOT NULL"))
    corrections = (
        validated.filter("reason IS NULL")
        .drop("reason")
        .toDF(*VERTEX_KEY, "properties")
    )
    merged = materialize(
        upsert(table.read(), corrections, VERTEX_KEY), "merged-vertices"
    )
    table.upsert(corrections)
    release(validated)
    return merged
