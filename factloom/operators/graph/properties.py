"""Property graphs stored as a typed vertex table and a typed edge table, each with JSON properties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, every, lit

from factloom.functions.json_text import json_field, json_object
from factloom.operators.pairs import add_reverse_edges
from factloom.operators.quality import first_matching_label
from factloom.operators.skew import SaltedLayout, explode_salts, join_lookup

VERTEX_KEY = ("identifier", "type")
SUBJECT = ("subject_identifier", "subject_type")
OBJECT = ("object_identifier", "object_type")
EDGE_KEY = (*SUBJECT, *OBJECT, "edge_type")

# (id column name, vertex type)
Endpoint = tuple[str, str]


def _endpoint_columns(endpoint: Endpoint, aliases: tuple[str, str]) -> list[Column]:
    id_column, vertex_type = endpoint
    return [
        col(id_column).cast("string").alias(aliases[0]),
        lit(vertex_type).alias(aliases[1]),
    ]


def to_vertices(
    df: DataFrame, vertex: Endpoint, *properties: Column | str
) -> DataFrame:
    """Convert each row to a vertex."""
    return df.select(
        *_endpoint_columns(vertex, VERTEX_KEY),
        json_object(*properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    subject: Endpoint,
    target: Endpoint,
    edge_type: Column,
    *properties: Column | str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Convert each row to an edge from ``subject`` to ``target``, passing through the ``carried`` columns."""
    return df.select(
        *_endpoint_columns(subject, SUBJECT),
        *_endpoint_columns(target, OBJECT),
        edge_type.alias("edge_type"),
        json_object(*properties).alias("properties"),
        *carried,
    )


def with_subject(
    vertices: DataFrame, edges: DataFrame, layout: SaltedLayout | None = None
) -> DataFrame:
    """Join each edge to its subject vertex, returning both ``edge_properties`` and ``subject_properties``.

    If ``layout`` has already partitioned the edges by subject identifier, only the vertices are shuffled.
    """
    subjects = vertices.select(*VERTEX_KEY, "properties").toDF(
        *SUBJECT, "subject_properties"
    )
    out_edges = edges.withColumnRenamed("properties", "edge_properties")
    if layout is None:
        return join_lookup(out_edges, subjects, SUBJECT)
    salted_subjects = layout.deal(subjects, "subject_identifier", explode_salts())
    return out_edges.join(
        salted_subjects.hint("shuffle_hash"), [*SUBJECT, "salt"]
    ).drop("salt")


def max_edge_property(
    vertices: DataFrame, edges: DataFrame, label: str, measure: str
) -> DataFrame:
    """Return the maximum of the integer edge property ``measure``, grouped by the subject's ``label`` property.

    Edges are pre-aggregated to one row per subject before the join with the vertices.
    """
    subject_max = edges.groupBy(*SUBJECT).agg(
        F.max(json_field("properties", measure, "int")).alias(measure)
    )
    labels = vertices.select(
        *VERTEX_KEY, json_field("properties", label, "string")
    ).toDF(*SUBJECT, label)
    return (
        subject_max.join(labels, list(SUBJECT))
        .groupBy(label)
        .agg(F.max(measure).alias(measure))
    )


def typed_neighbours(
    vertices: DataFrame,
    edges: DataFrame,
    subject_type: str,
    edge_type: str,
    both: bool = False,
) -> DataFrame:
    """Traverse one hop from ``subject_type`` vertices along ``edge_type`` edges, in the format of ``with_subject``.

    If ``both`` is true, edges are also traversed in reverse. Those rows have ``is_reversed`` set, with their
    endpoints swapped and their edge properties unchanged.
    """
    typed_edges = edges.filter(col("edge_type") == edge_type)
    if both:
        hops = add_reverse_edges(
            typed_edges, *zip(SUBJECT, OBJECT, strict=True), flag="is_reversed"
        )
    else:
        hops = typed_edges.withColumn("is_reversed", lit(False))
    return with_subject(
        vertices.filter(col("type") == subject_type),
        hops.filter(col("subject_type") == subject_type),
    )


def type_counts(df: DataFrame, type_column: str) -> DataFrame:
    """Count the rows of each vertex or edge type as ``num_rows``."""
    return df.groupBy(type_column).agg(count("*").alias("num_rows"))


def typed_degrees(
    vertices: DataFrame, edges: DataFrame, edge_types: Sequence[str]
) -> DataFrame:
    """Return the degree per edge type (``num_<type>``) and a ``status`` for each vertex or edge endpoint.

    Degrees count both directions. The status is ``missing_vertex``, ``isolated`` or ``ok``. Endpoints are
    counted map-side, before the single shuffle.
    """
    endpoints = add_reverse_edges(
        edges.select(*EDGE_KEY), *zip(SUBJECT, OBJECT, strict=True)
    )
    occurrences = vertices.selectExpr(
        *VERTEX_KEY, "NULL AS edge_type", "true AS is_vertex"
    ).union(endpoints.selectExpr(*SUBJECT, "edge_type", "false"))
    status = first_matching_label(
        {"missing_vertex": ~bool_or("is_vertex"), "isolated": every("is_vertex")}, "ok"
    )
    counts = (
        count_if(col("edge_type") == name).alias(f"num_{name}") for name in edge_types
    )
    return occurrences.groupBy(*VERTEX_KEY).agg(*counts, status.alias("status"))
