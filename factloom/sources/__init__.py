"""Source readers and output table writers."""

from factloom.sources.inputs import SchemaMismatch, check_source, read_source
from factloom.sources.tables import (
    LoadRefused,
    Table,
    TableSpec,
    Warehouse,
    loaded_table,
    read_table,
)

__all__ = [
    "LoadRefused",
    "SchemaMismatch",
    "Table",
    "TableSpec",
    "Warehouse",
    "check_source",
    "loaded_table",
    "read_source",
    "read_table",
]
