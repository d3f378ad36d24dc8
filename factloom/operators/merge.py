"""Upserts as a DataFrame transformation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, struct

from factloom.operators.quality import first_matching_label


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted and an ``action`` per row: inserted, updated or kept.

    New keys are inserted with all their columns. Matched keys take ``columns`` (all by default) from the
    update, even where the new values are null. Keys must be unique on both sides.
    """
    value_columns = [name for name in target.columns if name not in keys]
    update_columns = value_columns if columns is None else columns
    old = target.select(*keys, struct(*value_columns).alias("_old"))
    new = updates.select(*keys, struct(*value_columns).alias("_new"))
    merged = {
        name: (
            coalesce("_new", "_old")
            if name in update_columns
            else coalesce("_old", "_new")
        )[name]
        for name in value_columns
    }
    action = first_matching_label(
        {"kept": isnull("_new"), "inserted": isnull("_old")}, "updated"
    )
    return (
        old.join(new, list(keys), "full")
        .withColumns(merged)
        .select(*target.columns, action.alias("action"))
    )
