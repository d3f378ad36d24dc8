"""Output tables, stored as plain partitioned Parquet directories that any tool can read.

Parquet has no key constraints, and Spark cannot overwrite a directory it is reading, so loads follow the
write-audit-publish pattern. Data is staged, audited and then moved into the table. Replaced files are archived::

    <warehouse>/<table>/<partition column>=<value>/*.parquet
    <warehouse>/<table>/_progress.json
    <warehouse>/_loads/<table>/superseded-<id>/

A failed or rejected load leaves the table unchanged. An interrupted publish is completed by the next job that
opens the table for writing. Concurrent writers to a table are not supported.
"""

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from factloom.files import Folder
from factloom.operators.quality import conform_to_schema, find_first_violation
from factloom.operators.skew import hash_join, join_with_auto_broadcast
from factloom.scratch import new_scratch_path

PartitionValue = date | int | str | None

# Spark's placeholder for a null value in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PROGRESS_FILE = "_progress.json"

_log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """Raised when a load violates the table's key constraint or validation rules and is not published."""


@dataclass(frozen=True)
class TableSpec:
    """Table schema and constraints. ``key`` must be unique and non-null; ``domains`` lists allowed values.

    Disable ``audited`` only if every load of the table is grouped by its key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    audited: bool = True


def _partition_name(value: PartitionValue) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_name(entry: str) -> str:
    """Parse the partition value from a directory name. Unpartitioned files map to the null partition."""
    return unquote(entry.partition("=")[2]) or _NULL_PARTITION


def _file_names(df: DataFrame) -> list[str]:
    return [path.rpartition("/")[2] for path in df.inputFiles()]


class Table:
    """Writer-side handle to a warehouse table.

    Write methods accept ``progress`` metadata, which is committed together with the data so that a
    restarted job can determine exactly what it has already processed.
    """

    def __init__(
        self, spark: SparkSession, warehouse_path: str, spec: TableSpec
    ) -> None:
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, warehouse_path)
        self._loads = f"_loads/{spec.name}"
        self._pending = f"{self._loads}/pending"

    @property
    def is_being_published(self) -> bool:
        """Whether a load's files are being moved in, or were when its job stopped."""
        return self._folder.exists(self._pending)

    @property
    def exists(self) -> bool:
        """Whether any load, even an empty one, has been published."""
        self._finish_publishing()
        return self._folder.exists(f"{self.spec.name}/{_PROGRESS_FILE}")

    @property
    def progress(self) -> dict[str, Any]:
        """The latest value of each progress metadata key since the last full overwrite."""
        return (
            json.loads(self._folder.read_text(f"{self.spec.name}/{_PROGRESS_FILE}"))
            if self.exists
            else {}
        )

    def partitions(self) -> list[str]:
        """Return the loaded non-null partition values as sorted strings, including empty partitions."""
        return sorted(
            set(map(_parse_partition_name, self._entries())) - {_NULL_PARTITION}
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        return [
            value for (value,) in df.select(self.spec.partition_by).distinct().collect()
        ]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The result is valid until a load replaces its files."""
        return self._scan(self.spec.name, self._entries(partitions))

    def replace(
        self, df: DataFrame, *, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self._stage(df), self._entries(), progress or {})

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        *,
        rules: Mapping[str, Column] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty.

        ``rules`` are named conditions that every row must meet.
        """
        target_partitions = set(map(_partition_name, partitions))
        replaced_entries = self._entries(target_partitions)
        staging_dir = self._stage(
            df, set(self._entries()) - set(replaced_entries), rules
        )
        staged_partitions = self._partitions_in(staging_dir)
        if unexpected_partitions := staged_partitions - target_partitions:
            self._refuse(
                staging_dir,
                f"rows for other partitions, {sorted(unexpected_partitions)}",
            )
        for name in target_partitions - staged_partitions:
            self._folder.make(
                f"{staging_dir}/rows/{self.spec.partition_by}={quote(name, safe='')}"
            )
        self._publish(
            staging_dir, replaced_entries, self.progress | dict(progress or {})
        )

    def append(
        self, df: DataFrame, *, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Append ``df``. Its keys must not already exist in the table."""
        staging_dir = self._stage(df, self._entries() if self._is_audited else ())
        self._publish(staging_dir, [], self.progress | dict(progress or {}))

    def upsert(
        self,
        df: DataFrame,
        *,
        is_merged: bool = False,
        progress: Mapping[str, Any] | None = None,
    ) -> list[str]:
        """Upsert ``df`` by key, rewriting only the affected partitions.

        If the key includes the partition column and ``df`` is already joined to the existing rows, set
        ``is_merged`` to avoid a second join. Each row must then have an ``action`` of ``inserted``, ``updated``
        or ``kept``, and ``df`` must contain all rows of any partition that has an update.

        Returns the names of the data files containing exactly the inserted and updated rows. With
        ``is_merged``, each file name is prefixed with ``<action>-``.
        """
        staging_dir, replaced_entries, file_names = (
            self._stage_merged(df) if is_merged else self._stage_with_kept(df)
        )
        self._publish(
            staging_dir, replaced_entries, self.progress | dict(progress or {})
        )
        return file_names

    def declare(self, partitions: Iterable[PartitionValue]) -> None:
        """Mark partitions as loaded even if they have no rows, to distinguish empty from missing partitions."""
        if missing := set(map(_partition_name, partitions)).difference(
            self.partitions()
        ):
            self.replace_partitions(self.read([]), missing)

    def note(self, progress: Mapping[str, Any]) -> None:
        """Update the progress metadata without changing any data."""
        self._publish(self._new_load(), [], self.progress | dict(progress))

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.spec.schema)

    @property
    def _is_audited(self) -> bool:
        return bool(self.spec.key) and self.spec.audited

    @property
    def _partition_is_in_key(self) -> bool:
        return self.spec.partition_by is None or self.spec.partition_by in self.spec.key

    def _entries(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """List the partition directories (or files, if unpartitioned), optionally filtered to ``partitions``."""
        self._finish_publishing()
        partition_names = (
            None if partitions is None else set(map(_partition_name, partitions))
        )
        entries = self._folder.names_in(self.spec.name)
        return [
            entry
            for entry in entries
            if partition_names is None
            or _parse_partition_name(entry) in partition_names
        ]

    def _scan(self, parent: str, entries: Iterable[str]) -> DataFrame:
        paths = [self._folder.path_of(f"{parent}/{entry}") for entry in entries]
        reader = self._spark.read.schema(self.spec.schema)
        if paths and self.spec.partition_by is None:
            paths = [self._folder.path_of(parent)]
        elif paths:
            reader = reader.option("basePath", self._folder.path_of(parent))
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def _new_load(self) -> str:
        return self._folder.new_name(f"{self._loads}/staged-")

    def _rows_in(self, staging_dir: str) -> DataFrame:
        return self._scan(
            f"{staging_dir}/rows", self._folder.names_in(f"{staging_dir}/rows")
        )

    def _partitions_in(self, staging_dir: str) -> set[str]:
        return set(
            map(_parse_partition_name, self._folder.names_in(f"{staging_dir}/rows"))
        )

    def _write(self, df: DataFrame, staging_dir: str) -> None:
        path = self._folder.path_of(f"{staging_dir}/rows")
        conform_to_schema(df, self._schema).write.parquet(
            path, mode="append", partitionBy=self.spec.partition_by
        )

    def _stage(
        self,
        df: DataFrame,
        retained_entries: Iterable[str] = (),
        rules: Mapping[str, Column] | None = None,
    ) -> str:
        """Stage and audit a load, including a check for key conflicts with ``retained_entries``.

        Auditing the staged files costs a scan of the key columns but avoids recomputing ``df``.
        """
        staging_dir = self._new_load()
        self._write(df, staging_dir)
        if not self._is_audited:
            return staging_dir
        audit_df = self._rows_in(staging_dir)
        staged_partitions = self._partitions_in(staging_dir)
        entries_to_check = [
            entry
            for entry in retained_entries
            if _parse_partition_name(entry) in staged_partitions
            or not self._partition_is_in_key
        ]
        if entries_to_check:
            key_prefix = list(self.spec.key[:1])
            existing_df = self._scan(self.spec.name, entries_to_check)
            audit_df = audit_df.union(
                join_with_auto_broadcast(
                    existing_df,
                    audit_df.select(key_prefix).distinct(),
                    key_prefix,
                    "left_semi",
                )
            )
        domain_rules = {
            f"bad_{name}": col(name).isin(*values)
            for name, values in self.spec.domains.items()
        }
        if violation := find_first_violation(
            audit_df, self.spec.key, {**domain_rules, **(rules or {})}
        ):
            self._refuse(staging_dir, str(violation.asDict()))
        return staging_dir

    def _stage_with_kept(self, df: DataFrame) -> tuple[str, list[str], list[str]]:
        """Stage ``df`` along with the existing rows in the affected partitions whose keys are not in ``df``.

        Returns the staging directory, the entries to replace, and the names of the files written for ``df``.
        """
        staging_dir = self._stage(df)
        key_columns = list(self.spec.key)
        incoming_df = self._rows_in(staging_dir)
        file_names = _file_names(incoming_df)
        replaced_entries = self._entries(
            self._partitions_in(staging_dir) if self._partition_is_in_key else None
        )
        if replaced_entries:
            existing_df = self._scan(self.spec.name, replaced_entries)
            self._write(
                hash_join(
                    existing_df,
                    incoming_df.select(key_columns),
                    key_columns,
                    "left_anti",
                    incoming_df.count(),
                ),
                staging_dir,
            )
        return staging_dir, replaced_entries, file_names

    def _stage_merged(self, df: DataFrame) -> tuple[str, list[str], list[str]]:
        """Like ``_stage_with_kept``, but for rows with an ``action``. Writes once, with separate files per action."""
        folder = self._folder
        temp_dir = self._new_load()
        staging_dir = self._new_load()

        def list_action_entries(action: str) -> list[str]:
            return folder.names_in(f"{temp_dir}/action={action}")

        def move_to_staging(action: str, entries: list[str]) -> None:
            for entry in entries:
                source_dir = f"{temp_dir}/action={action}/{entry}"
                for name in folder.names_in(source_dir):
                    folder.rename(
                        f"{source_dir}/{name}",
                        f"{staging_dir}/rows/{entry}/{action}-{name}",
                    )

        conformed_df = conform_to_schema(
            df, StructType.fromDDL(f"{self.spec.schema}, action string")
        )
        try:
            conformed_df.write.parquet(
                folder.path_of(temp_dir), partitionBy=["action", self.spec.partition_by]
            )
            replaced_entries = list_action_entries("updated")
            move_to_staging("inserted", list_action_entries("inserted"))
            move_to_staging("updated", replaced_entries)
            changed_df = self._rows_in(staging_dir)
            file_names = _file_names(changed_df)
            domain_rules = {
                f"bad_{name}": col(name).isin(*values)
                for name, values in self.spec.domains.items()
            }
            if self._is_audited and (
                violation := find_first_violation(
                    changed_df, self.spec.key, domain_rules
                )
            ):
                self._refuse(staging_dir, str(violation.asDict()))
            move_to_staging("kept", replaced_entries)
        finally:
            folder.discard(temp_dir)
        return staging_dir, replaced_entries, file_names

    def _refuse(self, staging_dir: str, reason: str) -> None:
        self._folder.discard(staging_dir)
        raise LoadRefused(f"table {self.spec.name}: {reason}")

    def _publish(
        self, staging_dir: str, replaced_entries: list[str], progress: Mapping[str, Any]
    ) -> None:
        """Publish a staged load. The rename to ``pending`` commits it; any later writer can finish the moves."""
        self._folder.write_text(
            f"{staging_dir}/rows/{_PROGRESS_FILE}", json.dumps(progress)
        )
        self._folder.write_text(
            f"{staging_dir}/_replaces.json",
            json.dumps([*replaced_entries, _PROGRESS_FILE]),
        )
        self._folder.rename(staging_dir, self._pending)
        self._finish_publishing()
        _log.info("published a load of %s", self._folder.path_of(self.spec.name))

    def _finish_publishing(self) -> None:
        if not self.is_being_published:
            return
        folder = self._folder
        table = self.spec.name
        pending = self._pending
        if folder.exists(f"{pending}/rows"):
            for entry in json.loads(folder.read_text(f"{pending}/_replaces.json")):
                if folder.exists(f"{table}/{entry}"):
                    folder.rename(f"{table}/{entry}", f"{pending}/{entry}")
            folder.rename(f"{pending}/rows", f"{pending}/_incoming")
        for entry in (*folder.names_in(f"{pending}/_incoming"), _PROGRESS_FILE):
            folder.move_into(f"{pending}/_incoming/{entry}", f"{table}/{entry}")
        folder.rename(pending, folder.new_name(f"{self._loads}/superseded-"))


class Warehouse:
    """A directory of tables. Defaults to a new path under the session's shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            new_scratch_path(spark, "warehouse")
            if path is None
            else str(path).rstrip("/")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path, spec)

    def table_names(self) -> list[str]:
        """Return the names of the tables that have at least one data file."""
        folder = Folder(self.spark, self.path)
        loaded_names = (
            name
            for name in folder.names_in(".")
            if folder.exists(f"{name}/{_PROGRESS_FILE}")
        )
        return [
            name
            for name in loaded_names
            if any(
                folder.names_in(f"{name}/{entry}") for entry in folder.names_in(name)
            )
        ]


def loaded_table(spark: SparkSession, tables_dir: str, spec: TableSpec) -> Table:
    """Open a table for reading. Raise if it was never loaded, so a wrong path is not mistaken for an empty table."""
    table = Warehouse(spark, tables_dir).table(spec)
    if table.is_being_published:
        raise BlockingIOError(
            f"a load of table {spec.name} is being moved in; wait for it, or rerun it if it stopped"
        )
    if not table.exists:
        raise FileNotFoundError(
            f"table {spec.name} has not been loaded in {tables_dir}"
        )
    return table


def read_table(
    spark: SparkSession,
    tables_dir: str,
    spec: TableSpec,
    partitions: Iterable[PartitionValue] | None = None,
) -> DataFrame:
    """Open a table with ``loaded_table`` and read the given partitions, or all by default."""
    return loaded_table(spark, tables_dir, spec).read(partitions)
