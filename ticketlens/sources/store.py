"""Versioned Parquet storage for a tracker's tables, with idempotent writes so that jobs can be restarted.

The layout is ``<root>/<table>/<version>/<label>/*.parquet``. Replacing a table publishes a new
version. Appending adds one labelled folder to the current version. Each label is written only
once, which makes retried loads and replayed micro-batches idempotent.

Within each label, tickets are partitioned by kind and year. A version that overwrites only some
partitions lists the folders of the unchanged ones in its ``_carried`` manifest.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, lit
from pyspark.sql.types import StringType, StructField, StructType

from ticketlens.model import KINDS, LOAD_LABEL, PROVENANCE, TABLE_SCHEMAS, Tracker
from ticketlens.operators.rows import conform_to_schema
from ticketlens.session import run_concurrently
from ticketlens.sources.files import (
    NO_SUCCESS_MARKER_OPTIONS,
    FileSystem,
    VersionedFolder,
    escape_glob,
)

_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")
_CARRIED_OVER = "_carried"
# Label for rewritten rows. Model tables preserve each row's original load label in a column.
_BASE_LABEL = "base"
# Ticket partition columns. Unexpected kinds and years map to 'other' to bound the partition count.
_TICKET_PARTITION_EXPRS = {
    "of_kind": f"if(kind IN {KINDS}, kind, 'other')",
    "of_year": "if(year(published_on) BETWEEN 2000 AND 2099, string(year(published_on)), 'other')",
}


class PartitionPatch(NamedTuple):
    """A partial overwrite of the tickets table: ``rows`` replaces the partitions listed in ``parts``."""

    parts: Collection[str]
    rows: DataFrame


class Store:
    """Storage for the seven model tables and any auxiliary tables that jobs maintain.

    With a ``namespace``, the model tables are also registered in the Spark catalog; see ``create``.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace and _validate_name(namespace)
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        if namespace and escape_glob(self.root) != self.root:
            raise ValueError(f"the catalog would read {root} as a glob pattern")

    def create(self) -> None:
        """Create the namespace and its seven model tables if they do not exist, leaving data unchanged."""
        if not self.namespace:
            return
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_string(self.root)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.namespace).locationUri)
        if self._files.qualified(location) != self.root:
            raise ValueError(
                f"namespace {self.namespace} belongs to {location}, not to {self.root}"
            )
        run_concurrently(
            self.spark, (partial(self._register, table) for table in TABLE_SCHEMAS)
        )

    def tracker(self) -> Tracker:
        return Tracker(self.read)

    def exists(self, table: str) -> bool:
        return bool(self._folder(table).versions())

    def version(self, table: str) -> str:
        """Return the name of the table's current version, which changes whenever the table is replaced."""
        return self._folder(table).current().rpartition("/")[2]

    def labels(self, table: str, pattern: str = "*") -> list[str]:
        """Return the labels written to the current version."""
        return [
            name
            for name in self._files.names(self._folder(table).current(), pattern)
            if _NAME_PATTERN.fullmatch(name)
        ]

    def history(self, table: str, pattern: str) -> list[str]:
        """Return the labels that match a glob pattern across all versions of the table."""
        return self._files.names(self._folder(table).path, f"v*/{pattern}")

    def state(self, *tables: str) -> str:
        """Return a fingerprint of the tables' state that changes on every write and is usable as a label."""
        return label_for(
            [(self.version(table), self.labels(table)) for table in tables]
        )

    def mark(self, step: str) -> None:
        """Write a completion marker for a step that has no output rows of its own."""
        self._files.make_folder(f"{self.root}/_done/{_validate_name(step)}")

    def is_marked(self, step: str) -> bool:
        return bool(self._files.names(f"{self.root}/_done", step))

    def has(self, label: str, *tables: str) -> bool:
        """Return whether the label has been appended to every given table, in any version."""
        return all(self.history(table, label) for table in tables)

    def read(
        self,
        table: str,
        extra_fields: Sequence[StructField] = (),
        *,
        only: str = "*",
        without: str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table; later writes do not change the result.

        A model table has its declared columns followed by ``extra_fields``, such as the source
        ``line_no``. An auxiliary table uses ``extra_fields`` as its schema, or infers one if none are given.
        ``only`` selects labels by a pattern with ``*`` wildcards, and ``without`` excludes one label.
        """
        folders = self._data_folders(table)
        if table in TABLE_SCHEMAS and self._was_rewritten(
            table, {only, without} - {"*", None}
        ):
            label_col = coalesce(LOAD_LABEL.name, lit(_BASE_LABEL))
            label_filter = label_col.rlike(
                f"^{only.replace('*', '.*')}$"
            ) & ~label_col.eqNullSafe(without)
            df = self._scan(
                table, folders, list(dict.fromkeys([*extra_fields, LOAD_LABEL]))
            )
            return df.filter(label_filter).select(
                *(field.name for field in (*TABLE_SCHEMAS[table], *extra_fields))
            )
        labels = {folder: folder.split("/")[1] for folder in folders}
        selected_folders = [
            folder
            for folder, label in labels.items()
            if fnmatchcase(label, only) and label != without
        ]
        return self._scan(table, selected_folders, extra_fields)

    def append(self, tables: Mapping[str, DataFrame], label: str | None = None) -> None:
        """Append rows to each table that does not have the label yet. The write is atomic per table.

        Columns are resolved by name, and missing declared columns are filled with nulls.
        """
        label = _validate_name(label or uuid4().hex)

        def append_table(table: str) -> None:
            folder = self._folder(table)
            staging_path = folder.draft()
            df = (
                tables[table].withColumn(LOAD_LABEL.name, lit(label))
                if table in TABLE_SCHEMAS
                else tables[table]
            )
            self._write(table, df, staging_path)
            self._files.move(staging_path, f"{folder.current()}/{label}")
            self._register(table)

        run_concurrently(
            self.spark,
            (
                partial(append_table, table)
                for table in tables
                if not self.has(label, table)
            ),
        )

    def replace(
        self, tables: Mapping[str, DataFrame | PartitionPatch], label: str = _BASE_LABEL
    ) -> None:
        """Overwrite the tables by staging all new versions, then publishing them in the order given."""
        staging_paths = {table: self._folder(table).draft() for table in tables}

        def stage_table(table: str, content: DataFrame | PartitionPatch) -> None:
            path = f"{staging_paths[table]}/{_validate_name(label)}"
            if not isinstance(content, PartitionPatch):
                self._write(table, content, path, whole=True)
                return
            self._write(table, content.rows, path)
            unchanged = (
                folder
                for folder, partition in self._part_folders(table).items()
                if partition not in content.parts
            )
            self._files.write_lines(
                f"{staging_paths[table]}/{_CARRIED_OVER}", unchanged
            )

        run_concurrently(
            self.spark, (partial(stage_table, *item) for item in tables.items())
        )
        for table, staging_path in staging_paths.items():
            self._folder(table).publish(staging_path)
            self._register(table)

    def patch(
        self,
        table: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[str, DataFrame | PartitionPatch]:
        """Build the input to ``replace`` for a transform that inserts rows, or updates or deletes only ``affected_df``.

        ``transform`` receives rows with their provenance columns. For tickets, only affected partitions are read.
        """
        if table != "tickets" or not self.exists(table):
            return {table: transform(self.read(table, PROVENANCE))}
        path_segments = (
            concat(lit(f"{name}="), F.expr(expr))
            for name, expr in _TICKET_PARTITION_EXPRS.items()
        )
        partitions = {
            partition
            for (partition,) in affected_df.select(concat_ws("/", *path_segments))
            .distinct()
            .collect()
        }
        affected_folders = [
            folder
            for folder, partition in self._part_folders(table).items()
            if partition in partitions
        ]
        return {
            table: PartitionPatch(
                partitions, transform(self._scan(table, affected_folders, PROVENANCE))
            )
        }

    def compact(self, table: str) -> None:
        """Compact a model table's small appended files into a few large ones. Run this between loads."""
        self.replace({table: self.read(table, PROVENANCE)})

    def superseded(self, table: str) -> list[str]:
        """Return the superseded folders, which a retention policy can delete once they have no active readers."""
        folder = self._folder(table)
        referenced = set(self._data_folders(table))
        unreferenced = []
        for version in folder.versions()[:-1]:
            partitions = {
                f"{version}/{path}"
                for path in self._files.matches(f"{folder.path}/{version}", "*/*=*/*=*")
            }
            unreferenced += (
                sorted(partitions - referenced)
                if partitions & referenced
                else [version]
            )
        return [f"{folder.path}/{name}" for name in unreferenced]

    def _folder(self, table: str) -> VersionedFolder:
        return VersionedFolder(self._files, f"{self.root}/{_validate_name(table)}")

    def _data_folders(self, table: str) -> list[str]:
        """List the current folders as ``<version>/<label>``, or ``<version>/<label>/<partition>`` if carried over."""
        current_path = self._folder(table).current()
        label_folders = (
            f"{current_path.rpartition('/')[2]}/{name}"
            for name in self._files.names(current_path, "[A-Za-z0-9]*")
        )
        return [
            *label_folders,
            *(
                self._files.read_lines(f"{current_path}/{_CARRIED_OVER}")
                if table == "tickets"
                else []
            ),
        ]

    def _part_folders(self, table: str) -> dict[str, str]:
        """Map each leaf folder of the current version to its partition."""
        folder = self._folder(table)
        leaf_folders = self._files.matches(
            folder.path, f"{self.version(table)}/*/*=*/*=*"
        )
        return {
            name: name.split("/", 2)[2]
            for name in leaf_folders
            + self._files.read_lines(f"{folder.current()}/{_CARRIED_OVER}")
        }

    def _was_rewritten(self, table: str, patterns: Collection[str]) -> bool:
        """Return whether any matching label was appended before the table was last replaced."""
        return any(
            self.history(table, pattern) != self.labels(table, pattern)
            for pattern in patterns
        )

    def _scan(
        self, table: str, folders: Sequence[str], extra_fields: Sequence[StructField]
    ) -> DataFrame:
        schema = StructType([*TABLE_SCHEMAS.get(table, []), *extra_fields])
        root = self._folder(table).path
        paths = [escape_glob(f"{root}/{folder}") for folder in folders]
        if not paths:
            if not schema:
                raise LookupError(f"there is no table {table} under {self.root}")
            return conform_to_schema(self.spark.range(1).select(), schema).limit(0)
        if table != "tickets":
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*paths)
        partitioned_schema = StructType(
            [
                *schema,
                *(StructField(name, StringType()) for name in _TICKET_PARTITION_EXPRS),
            ]
        )
        reader = self.spark.read.schema(partitioned_schema).options(
            basePath=root, ignoreInvalidPartitionPaths=True
        )
        # This predicate is always true, but it lets Spark use filters on kind for partition pruning.
        return (
            reader.parquet(*paths)
            .filter(f"of_kind = {_TICKET_PARTITION_EXPRS['of_kind']}")
            .drop(*_TICKET_PARTITION_EXPRS)
        )

    @staticmethod
    def _write(table: str, df: DataFrame, path: str, whole: bool = False) -> None:
        df = (
            conform_to_schema(df, TABLE_SCHEMAS[table])
            if table in TABLE_SCHEMAS
            else df
        )
        writer = df.write
        if table == "tickets":
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in _TICKET_PARTITION_EXPRS.items()}
            )
            # Rebalance on a full overwrite, or every task would write a small file to each partition.
            df = df.hint("rebalance", *_TICKET_PARTITION_EXPRS) if whole else df
            # Sort by id so that id lookups can skip most Parquet pages.
            writer = df.sortWithinPartitions(
                *_TICKET_PARTITION_EXPRS, "ticket_id"
            ).write.partitionBy(*_TICKET_PARTITION_EXPRS)
        writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)

    def _register(self, table: str) -> None:
        """Point a model table's catalog entry at the folders of its current version."""
        if not self.namespace or table not in TABLE_SCHEMAS:
            return
        name = f"`{self.namespace}`.{table}"
        path = self._folder(table).current()
        if is_new := not self.spark.catalog.tableExists(name):
            self._files.make_folder(path)
            self.spark.sql(
                f"CREATE TABLE {name} ({TABLE_SCHEMAS[table].toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(path)}"
            )
        if carried_folders := self._files.read_lines(f"{path}/{_CARRIED_OVER}"):
            path = f"{self._folder(table).path}/{{{','.join([self.version(table), *carried_folders])}}}"
        if carried_folders or not is_new:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")


def label_for(content: object) -> str:
    """Hash strings, or nested sequences of strings, into a short deterministic label."""
    return hashlib.sha256(repr(content).encode()).hexdigest()[:32]


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must consist of letters, digits, '_' and '-' and start with a letter or digit"
        )
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
