"""Scratch stores for running jobs that modify tables without changing the source data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ticketlens.model import TABLE_SCHEMAS
from ticketlens.operators.rows import conform_to_schema
from ticketlens.scratch import new_scratch_path
from ticketlens.sources.store import Store
from ticketlens.sources.tables import read_table


def new_store(spark: SparkSession, in_catalog: bool = False) -> Store:
    """Create an empty store in the shared scratch directory, optionally with a unique catalog namespace."""
    return Store(
        spark,
        new_scratch_path(spark, "store"),
        f"tracker_{uuid4().hex}" if in_catalog else None,
    )


def write_and_read_back(table: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a table in a new store and read it back."""
    store = new_store(df.sparkSession)
    store.replace({table: df})
    return store.read(table, df.schema.fields)


class WorkingCopy(Store):
    """A copy-on-write store in the shared scratch directory, initialized from a data directory.

    Tables in ``copy`` are copied eagerly, and those in ``empty`` start with no rows. The others
    are read in place until a job writes to them.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        copy: Sequence[str] = (),
        empty: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, new_scratch_path(spark, "store"))
        self._data_dir = data_dir
        self._uncopied = TABLE_SCHEMAS.keys() - {*copy, *empty}
        self._copy(copy)

    def read(
        self,
        table: str,
        extra_fields: Sequence[StructField] = (),
        *,
        only: str = "*",
        without: str | None = None,
    ) -> DataFrame:
        if self._is_in_place(table):
            return conform_to_schema(
                read_table(self.spark, self._data_dir, table),
                StructType([*TABLE_SCHEMAS[table], *extra_fields]),
            )
        return super().read(table, extra_fields, only=only, without=without)

    def append(self, tables: Mapping[str, DataFrame], label: str | None = None) -> None:
        self._copy([table for table in tables if self._is_in_place(table)])
        super().append(tables, label)

    def _is_in_place(self, table: str) -> bool:
        return table in self._uncopied and not self.exists(table)

    def _copy(self, tables: Sequence[str]) -> None:
        self.replace(
            {table: read_table(self.spark, self._data_dir, table) for table in tables}
        )
