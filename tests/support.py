"""Helpers for building small test tables and comparing Spark results against DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.model import FEEDS, TABLE_SCHEMAS, Tracker

SCHEMAS = {**TABLE_SCHEMAS, **{feed.name: feed.schema for feed in FEEDS}}

Rows = Iterable[Sequence | Mapping]


def get_sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing fields are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    """Build a DataFrame. ``schema`` is a StructType, a DDL string, or the name of a table or feed."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_tracker(spark: SparkSession, **tables: Rows) -> Tracker:
    return Tracker(
        lambda table_name: make_df(spark, tables.get(table_name, []), table_name)
    )


def write_data_dir(folder: Path, **tables: Rows) -> str:
    """Write every table and feed to ``folder`` as Parquet and return its path. Omitted ones are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def bag(result: DataFrame | pa.Table | Rows) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to nine significant digits."""
    rows = collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(
        tuple(float(f"{cell:.9g}") if isinstance(cell, float) else cell for cell in row)
        for row in rows
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that ``result`` matches the DuckDB query's column names, order and types, and its rows in any order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(data_dir, query)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    actual_rows = bag(actual)
    expected_rows = bag(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"
