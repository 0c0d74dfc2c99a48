"""Union, deduplicate and replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return a single row with the sum of each column across all DataFrames."""
    combined_df = union_all(dfs)
    return combined_df.select(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and keeping extra columns at the end."""
    input_cols = df.columns
    cast_exprs = (
        f"CAST({field.name if field.name in input_cols else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return df.selectExpr(
        *cast_exprs, *(name for name in input_cols if name not in schema.names)
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_col`` and adding the row count as ``copies``."""
    return df.groupBy(*columns).agg(
        F.min(order_col).alias(order_col), count("*").alias("copies")
    )


def count_row_occurrences(
    df: DataFrame, weight_col: str | None = None, rows_per_task: int = 200_000
) -> DataFrame:
    """Return each distinct row with its count as ``copies``, weighted by ``weight_col`` if given.

    Intended for mostly unique rows, where partial aggregation would buffer a whole file split, or millions of rows if
    they compress well. Rows are first repartitioned into a task count based on the row count, and then aggregated.
    """
    columns = [name for name in df.columns if name != weight_col]
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() / rows_per_task),
    )
    row_count = F.sum(weight_col) if weight_col else count("*")
    return (
        df.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(row_count.alias("copies"))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, with nulls lowest. Aggregates before the shuffle."""
    latest = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")


def repeat(df: DataFrame, times: Column, name: str, block: int = 10_000) -> DataFrame:
    """Replicate each row ``times`` times (at least once), numbered from 0. Large counts are split across tasks."""
    blocks = df.withColumn("_start", explode(sequence(lit(0), times - 1, lit(block))))
    indices = sequence("_start", least(col("_start") + block, times) - 1)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(parallelism, *blocks.columns)
        .withColumn(name, explode(indices))
        .drop("_start")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than the default parallelism. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < len(df.inputFiles()) < parallelism else df
