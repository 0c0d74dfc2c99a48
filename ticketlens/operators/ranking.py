"""Row numbers and running totals within groups of any size.

A window function processes each group in a single task. These operators first split a group into ordered
chunks and aggregate each separately, so the group-level window sees only one total per chunk. Group
columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import materialize, sized

CHUNK = "_chunk"
_RANDOM_CHUNKS = 4096


def with_range_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``CHUNK``, giving ordered, task-sized chunks.

    Spark picks the range boundaries by sampling, so the result is checkpointed to keep them stable downstream.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(CHUNK, spark_partition_id())
    )


def with_random_chunks(df: DataFrame, hash_cols: Sequence[str], seed: int) -> DataFrame:
    """Add ``CHUNK`` from a seeded hash, for when any deterministic order will do. Needs no extra pass over the data."""
    return df.withColumn(
        CHUNK, pmod(xxhash64(lit(seed), *hash_cols), lit(_RANDOM_CHUNKS))
    )


def with_exclusive_prefix_sums(
    chunked_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each named weight's sum over the group's preceding rows, ordered by ``CHUNK`` and then ``order_by``."""
    chunk_keys = [*group_by, CHUNK]
    preceding_chunks = (
        Window.partitionBy(*group_by)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunked_df.groupBy(*chunk_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            *chunk_keys,
            *(
                zeroifnull(F.sum(name).over(preceding_chunks)).alias(name)
                for name in weights
            ),
        )
    )
    totals = {
        name: col(name) + zeroifnull(F.sum(weight).over(preceding_rows))
        for name, weight in weights.items()
    }
    return chunked_df.join(offsets, chunk_keys).withColumns(totals).drop(CHUNK)


def with_global_position(
    df: DataFrame,
    group_by: Sequence[str],
    chunk_cols: Sequence[str],
    counter: str,
    name: str,
) -> DataFrame:
    """Convert a per-chunk ``counter`` into a zero-based position within the whole group.

    Each chunk gets a single offset, so ``df`` is not shuffled if the offsets can be broadcast.
    """
    chunk_keys = [*group_by, *chunk_cols]
    chunk_bounds = df.groupBy(*chunk_keys).agg(
        F.min(counter).alias("first"), F.max(counter).alias("last")
    )
    preceding_chunks = (
        Window.partitionBy(*group_by)
        .orderBy(*chunk_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_start = zeroifnull(F.sum(expr("last - first + 1")).over(preceding_chunks))
    offsets = sized(
        chunk_bounds.select(*chunk_keys, (chunk_start - col("first")).alias(name))
    )
    return (
        lookup_join(df, offsets, chunk_keys)
        .withColumn(name, col(name) + col(counter))
        .drop(*chunk_cols, counter)
    )


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Number each group's rows from 0, ascending by ``order_by``, at the cost of one distributed sort."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {CHUNK: spark_partition_id(), "_counter": monotonically_increasing_id()}
    )
    return with_global_position(
        materialize(indexed_df), group_by, [CHUNK], "_counter", name
    )


def with_random_position(
    df: DataFrame,
    group_by: Sequence[str],
    member: str,
    seed: int,
    name: str = "position",
) -> DataFrame:
    """Number each group's distinct members from 0, in a pseudorandom order determined only by the keys and seed."""
    return with_exclusive_prefix_sums(
        with_random_chunks(df, [*group_by, member], seed),
        group_by,
        [member],
        {name: lit(1)},
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, so a skewed group sends only a
    few rows per partition. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= n)
