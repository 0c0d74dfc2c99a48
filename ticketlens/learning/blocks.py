"""Join ticket terms to a table without shuffling one row per term occurrence.

Each topic's tickets are hash-partitioned into *blocks* of bounded size. A block is one dictionary-encoded row: it stores
its distinct ``terms`` and references them by index (``code``). Only the distinct terms are joined to the table, and each
block is then processed with its matches. Rows that share a ticket id are merged into one ticket with all their terms.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import materialize

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEY = ["topic_id", "block"]
TICKETS_PER_BLOCK = 100_000


def pack_blocks(
    tickets_df: DataFrame,
    topics_df: DataFrame,
    extract_terms: Callable[[pa.Table], tuple[np.ndarray, pa.Array]],
    term_type: str,
) -> DataFrame:
    """Hash-partition tickets into encoded blocks, using the per-topic ``blocks`` count in ``topics_df``.

    ``extract_terms`` returns the row indices and values of all terms in a batch of tickets. Within a block,
    ``codes`` is a flat array in ``ticket_ids`` order, and ``lengths`` holds the number of codes per ticket.
    """

    def encode_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        row_indices, terms = extract_terms(table)
        ids = table["ticket_id"].combine_chunks().dictionary_encode("encode")
        terms = terms.dictionary_encode()
        ticket_indices = ids.indices.to_numpy()[row_indices]
        arrays = {
            "ticket_ids": ids.dictionary,
            "lengths": pa.array(
                np.bincount(ticket_indices, minlength=len(ids.dictionary)), pa.int32()
            ),
            "codes": terms.indices.take(np.argsort(ticket_indices, kind="stable")),
            "terms": terms.dictionary,
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        return pa.table(
            {name: pa.repeat(value, 1) for name, value in zip(BLOCK_KEY, key)}
            | list_columns
        )

    bucketed_df = lookup_join(tickets_df, topics_df, "topic_id").withColumn(
        "block", expr("pmod(xxhash64(ticket_id), blocks)")
    )
    schema_df = bucketed_df.selectExpr(
        *BLOCK_KEY,
        "array(ticket_id) ticket_ids",
        "array(0) lengths",
        "array(0) codes",
        f"array({term_type}(0)) terms",
    )
    return materialize(
        bucketed_df.groupBy(*BLOCK_KEY).applyInArrow(
            encode_block, schema_df.schema.toNullable()
        )
    )


def explode_block_terms(blocks_df: DataFrame, term_column: str) -> DataFrame:
    """Return one row per block and term, with the term's ``code``."""
    return blocks_df.select(*BLOCK_KEY, posexplode("terms").alias("code", term_column))


def map_blocks(
    blocks_df: DataFrame,
    matches_df: DataFrame,
    func: Callable[[dict[str, pa.Array], pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's arrays and its rows in ``matches_df``, and append ``topic_id`` to the result."""

    def process_block(block: pa.Table, block_matches: pa.Table) -> pa.Table:
        result = func(
            {
                name: block[name][0].values
                for name in block.column_names
                if name not in BLOCK_KEY
            },
            block_matches,
        )
        return result.append_column(
            "topic_id", pa.repeat(block["topic_id"][0], len(result))
        )

    cogrouped = blocks_df.groupBy(*BLOCK_KEY).cogroup(matches_df.groupBy(*BLOCK_KEY))
    return cogrouped.applyInArrow(
        process_block, f"{schema}, {get_column_ddl(blocks_df, 'topic_id')}"
    )


def get_column_ddl(df: DataFrame, column: str) -> str:
    """Return a column's name and type as DDL, for use in a UDF's output schema."""
    return f"{column} {df.schema[column].dataType.simpleString()}"
