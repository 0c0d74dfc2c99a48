"""Look up keys in a table of any size from within tasks, without shuffling one row per lookup.

The table's most frequent rows (the *head*) are broadcast to tasks, along with a Bloom filter over the remaining keys
(the *tail*). Both are bounded in size. The head resolves hot keys, the filter rejects most missing keys, and the rest
are looked up in the tail. The size limits therefore affect the cost of a lookup, but never its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from ticketlens.llm.support.arrays import run_starts
from ticketlens.llm.support.counting import group_by_shard
from ticketlens.llm.support.tables import collect_columns, materialize
from ticketlens.operators.joins import lookup_join

HEAD_ROWS = 1 << 18
SHARD_KEYS = 1_500_000
_MIN_SHARDS = 32
_RESULT_BATCH_ROWS = 4096
# Filters are sized generously up to 16 MiB. Beyond that, they grow only to keep the false positive rate below 5%.
_ROOMY_SIEVE_WORDS = 1 << 21
_MAX_SIEVE_WORDS = 1 << 24
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 2, 8
# Each key sets three bits in one 64-bit word. These are the offsets in the key of the bit indices and the word index.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12), 18


class BloomFilter:
    """A Bloom filter over hashes, capped at 128 MiB. No false negatives, and few false positives until saturated."""

    def __init__(self, df: DataFrame, key: Column | str = "key") -> None:
        num_keys = df.count()
        preferred_size, min_size = (
            1 << (num_keys // per_word).bit_length()
            for per_word in (_KEYS_PER_WORD, _MAX_KEYS_PER_WORD)
        )
        num_words = min(
            preferred_size, max(min_size, _ROOMY_SIEVE_WORDS), _MAX_SIEVE_WORDS
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        words = df.select(coalesce(key).alias("key")).groupBy(
            expr(f"int(shiftright(key, {_WORD_FIELD}) & {num_words - 1}) AS word")
        )
        words = words.agg(bit_or(expr(bitmask_expr)).alias("bits"))
        self._words = np.zeros(num_words, np.int64)
        for start in range(0, num_words, _ROOMY_SIEVE_WORDS):
            nonzero_words = collect_columns(
                words.where(col("word").between(start, start + _ROOMY_SIEVE_WORDS - 1))
            )
            self._words[nonzero_words["word"]] = nonzero_words["bits"]

    def passes(self, keys: np.ndarray) -> np.ndarray:
        words = self._words.take((keys >> _WORD_FIELD) & (len(self._words) - 1))
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_FIELDS:
            all_bits_set &= words >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)

    def condition(self, key: Column) -> Column:
        """Return ``passes`` as a column predicate, to pre-filter a table before a join. The key must not be null."""

        def might_contain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pa.array(self.passes(keys.to_numpy())) for keys in batches)

        return arrow_udf(might_contain, "boolean").asNondeterministic()(key)


class BroadcastHead:
    """The part of a table that is broadcast to tasks. ``columns`` maps each column name to its values."""

    def __init__(self, columns: dict[str, np.ndarray], tail_keys: BloomFilter) -> None:
        self.columns = columns
        self._tail_keys = tail_keys

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.columns["key"])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row index in the head (-1 if missing) and a mask of the keys that may be in the tail."""
        indices = self._index.get_indexer(keys)
        maybe_in_tail = indices < 0
        maybe_in_tail[maybe_in_tail] = self._tail_keys.passes(keys[maybe_in_tail])
        return indices, maybe_in_tail


class SplitTable(NamedTuple):
    head: BroadcastHead
    tail: DataFrame


def split_table(df: DataFrame, head_rows: int = HEAD_ROWS) -> SplitTable:
    """Split a materialized table into head and tail by its positive ``count``. ``key`` must be a unique hash."""
    freq_bucket = floor(log2("count") * 8)
    capacity, cutoff = head_rows, float("inf")
    for bucket, num_rows in sorted(
        df.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if num_rows > capacity:
            break
        capacity, cutoff = capacity - num_rows, bucket
    tail = df.where(freq_bucket < cutoff)
    return SplitTable(
        BroadcastHead(
            collect_columns(df.where(freq_bucket >= cutoff).drop("count")),
            BloomFilter(tail),
        ),
        tail,
    )


def sum_tail_lookups(
    requests: DataFrame,
    tail: DataFrame,
    value_cols: list[str],
    shard_keys: int = SHARD_KEYS,
) -> DataFrame:
    """Look up the keys of the materialized ``requests (row, keys)`` in the tail and sum ``value_cols`` per ``row``.

    The tail is sharded by key, and requests are shuffled to the shards as arrays. Each task handles about
    ``shard_keys`` keys from both sides combined. A hot shard with far more lookups than that is replicated, and its
    requests are salted across the replicas. As the shard count grows, fewer of a row's keys share a shard, until
    there is one partial sum per key. Partial sums are therefore also shuffled as arrays, one per range of rows.
    """
    num_lookups = requests.agg(zeroifnull(F.sum(size("keys")))).first()[0]
    num_shards = max(_MIN_SHARDS, (num_lookups + tail.count()) // shard_keys)

    def pack_by_shard(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        num_keys = len(columns["key"])
        shard_ids, order = np.divmod(
            np.sort(columns["key"] % num_shards * num_keys + np.arange(num_keys)),
            num_keys,
        )
        return group_by_shard(
            shard_ids, {name: values[order] for name, values in columns.items()}
        )

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch["row"].take(batch["keys"].value_parent_indices())
            yield pack_by_shard(
                {"key": batch["keys"].flatten().to_numpy(), "row": row_ids.to_numpy()}
            )

    def count_lookups_per_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_shards, np.int64)
        for batch in batches:
            counts += np.bincount(
                batch["keys"].flatten().to_numpy() % num_shards, minlength=num_shards
            )
        yield pa.record_batch({"shard": np.arange(num_shards), "asked": counts})

    def pack_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_by_shard({name: batch[name].to_numpy() for name in batch.column_names})
            for batch in batches
        )

    def compute_partial_sums(request_shard: pa.Table, tail_shard: pa.Table) -> pa.Table:
        indices = pd.Index(_flatten_lists(tail_shard["key"])).get_indexer(
            _flatten_lists(request_shard["key"])
        )
        row_ids, indices = (
            _flatten_lists(request_shard["row"])[indices >= 0],
            indices[indices >= 0],
        )
        starts = run_starts(row_ids)
        sums = {
            name: np.add.reduceat(_flatten_lists(tail_shard[name])[indices], starts)
            for name in value_cols
        }
        return pa.table(
            group_by_shard(
                row_ids[starts] // _RESULT_BATCH_ROWS, {"row": row_ids[starts], **sums}
            )
        )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_row = key[0].as_py() * _RESULT_BATCH_ROWS
        matched = np.zeros(_RESULT_BATCH_ROWS, bool)
        totals = np.zeros((len(value_cols), _RESULT_BATCH_ROWS))
        for batch in batches:
            offsets = batch["row"].flatten().to_numpy() - first_row
            matched[offsets] = True
            totals += [
                np.bincount(
                    offsets, batch[name].flatten().to_numpy(), _RESULT_BATCH_ROWS
                )
                for name in value_cols
            ]
        yield pa.record_batch(
            {
                "row": first_row + np.flatnonzero(matched),
                **dict(zip(value_cols, totals[:, matched])),
            }
        )

    def build_schema(leading_fields: str, value_type: str) -> str:
        return ", ".join(
            [leading_fields, *(f"{name} {value_type}" for name in value_cols)]
        )

    request_shards = requests.mapInArrow(
        pack_requests, "shard long, key array<long>, row array<long>"
    )
    tail_shards = tail.select("key", *(col(name).cast("double") for name in value_cols))
    tail_shards = tail_shards.mapInArrow(
        pack_tail, build_schema("shard long, key array<long>", "array<double>")
    )
    shard_loads = requests.select("keys").mapInArrow(
        count_lookups_per_shard, "shard long, asked long"
    )
    shard_loads = shard_loads.groupBy("shard").agg(
        floor(F.sum("asked") / shard_keys).alias("copies")
    )
    hot_shards = materialize(shard_loads.where("copies > 1"))
    num_replicas = coalesce("copies", lit(1))
    request_salt = pmod(xxhash64(get("row", 0)), num_replicas)
    all_salts = explode(sequence(lit(0), num_replicas - 1))
    request_shards, tail_shards = (
        lookup_join(df, hot_shards, "shard", "left")
        .withColumn("copy", salt)
        .drop("copies")
        .groupBy("shard", "copy")
        for df, salt in ((request_shards, request_salt), (tail_shards, all_salts))
    )
    partial_sums = request_shards.cogroup(tail_shards).applyInArrow(
        compute_partial_sums,
        build_schema("shard long, row array<long>", "array<double>"),
    )
    return materialize(
        partial_sums.groupBy("shard").applyInArrow(
            merge_partial_sums, build_schema("row long", "double")
        )
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
