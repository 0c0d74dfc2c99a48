"""Count keys at corpus scale, with roughly one key occurrence per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from ticketlens.llm.support.arrays import chain, run_starts
from ticketlens.llm.support.memory import releasing
from ticketlens.llm.support.texts import Texts, chunks, encode_utf8

_BLOCK_KEYS = 1_000_000
_TEXT_BYTES_PER_SHARD = 16 << 20
_MIN_SHARDS = 1024


class KeyCounter:
    """Compute exact key counts over the full ``text`` column of a DataFrame.

    Tasks pre-aggregate each block, so a frequent key is shuffled only once per block. A block's keys are packed
    into a few arrays per hash *shard*, which halves the shuffle size compared with one row per key. The number of
    shards scales with the text size, so that a shard's distinct keys always fit in one task's memory.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._texts = docs.select(encode_utf8("text").alias("text"))
        self.documents, total_bytes = self._texts.agg(
            F.count("*"), zeroifnull(F.sum(length("text")))
        ).first()
        self._shards = max(_MIN_SHARDS, total_bytes // _TEXT_BYTES_PER_SHARD)

    def count(
        self,
        key_func: Callable[[Texts], Sequence[np.ndarray]],
        names: list[str],
        at_least: int = 1,
    ) -> DataFrame:
        """Return each ``key`` that occurs ``at_least`` times or more, with its ``count``.

        ``key_func`` returns one hash array per column in ``names``. With several, the key is their combined hash.
        """
        columns = [*names, "count"]
        n_shards = self._shards

        @releasing
        def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys in _blocks(key_func(texts) for _, texts in chunks(batches)):
                counts = _merge_counts(
                    np.pad(keys, ((0, 1), (0, 0)), constant_values=1)
                )
                yield group_by_shard(
                    ((reduce(chain, counts[:-1]) >> 32) * n_shards) >> 32,
                    dict(zip(columns, counts)),
                )

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(columns), 0), np.int64)
            for block in _blocks(
                [batch[name].flatten().to_numpy() for name in columns]
                for batch in batches
            ):
                counts = _merge_counts(np.hstack([counts, block]))
            counts = counts.compress(counts[-1] >= at_least, axis=1)
            yield pa.record_batch(
                {"key": reduce(chain, counts[:-1]), **dict(zip(columns, counts))}
            )

        partial_counts = self._texts.mapInArrow(
            count_blocks,
            ", ".join(["shard long", *(f"{n} array<long>" for n in columns)]),
        )
        schema = ", ".join(f"{name} long" for name in dict.fromkeys(["key", *columns]))
        return partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema)


def group_by_shard(
    shards: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per run of equal shard ids, collecting each column's values into a list."""
    shard_starts = run_starts(shards)
    offsets = np.append(shard_starts, len(shards)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shards[shard_starts], **list_columns})


def _blocks(parts: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= _BLOCK_KEYS:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _merge_counts(counts: np.ndarray) -> np.ndarray:
    """Sum the counts (last row) grouped by key (all other rows), and sort the result by key hash."""
    key_hashes = reduce(chain, counts[:-1])
    order = np.argsort(key_hashes)
    group_starts = run_starts(key_hashes[order])
    return np.vstack(
        [
            counts[:-1].take(order[group_starts], axis=1),
            np.add.reduceat(counts[-1][order], group_starts),
        ]
    )
