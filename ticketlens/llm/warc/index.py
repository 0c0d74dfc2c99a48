"""Sort the captures in a set of archives by URL key and time, using a distributed merge sort.

Each archive's captures are sorted by the task that reads it and stored as one sorted *run*. Keys sampled from the runs
define range partitions of roughly equal size. Every run is split at those boundaries, and each task merges the slices
of one range with a loser tree (Knuth, volume 3, section 5.4.1). A boundary may fall within a URL's history, so a
heavily captured URL is spread across many tasks.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlens.llm.support.arrays import lengths_to_offsets, run_starts
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.warc.archives import (
    CAPTURE_FIELDS,
    iter_archive_contents,
    list_archive_files,
)
from ticketlens.llm.warc.records import decode_records
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import with_global_position

_ENTRY_FIELDS = {"sort_key": pa.string(), "url_key": pa.string(), **CAPTURE_FIELDS}
_RUN_SCHEMA = pa.schema({"entries": pa.list_(pa.struct(_ENTRY_FIELDS))})
_SLICE_SCHEMA = _RUN_SCHEMA.append(pa.field("range", pa.int64()))
_MERGED_SCHEMA = pa.schema(
    {**_ENTRY_FIELDS, "range": pa.int64(), "rank": pa.int64()}
).remove(0)
_SAMPLES_PER_RANGE = 16
# Caps the sample size and the number of boundaries. Beyond this limit, ranges get larger instead.
_MAX_RANGES = 1 << 16
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
)


def build_capture_index(
    spark: SparkSession, path: str, range_captures: int = 200_000
) -> DataFrame:
    """Return one row per archived capture, with ``url_key``, the ``CAPTURE_FIELDS``, ``position`` and ``capture_no``.

    ``position`` is the zero-based global index by URL key and time, and ``capture_no`` is the zero-based index within
    the URL key's history. Ties are broken by page id (nulls first), then by file name and offset. Each task merges
    about ``range_captures`` captures. A directory with no records produces an empty DataFrame.
    """
    runs = materialize(
        list_archive_files(spark, path).mapInArrow(
            _build_sorted_runs, from_arrow_schema(_RUN_SCHEMA)
        )
    )
    slices = runs.mapInArrow(
        partial(_split_runs_by_range, _compute_range_boundaries(runs, range_captures)),
        from_arrow_schema(_SLICE_SCHEMA),
    )
    merged = materialize(
        slices.groupBy("range").applyInArrow(
            _merge_range, from_arrow_schema(_MERGED_SCHEMA)
        )
    )
    ordered = with_global_position(merged, [], ["range"], "rank", "position")
    url_stats = ordered.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("captures")
    )
    first_positions = materialize(url_stats.where("captures > 1").drop("captures"))
    capture_no = zeroifnull(col("position") - col("first"))
    return (
        lookup_join(ordered, first_positions, "url_key", "left")
        .withColumn("capture_no", capture_no)
        .drop("first")
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style key that sorts a site's pages together: ``org,example)/a?x=1``.

    Case, scheme, user info, a "www" prefix, default ports, query parameter order and the fragment are ignored.
    """
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups("")
    site = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    return f"{site}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Perform a k-way merge of sorted runs with a loser tree, using one comparison per tree level for each item.

    The runs are the leaves. Each internal node stores the run that lost the comparison there, so after the winner's
    item is emitted, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not sentinel and (
            heads[j] is sentinel or heads[i] < heads[j]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], sentinel), num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, content in iter_archive_contents(batches):
        entries = []
        for offset, length, record in decode_records(content):
            key = url_key(record.url)
            page_id_hex = (
                "" if record.page_id is None else f"{record.page_id + 2**63:016x}"
            )
            # No field contains a space or a lower code point, so this string sorts like the tuple of its fields.
            sort_key = (
                f"{key} {record.fetched_at} {page_id_hex} {file_name} {offset:010x}"
            )
            entries.append((sort_key, key, file_name, offset, length, *record[:-1]))
        yield pa.record_batch([[sorted(entries)]], _RUN_SCHEMA)


def _compute_range_boundaries(runs: DataFrame, range_captures: int) -> list[str]:
    """Return the start key of every range except the first, targeting at least one range per core."""
    keys = runs.select(explode("entries.sort_key").alias("key"))
    num_captures = keys.count()
    num_cores = runs.sparkSession.sparkContext.defaultParallelism
    range_size = max(
        min(range_captures, num_captures // num_cores), num_captures // _MAX_RANGES
    )
    sample = keys.where(
        pmod(xxhash64("key"), max(range_size // _SAMPLES_PER_RANGE, 1)) == 0
    )
    return (
        sample.toArrow()
        .sort_by("key")["key"]
        .to_pylist()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    )


def _split_runs_by_range(
    cuts: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["entries"]:
            range_ids = np.int64(
                [
                    bisect_right(cuts, key)
                    for key in run.values.field("sort_key").to_pylist()
                ]
            )
            starts = run_starts(range_ids)
            slices = pa.ListArray.from_arrays(
                np.append(starts, len(range_ids)).astype(np.int32), run.values
            )
            yield pa.record_batch({"entries": slices, "range": range_ids[starts]})


def _merge_range(slices: pa.Table) -> pa.Table:
    entries = pa.Table.from_struct_array(pc.list_flatten(slices["entries"]))
    keys = entries["sort_key"].to_pylist()
    offsets = lengths_to_offsets(pc.list_value_length(slices["entries"]).to_numpy())
    runs = [
        zip(keys[start:end], range(start, end))
        for start, end in pairwise(offsets.tolist())
    ]
    merged = entries.drop_columns("sort_key").take(
        [row_index for _, row_index in merge_runs(runs)]
    )
    merged = merged.append_column("range", pa.repeat(slices["range"][0], len(merged)))
    return merged.append_column("rank", pa.array(np.arange(len(merged))))
