"""Detect record boundaries in multiline CSV files so that a file of any size can be read in parallel.

A quote at the start of a field opens it, and the next unescaped (not doubled) quote closes it; any other quote is a
literal character. A line break outside quotes ends the record. A quote that is still open at the end of the file
corrupts only the record on the line where it appears.

A line therefore starts either inside or outside a quoted field, and a task cannot tell which for its first line. A
first pass computes each block's final quote state for both cases. Chaining these gives each block's actual start state.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, struct

from ticketlens.functions.text import WHITE_SPACE
from ticketlens.scratch import materialize

# Pickle this module's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEYS = ["file", "block"]

_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_TEXT_PATTERN = r'(?:[^",\r\n][^,\r\n]*)?'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}")?{_UNQUOTED_TEXT_PATTERN}'
_OPEN_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN}[,\r\n])*"{_QUOTED_TEXT_PATTERN}'
# Match lines that end inside a quoted field: the first for lines starting outside quotes, the second for inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_OPEN_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED_TEXT_PATTERN}(?:"{_UNQUOTED_TEXT_PATTERN}[,\r\n]{_OPEN_QUOTE_PATTERN})?\z',
)
_NO_CLOSING_QUOTE_PATTERN = rf"\A{_QUOTED_TEXT_PATTERN}\z"
_CR_RECORD_PATTERN = re.compile(
    rf"((?:{_FIELD_PATTERN},)*{_FIELD_PATTERN})(?:\r|\Z)|([^\r]+)\r?".encode()
)
_BLANK_LINE_PATTERN = (
    rb"\A(?:" + b"|".join(space.encode() for space in WHITE_SPACE) + rb")*\z"
)
_MAX_HEADER_BYTES = 1 << 16
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_BLOCK_SUMMARY_SCHEMA = "path string, block long, header string, checksum long, last_quote long, ends_inside array<boolean>"
_FRAGMENT_SCHEMA = "file int, layout int, block long, row long, record binary, unclosed boolean, continues boolean, whole boolean"


class _BlockStartState(NamedTuple):
    """A block's initial parser state. ``unclosed`` is the index of its line with an unclosed quote, or -1."""

    file: int
    layout: int
    inside: bool
    unclosed: int


class CsvFiles:
    """The CSV files under a path. ``headers`` maps each file to its first non-blank line, sorted by file name.

    ``checksum`` depends only on line content, not on file names, timestamps or block boundaries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Both passes must use the same file splits, even if executors are added or removed in between.
        if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
            spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        self._lines = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "binary(value) AS line",
        )
        pruned_line_expr = (
            """if(block = 0 OR contains(string(line), '"'), line, binary('')) AS line"""
        )
        hashed_df = self._lines.selectExpr(
            "path", "block", pruned_line_expr, "xxhash64(line) AS hash"
        )
        self._blocks = sorted(
            hashed_df.mapInArrow(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA).collect()
        )
        self.headers = {
            block.path: block.header for block in self._blocks if block.header
        }
        self.checksum = sum(block.checksum for block in self._blocks) % 2**64

    def records(self, layout_by_path: dict[str, int]) -> DataFrame:
        """Return every non-blank ``record`` after the header, tagged with its file's ``layout``.

        ``BLOCK_KEYS`` and ``row`` define the record order, and ``unclosed`` flags records with an unclosed quote.
        """
        starts = {}
        for file_id, (path, blocks) in enumerate(
            groupby(self._blocks, attrgetter("path"))
        ):
            starts |= _resolve_start_states(
                list(blocks), file_id, layout_by_path.get(path, -1)
            )
        fragments_df = self._lines.mapInArrow(
            partial(_extract_fragments, starts), _FRAGMENT_SCHEMA
        )
        fragments_df = fragments_df.withColumn("record", col("record").cast("string"))
        if any(start.inside for start in starts.values()):
            fragments_df = _merge_fragments(materialize(fragments_df))
        return fragments_df.select(*BLOCK_KEYS, "row", "layout", "record", "unclosed")


def _resolve_start_states(
    blocks: list[Row], file_id: int, layout_id: int
) -> Iterator[tuple[tuple[str, int], _BlockStartState]]:
    states = [False]
    for block in blocks:
        states.append(block.ends_inside[states[-1]])
    # An unclosed quote is the file's last unescaped quote, so no quoted field can open after it.
    unclosed_block = (
        max(i for i, block in enumerate(blocks) if block.last_quote >= 0)
        if states[-1]
        else len(blocks)
    )
    for index, block in enumerate(blocks):
        unclosed_line = block.last_quote if index == unclosed_block else -1
        yield (block.path, block.block), _BlockStartState(
            file_id, layout_id, states[index] and index <= unclosed_block, unclosed_line
        )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    def split_batches() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for name in ("path", "block")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield (
                    batch["path"][start].as_py(),
                    batch["block"][start].as_py(),
                ), batch[start:end]

    return (
        (block_key, map(itemgetter(1), group))
        for block_key, group in groupby(split_batches(), itemgetter(0))
    )


def _matches(lines: pa.Array, pattern: str | bytes) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _compute_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes. A line either overwrites, preserves or toggles the state."""
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(1, len(from_inside) + 1), 0)
    )
    toggle_counts = np.append(0, np.cumsum(from_outside & ~from_inside))
    return np.append(initial_state, from_inside)[last_reset] ^ (
        (toggle_counts[1:] - toggle_counts[last_reset]) % 2 == 1
    )


def _first_record(lines: Iterable[pa.Scalar]) -> str:
    """Return the first non-blank record, or an empty string if there is none."""
    decoded_lines = (
        bytes(line.as_buffer()[:_MAX_HEADER_BYTES]).decode(errors="replace")
        for line in lines
    )
    return next(
        (
            record
            for text in decoded_lines
            for record in text.split("\r")
            if record.strip(WHITE_SPACE)
        ),
        "",
    )


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, block), block_batches in _group_by_block(batches):
        header, checksum, last_quote, line_count, ends_inside = (
            "",
            np.zeros(1, np.int64),
            -1,
            0,
            [False, True],
        )
        for batch in block_batches:
            lines = batch["line"]
            if block == 0 and not header:
                header = _first_record(lines)
            transitions = [
                _matches(lines, pattern) for pattern in _ENDS_IN_QUOTES_PATTERNS
            ]
            ends_inside = [
                bool(_compute_quote_states(*transitions, state)[-1])
                for state in ends_inside
            ]
            last_quote = int(
                (
                    line_count
                    + np.flatnonzero(~_matches(lines, _NO_CLOSING_QUOTE_PATTERN))
                ).max(initial=last_quote)
            )
            checksum += batch["hash"].to_numpy().sum()
            line_count += len(batch)
        summary = {
            "path": path,
            "block": block,
            "header": header,
            "checksum": checksum[0],
            "last_quote": last_quote,
        }
        yield pa.RecordBatch.from_pylist([{**summary, "ends_inside": ends_inside}])


def _extract_fragments(
    starts: dict[tuple[str, int], _BlockStartState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's records. The first and last may be fragments of records that span blocks."""
    for (path, block), block_batches in _group_by_block(batches):
        start, next_row = starts[path, block], 0
        for records, unclosed, is_complete in _assemble_records(
            (batch["line"] for batch in block_batches), start
        ):
            keep_mask = ~_matches(records, _BLANK_LINE_PATTERN) | (not is_complete)
            row_numbers = np.arange(next_row, next_row := next_row + keep_mask.sum())
            is_continuation = start.inside & (row_numbers == 0)
            block_metadata = {
                "file": np.int32(start.file),
                "layout": np.int32(start.layout),
                "block": block,
            }
            record_columns = {
                "row": row_numbers,
                "record": records.filter(keep_mask),
                "unclosed": unclosed[keep_mask],
                "continues": is_continuation,
            }
            columns = {
                name: np.full(len(row_numbers), value)
                for name, value in block_metadata.items()
            } | record_columns
            is_data_row = (row_numbers > 0) | (block > 0)
            yield pa.record_batch(
                {**columns, "whole": is_complete & ~is_continuation}
            ).filter(is_data_row)


def _assemble_records(
    line_batches: Iterable[pa.Array], start: _BlockStartState
) -> Iterator[tuple[pa.Array, np.ndarray, bool]]:
    """Yield batches of a block's records, each with an unclosed-quote mask and whether they end in the block."""
    in_quotes = start.inside
    line_count = 0
    pending_lines = pa.array([], pa.binary())
    is_continuation = start.inside
    for lines in line_batches:
        valid_mask = (
            np.arange(line_count, line_count := line_count + len(lines))
            != start.unclosed
        )
        states = _compute_quote_states(
            *(
                _matches(lines, pattern) & valid_mask
                for pattern in _ENDS_IN_QUOTES_PATTERNS
            ),
            in_quotes,
        )
        offsets = np.append(0, np.flatnonzero(~states) + 1 + len(pending_lines)).astype(
            np.int32
        )
        lines = pa.concat_arrays([pending_lines, lines])
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n")
        )
        in_quotes = states[-1]
        pending_lines = lines[offsets[-1] :]
        if len(records):
            yield *_split_on_carriage_returns(
                records, ~valid_mask[~states], is_continuation
            ), True
            is_continuation = False
    if len(pending_lines):
        yield from _emit_partial_record(
            b"\n".join(pending_lines.to_pylist()), is_continuation
        )


def _split_on_carriage_returns(
    records: pa.Array, unclosed: np.ndarray, starts_in_quotes: bool
) -> tuple[pa.Array, np.ndarray]:
    """Strip the carriage return from CRLF line endings and split records on any other unquoted one."""
    records = pc.if_else(
        pc.ends_with(records, "\r"), pc.binary_slice(records, 0, -1), records
    )
    if not pc.any(pc.match_substring(records, "\r")).as_py():
        return records, unclosed
    segments = []
    for index, (record, is_unclosed) in enumerate(zip(records.to_pylist(), unclosed)):
        segments += (
            _parts(record, starts_in_quotes and index == 0)
            if b"\r" in record
            else [(record, is_unclosed)]
        )
    return pa.array(map(itemgetter(0), segments), pa.binary()), np.fromiter(
        map(itemgetter(1), segments), bool
    )


def _parts(text: bytes, starts_in_quotes: bool) -> list[tuple[bytes, bool]]:
    """Split on unquoted carriage returns into ``(segment, is_unclosed)`` pairs. The last segment is empty."""
    matches = _CR_RECORD_PATTERN.findall(b'"' * starts_in_quotes + text)
    (first, is_unclosed), *rest = (
        (valid or unclosed, bool(unclosed)) for valid, unclosed in matches
    )
    return [(first[starts_in_quotes:], is_unclosed), *rest]


def _emit_partial_record(
    text: bytes, starts_in_quotes: bool
) -> Iterator[tuple[pa.Array, np.ndarray, bool]]:
    """Yield the remaining complete records, then the trailing fragment, of a block that ends inside quotes."""
    *complete_records, (fragment, _) = _parts(text + b'"', starts_in_quotes)[:-1]
    yield pa.array([record for record, _ in complete_records], pa.binary()), np.zeros(
        len(complete_records), bool
    ), True
    yield pa.array([fragment[:-1]], pa.binary()), np.zeros(1, bool), False


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span blocks. The window processes at most two rows per block."""
    record_number = count_if(~col("continues")).over(
        Window.partitionBy("file").orderBy("block", "row")
    )
    merged_df = (
        fragments_df.filter("NOT whole")
        .withColumn("number", record_number)
        .groupBy("file", "layout", "number")
        .agg(
            F.min(struct("block", "row")).alias("start"),
            expr(r"listagg(record, '\n') WITHIN GROUP (ORDER BY block) AS record"),
            bool_or("unclosed").alias("unclosed"),
        )
    )
    return fragments_df.filter("whole").unionByName(
        merged_df.select("*", "start.*"), allowMissingColumns=True
    )
