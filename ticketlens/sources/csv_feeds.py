"""Read and write feeds as UTF-8 CSV files with a header row."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    struct,
    to_csv,
    when,
)

from ticketlens.functions.text import null_if_empty
from ticketlens.model import Feed
from ticketlens.operators.ranking import with_global_position
from ticketlens.scratch import materialize
from ticketlens.sources.csv_lines import BLOCK_KEYS, CsvFiles

RAGGED_RECORD = "ragged_record"

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace in fields.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class FeedLayoutError(ValueError):
    """Raised when a file's header cannot be mapped to the feed's columns."""


def write_csv_feed(rows: DataFrame, feed: Feed, path: str) -> None:
    """Write ``rows`` to a new directory, preserving column order and using the feed's header names."""
    columns = (
        null_if_empty(col(name).cast("string")).alias(feed.headers.get(name, name))
        for name in rows.columns
    )
    rows.select(*columns).write.options(header=True, **_CSV_OPTIONS).csv(path)


def to_csv_record(columns: Sequence[str]) -> Column:
    """Serialize string columns to a CSV record as ``write_csv_feed`` does, without the line terminator."""
    return to_csv(
        struct(*(null_if_empty(name).alias(name) for name in columns)), _CSV_OPTIONS
    )


class CsvFeed:
    """A CSV file or directory. Columns are matched by header name, so files may reorder them or include extras.

    ``fingerprint`` is a content hash that does not change when the files are copied, renamed or touched.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        self._files = CsvFiles(spark, path)
        self.fingerprint = f"{self._files.checksum:016x}"
        if not self._files.headers:
            raise FeedLayoutError(f"{path} holds no file with a header for {feed.name}")
        self._columns = {
            file: _columns(feed, header, unquote(file))
            for file, header in self._files.headers.items()
        }
        self._layouts = list(dict.fromkeys(self._columns.values()))
        self._cells = [
            name
            for name in (*feed.cells, *feed.optional_headers)
            if any(name in x for x in self._layouts)
        ]
        if len({"line_no" in layout for layout in self._layouts}) > 1:
            raise FeedLayoutError(
                f"either all files in {path} have the column line_no or none does"
            )

    def rows(self, line_numbers: bool = True) -> DataFrame:
        """Parse the records into ``line_no``, the feed's columns and ``ragged_record``.

        Values are read verbatim, and empty fields become null. For a malformed record (wrong field count or an
        unclosed quote), ``ragged_record`` holds the raw text. Files may supply a unique ``line_no``; otherwise
        records are numbered by file name and position within the file. Set ``line_numbers=False`` to omit
        the column and skip that extra pass.
        """
        records_df = self._files.records(
            {file: self._layouts.index(names) for file, names in self._columns.items()}
        )
        parsed_df = records_df.withColumns(
            {
                f"cells_{i}": _parse_record(i, names)
                for i, names in enumerate(self._layouts)
            }
        )
        corrupt_record = when(
            col("unclosed") | self._cell(RAGGED_RECORD).isNotNull(), col("record")
        )
        columns = [*map(self._cell, self._cells), corrupt_record.alias(RAGGED_RECORD)]
        if not line_numbers:
            return parsed_df.select(*columns)
        if "line_no" in self._layouts[0]:
            return parsed_df.select(
                self._cell("line_no").try_cast("bigint").alias("line_no"), *columns
            )
        numbered_df = with_global_position(
            materialize(parsed_df.select(*BLOCK_KEYS, "row", *columns)),
            [],
            BLOCK_KEYS,
            "row",
            "place",
        )
        return numbered_df.select(
            (col("place") + 1).alias("line_no"), *self._cells, RAGGED_RECORD
        )

    def _cell(self, name: str) -> Column:
        field_paths = (
            f"cells_{i}.{name}"
            for i, names in enumerate(self._layouts)
            if name in (*names, RAGGED_RECORD)
        )
        return coalesce(*field_paths).alias(name)


def read_csv_feed(
    spark: SparkSession, path: str, feed: Feed, *, line_numbers: bool = True
) -> DataFrame:
    """Read a CSV feed into a DataFrame. See ``CsvFeed.rows``."""
    return CsvFeed(spark, path, feed).rows(line_numbers)


def _columns(feed: Feed, header: str, file: str) -> tuple[str, ...]:
    """Map a CSV header to feed column names, rejecting missing required columns and duplicate feed columns."""
    header_names = next(csv.reader([header]))
    column_by_header = {
        name: column
        for column, name in {
            "line_no": "line_no",
            **feed.headers,
            **feed.optional_headers,
        }.items()
    }
    for name, column in column_by_header.items():
        if header_names.count(name) > 1 or (
            column in feed.cells and name not in header_names
        ):
            problem = "repeats" if name in header_names else "lacks"
            raise FeedLayoutError(
                f"the header of {file} {problem} the column {name} ({feed.name}.{column})"
            )
    return tuple(
        column_by_header.get(name, f"_unused_{i}")
        for i, name in enumerate(header_names)
    )


def _parse_record(layout_id: int, columns: Sequence[str]) -> Column:
    """Parse records of one layout, prepending an empty field so the parser keeps a leading byte order mark."""
    schema = ", ".join(f"{name} string" for name in ("_empty", *columns, RAGGED_RECORD))
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": RAGGED_RECORD}
    return when(
        col("layout") == layout_id,
        from_csv(concat(lit(","), "record"), schema, options),
    )
