"""Write pages to a directory of ``.warc.gz`` files, and read them back.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports, and task retries
do not produce duplicate records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    sha1,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import CHUNK_BYTES, slice_by_bytes, encode_utf8
from ticketlens.llm.warc.records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    decode_records,
    encode_record,
)
from ticketlens.operators.joins import lookup_join
from ticketlens.sources.files import FileSystem, escape_glob

CAPTURE_FIELDS = {
    "file": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "fetched_at": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per row of ``(page_id, url, html, fetched_at)`` to a directory that must not already exist.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest page id becomes a response record, and its duplicates become revisit
    records that refer to it. Rows tied for that id are all responses, and null ids sort lowest. Smaller payloads are
    always responses. A null URL is written as ``about:blank``, and a null timestamp as the Unix epoch.
    """
    normalized = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        zeroifnull(unix_seconds(col("fetched_at").cast("timestamp"))).alias("seconds"),
        encode_utf8("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    large_payloads = normalized.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = large_payloads.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    records = lookup_join(
        normalized, materialize(originals.drop("copies")), "digest", "left"
    )
    records = records.select(
        *normalized.columns, nullif("original", "page_id").alias("refers_to")
    )

    lines = records.mapInArrow(_lines, "line binary").select(col("line").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    fs = FileSystem(pages.sparkSession, path)
    for name in fs.names(path, "part-*.txt"):
        fs.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record, with the ``CAPTURE_FIELDS`` and a ``payload`` that is null for revisit records."""
    record_struct = pa.struct({**CAPTURE_FIELDS, "payload": pa.binary()})

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in iter_archive_contents(batches):
            for records in batched(decode_records(content), _RECORDS_PER_BATCH):
                rows = [
                    (file_name, offset, length, *record)
                    for offset, length, record in records
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, record_struct))

    return list_archive_files(spark, path).mapInArrow(
        parse_records, from_arrow_schema(pa.schema(record_struct))
    )


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive in a directory, as input for ``iter_archive_contents``."""
    return spark.read.load(
        escape_glob(path), "binaryFile", pathGlobFilter="*.warc.gz"
    ).select("path", "content")


def iter_archive_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    """Yield the file name and bytes of each archive."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield path.rpartition("/")[2], memoryview(content.as_buffer())


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["payload"], CHUNK_BYTES):
            pages = zip(*(column.to_pylist() for column in batch[chunk].columns))
            yield pa.record_batch(
                {
                    "line": pa.array(
                        [_encode_record_line(*page) for page in pages], pa.binary()
                    )
                }
            )


def _encode_record_line(
    page_id: int | None,
    url: str,
    epoch_seconds: int,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    """Encode a compressed record without its trailing zero byte, which Spark's text writer adds as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is not zero, an empty
    member is appended.
    """
    timestamp = (
        datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")
    )
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    member = encode_record(
        WarcRecord(
            page_id,
            url,
            timestamp,
            record_type,
            refers_to,
            len(payload),
            digest,
            stored_payload,
        )
    )
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
