"""Induce one wrapper per host in Spark, equivalent to building a ``Wrapper`` from all of the host's pages.

Pages are parsed map-side. A *layout* is a distinct page shape within a host, and only layouts are shuffled for
alignment. Slot statistics are then aggregated per host and joined back to each layout.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.llm.html.dom import Block, Page, parse_page
from ticketlens.llm.html.wrapper import (
    HOST_SHARE,
    SLOT_SHARE,
    Alignment,
    Shape,
    build_page_shape,
)
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import CHUNK_BYTES, slice_by_bytes
from ticketlens.operators.joins import lookup_join

LAYOUT_KEY = ["host", "layout"]
_PARSED_SCHEMA = (
    "lines string, shape string, layout long, content long, markup string, "
    "blocks array<struct<part: int, text: long, characters: long, linked: long>>"
)
_PARTS_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "place": pa.int32()}))


class PageWrapper:
    """A single-page view of a host's wrapper, deserialized from the ``wrapper`` column of the page's layout."""

    def __init__(self, page: Page, wrapper_json: str) -> None:
        _, groups = build_page_shape(page)
        self.slots = {}
        self._menus = {}
        self._constants = {}
        for part in json.loads(wrapper_json):
            constants = {
                constant["text"]: constant["pages"]
                for constant in part.get("constants") or ()
            }
            for node in groups[part["part"]]:
                self.slots[node], self._menus[node], self._constants[node] = (
                    part["slot"],
                    part["menu"],
                    constants,
                )

    def is_template(self, block: Block, min_pages: int) -> bool:
        constants = self._constants[block.node]
        return bool(constants) and constants.get(_hash_text(block.text), 0) >= min_pages

    def is_menu(self, block: Block) -> bool:
        return block.linked > 0 and self._menus[block.node]


def map_pages(
    df: DataFrame,
    input_cols: list[str],
    func: Callable[..., dict],
    output_ddl: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply ``func`` to each row, replacing ``input_cols`` with the columns defined by ``output_ddl``.

    Rows are processed in chunks of about ``chunk_bytes``, measured on the first input column.
    """
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch[input_cols[0]], chunk_bytes):
                records = map(
                    func, *(batch[name][chunk].to_pylist() for name in input_cols)
                )
                output = pa.RecordBatch.from_pylist(list(records), arrow_schema)
                yield pa.record_batch(
                    batch[chunk].select(passthrough_cols).columns + output.columns,
                    passthrough_cols + arrow_schema.names,
                )

    return df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + output_schema.fields)
    )


def parse_pages(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace ``html`` with the parsed lines, markup, shape, hashes and block statistics, then materialize."""
    return materialize(
        map_pages(df, ["html"], _parse_page_record, _PARSED_SCHEMA, chunk_bytes)
    )


def align_layouts(parsed: DataFrame) -> DataFrame:
    """Align each host's layouts and return ``(host, layout, parts)``.

    Each part has a ``slot`` id and a ``place`` id, the key under which its text occurrences are counted.
    """
    shapes = (
        parsed.select(*LAYOUT_KEY, "shape")
        .distinct()
        .repartition("host")
        .sortWithinPartitions("host", "shape")
    )
    return materialize(
        shapes.mapInArrow(
            _align_batches,
            "host string, layout long, parts array<struct<slot: int, place: int>>",
        )
    )


def explode_layout_parts(layouts: DataFrame) -> DataFrame:
    """Return one ``(host, layout, part, slot, place)`` row per layout part."""
    return layouts.selectExpr(*LAYOUT_KEY, "posexplode(parts) AS (part, ids)").select(
        *LAYOUT_KEY, "part", "ids.*"
    )


def induce_layout_wrappers(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return ``(host, layout, wrapper)``, with menu slots and template texts computed over all of the host's pages."""
    block_expr = "struct(parts[b.part].slot AS slot, parts[b.part].place AS place, b.text, b.characters, b.linked)"
    pages = lookup_join(_deduplicate_by_content(parsed), layouts, LAYOUT_KEY)
    pages = materialize(
        pages.selectExpr(
            "host", "content", f"transform(blocks, b -> {block_expr}) AS blocks"
        )
    )
    blocks = pages.selectExpr("host", "inline(blocks)")
    menus = blocks.groupBy("host", "slot").agg(
        (2 * F.sum("linked") > F.sum("characters")).alias("menu")
    )
    parts = lookup_join(
        explode_layout_parts(layouts), menus, ["host", "slot"], "left"
    ).fillna(False, ["menu"])
    parts = lookup_join(parts, _constants(pages), ["host", "place"], "left")
    wrapper_json = to_json(collect_list(struct("part", "slot", "menu", "constants")))
    return materialize(parts.groupBy(*LAYOUT_KEY).agg(wrapper_json.alias("wrapper")))


def _deduplicate_by_content(parsed: DataFrame) -> DataFrame:
    """Keep one page per host and content hash, so that duplicates are not mistaken for template text."""
    representative = max_by(struct("layout", "blocks"), "markup").alias("chosen")
    return (
        parsed.groupBy("host", "content")
        .agg(representative)
        .select("host", "content", "chosen.*")
    )


def _constants(pages: DataFrame) -> DataFrame:
    """Collect the template text hashes and their page counts for each ``(host, place)``.

    Each text must appear on nearly all pages that populate the place, so a list holds about one page's worth.
    """
    places = pages.selectExpr("host", "explode(array_distinct(blocks.place)) AS place")
    texts = (
        pages.selectExpr("host", "content", "inline(blocks)")
        .select("host", "content", "place", "text")
        .distinct()
    )
    host_counts = pages.groupBy("host").agg(count("*").alias("host_pages"))
    place_counts = places.groupBy("host", "place").agg(count("*").alias("filled"))
    repeated_texts = (
        texts.groupBy("host", "place", "text")
        .agg(count("*").alias("pages"))
        .where("pages > 1")
    )
    return (
        lookup_join(
            lookup_join(repeated_texts, place_counts, ["host", "place"]),
            host_counts,
            "host",
        )
        .where(
            col("pages")
            >= greatest(SLOT_SHARE * col("filled"), HOST_SHARE * col("host_pages"))
        )
        .groupBy("host", "place")
        .agg(collect_list(struct("text", "pages")).alias("constants"))
    )


def _hash_text(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _parse_page_record(html: bytes) -> dict:
    page = parse_page(html.decode(errors="replace"))
    shape, groups = build_page_shape(page)
    part_by_node = {node: part for part, nodes in enumerate(groups) for node in nodes}
    lines = page.lines()
    shape_json = json.dumps(shape)
    return {
        "lines": lines,
        "shape": shape_json,
        "layout": _hash_text(shape_json),
        "content": _hash_text(lines),
        "markup": page.markup(),
        "blocks": [
            (part_by_node[node], _hash_text(text), len(text), link_chars)
            for node, text, link_chars in page.blocks
        ],
    }


def _deserialize_shape(outline: list) -> Shape:
    return Shape(tuple(outline[0]), tuple(map(_deserialize_shape, outline[1])))


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the shapes in a partition. Input must be sorted by host, as only one host's slot tree is kept in memory."""
    current_host = None
    for batch in batches:
        for chunk in slice_by_bytes(batch["shape"], CHUNK_BYTES):
            aligned = []
            for host, rows in groupby(batch[chunk].to_pylist(), itemgetter("host")):
                if host != current_host:
                    current_host, alignment, slot_ids, place_ids = (
                        host,
                        Alignment(),
                        {},
                        {},
                    )
                for row in rows:
                    aligned.append(
                        [
                            (
                                slot_ids.setdefault(slot, len(slot_ids)),
                                place_ids.setdefault(slot.sightings, len(place_ids)),
                            )
                            for slot in alignment.add(
                                _deserialize_shape(json.loads(row["shape"]))
                            )
                        ]
                    )
            yield batch[chunk].select(LAYOUT_KEY).append_column(
                "parts", pa.array(aligned, _PARTS_TYPE)
            )
