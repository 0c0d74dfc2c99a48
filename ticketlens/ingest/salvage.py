"""Recover malformed ticket rows that a load would reject or parse incorrectly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    try_add,
)

from ticketlens.functions.text import is_null_or_empty, null_if_empty, parse_id, strip
from ticketlens.model import FEEDS, STATUSES, Feed, FeedRows
from ticketlens.operators.ranking import with_position
from ticketlens.operators.rows import deduplicate_with_counts, union_all

# A record boundary is the start of a ticket record embedded in a text field: its id (if present), topic and status.
_ID = r"(?:[\r\n]++([+-]?[0-9]++))?"
_TOPIC = r"\h*+([+-]?[0-9]++)\h*+"
_LISTED_STATUS = rf"\h*+(?i:(?:en )?(?:{'|'.join(STATUSES)}))\h*+"

# To avoid false matches, an unknown status must be followed by a title with a letter and the text's opening quote.
_SHORT_CELL = r'[^,"\r\n]{0,100}+'
_TITLE_THEN_QUOTE = rf',(?=[^,]*\p{{L}}){_SHORT_CELL},(?:{_SHORT_CELL},)?"'
_OTHER_STATUS = rf"(?![0-9]){_SHORT_CELL}(?={_TITLE_THEN_QUOTE})"
_RECORD_BOUNDARY = rf"{_ID},{_TOPIC},({_LISTED_STATUS}|{_OTHER_STATUS}),"

# An embedded record extends to the next boundary: its title, an optional date or environment, and its text.
_EMBEDDED_RECORD = rf"(?s){_RECORD_BOUNDARY}.*?(?={_RECORD_BOUNDARY}|\z)"
_RECORD_FIELDS = rf'(?s)\A{_RECORD_BOUNDARY}([^,"]*)(?:,([^,"]*)(?=,|\z))?,?"?(.*?)"?\z'


def assign_serial_ids(tickets_df: DataFrame, feeds: FeedRows) -> DataFrame:
    """Generate sequential ids, in load order, for the distinct feed rows that have no id.

    Numbering starts above the highest existing or incoming id, and fails on 64-bit overflow.
    """
    incoming_id_dfs = (
        df.select(parse_id("ticket_id").alias("ticket_id")) for df in feeds.values()
    )
    max_id = (
        union_all([tickets_df.select("ticket_id"), *incoming_id_dfs])
        .select(F.max("ticket_id"))
        .first()[0]
    )
    missing_id_df = union_all(
        deduplicate_with_counts(
            df.filter(is_null_or_empty(strip("ticket_id"))), feed.cells[1:], "line_no"
        ).select(
            lit(FEEDS.index(feed)).alias("feed_no"),
            lit(feed.name).alias("feed"),
            "line_no",
        )
        for feed, df in feeds.items()
    )
    next_id = try_add(col("position") + 1, lit(max(max_id or 0, 0)))
    return with_position(missing_id_df, [], ["feed_no", "line_no"]).select(
        "feed",
        "line_no",
        coalesce(next_id, raise_error("ticket ids would pass 64 bits")).alias(
            "ticket_id"
        ),
    )


def split_fused_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Split ticket rows whose last field contains subsequent records because of a missing closing quote.

    ``part`` 1 is the original row with its last field truncated at the first record boundary, and each
    embedded record becomes another part. Fields remain strings, so the parts can be loaded like any feed
    row. An unrecoverable field, usually the id, is null; ``assign_serial_ids`` can generate a new id.
    """
    last_column = col(feed.cells[-1])

    def parse_record(record: Column) -> Column:
        values = (
            null_if_empty(regexp_extract(record, _RECORD_FIELDS, group))
            for group in range(1, 7)
        )
        return struct(
            *(
                value.alias(column)
                for value, column in zip(values, feed.cells, strict=True)
            )
        )

    truncated_text = null_if_empty(split(last_column, _RECORD_BOUNDARY, 2)[0])
    first_record = struct(*feed.cells[:-1], truncated_text.alias(feed.cells[-1]))
    embedded_records = transform(
        regexp_extract_all(last_column, lit(_EMBEDDED_RECORD), 0), parse_record
    )
    return (
        df.filter(last_column.rlike(_RECORD_BOUNDARY))
        .select(
            "line_no",
            posexplode(concat(array(first_record), embedded_records)).alias(
                "index", "cells"
            ),
        )
        .select(
            lit(feed.name).alias("feed"),
            "line_no",
            expr("index + 1").alias("part"),
            "cells.*",
        )
    )
