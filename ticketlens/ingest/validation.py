"""Validate feed rows and convert them to the target table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    substring,
)

from ticketlens.functions.dates import parse_date, parse_lenient_date
from ticketlens.functions.text import (
    is_null_or_empty,
    is_shorter_than,
    null_if_empty,
    exceeds_max_length,
    parse_id,
    strip,
)
from ticketlens.model import (
    FEATURE,
    MAX_LENGTH,
    MIN_FEATURE_TITLE_LENGTH,
    TABLE_SCHEMAS,
    Feed,
    FeedRows,
)
from ticketlens.operators.constraints import Rules, apply_rules, is_valid
from ticketlens.operators.rows import union_all
from ticketlens.sources.csv_feeds import RAGGED_RECORD
from ticketlens.sources.store import Store

REFUSED_ROWS = "refused_rows"
QUARANTINED_ROWS = "quarantined_rows"
VALID_ROWS = "valid_rows"

# Maps each non-string column to its parser and the rejection reason used when parsing fails.
_CONVERSIONS = {
    "ticket_id": (parse_id, "bad_ticket_id"),
    "topic_id": (parse_id, "bad_topic_id"),
    "published_on": (parse_date, "bad_date"),
}


def validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``record``, the row in the target table's schema, and ``reasons``, the rules that it violates.

    Ids and dates must be parseable. Text must fit its column's maximum length, though excess trailing
    spaces are truncated rather than rejected. All user, engineer and topic fields are required. Ticket text
    fields are optional, except that feature titles have a minimum length. Only ids and dates are trimmed.
    """
    columns = [
        *feed.stored_cells,
        *(column for column in feed.optional_headers if column in df.columns),
    ]
    return apply_rules(
        df.withColumn("record", _build_record(feed, columns)),
        _build_rules(feed, columns, RAGGED_RECORD in df.columns),
    )


def select_valid_records(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid records with their ``line_no`` and any extra columns."""
    return validated_df.filter(is_valid()).select("record.*", "line_no", *extra_columns)


def select_records_with_provenance(validated_df: DataFrame) -> DataFrame:
    """Return the valid records with the provenance columns ``line_no`` and ``loaded_at``."""
    return select_valid_records(validated_df).withColumn(
        "loaded_at", current_timestamp()
    )


def select_rejected_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows in the schema shared by all feeds: feed, line_no, reasons and a map of raw values."""
    raw_columns = [
        name
        for name in validated_df.columns
        if name in (*feed.cells, *feed.optional_headers, RAGGED_RECORD)
    ]
    raw_values = map_from_arrays(lit(raw_columns), array(*raw_columns))
    return validated_df.filter(~is_valid()).select(
        lit(feed.name).alias("feed"), "line_no", "reasons", raw_values.alias("cells")
    )


def quarantine(store: Store, feeds: FeedRows) -> None:
    """Validate each row independently and write it to ``valid_rows`` or ``quarantined_rows``, without a shuffle."""
    validated_by_feed = {feed: validate(df, feed) for feed, df in feeds.items()}
    valid_dfs = (
        select_valid_records(df).withColumn("feed", lit(feed.name))
        for feed, df in validated_by_feed.items()
    )
    invalid_dfs = (
        select_rejected_rows(df, feed) for feed, df in validated_by_feed.items()
    )
    store.replace(
        {VALID_ROWS: union_all(valid_dfs), QUARANTINED_ROWS: union_all(invalid_dfs)}
    )


def _get_cell_text(feed: Feed, column: str) -> Column:
    return strip(column) if column == feed.key else col(column)


def _build_record(feed: Feed, columns: list[str]) -> Column:
    values = {"kind": lit(feed.kind)}
    for column in columns:
        if column == "published_on" and feed.lenient_dates:
            values[column] = parse_lenient_date(column)
        elif column in _CONVERSIONS:
            values[column] = _CONVERSIONS[column][0](column)
        else:
            values[column] = null_if_empty(
                substring(_get_cell_text(feed, column), 1, MAX_LENGTH[column])
            )
    record_fields = (
        (
            values[field.name]
            if field.name in values
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in TABLE_SCHEMAS[feed.table]
    )
    return struct(*record_fields)


def _build_rules(feed: Feed, columns: list[str], from_csv: bool) -> Rules:
    rules = (
        {"bad_line_no": isnull("line_no"), RAGGED_RECORD: isnotnull(RAGGED_RECORD)}
        if from_csv
        else {}
    )
    for column in columns:
        is_null = isnull(f"record.{column}")
        if column in _CONVERSIONS:
            is_optional = column in feed.optional_headers
            rules[_CONVERSIONS[column][1]] = (
                (is_null & ~is_null_or_empty(strip(column))) if is_optional else is_null
            )
            continue
        if feed.kind is None:
            rules[f"missing_{column}"] = is_null
        if (feed.kind, column) == (FEATURE, "title"):
            rules["short_title"] = is_shorter_than(column, MIN_FEATURE_TITLE_LENGTH)
        rules[f"long_{column}"] = exceeds_max_length(
            _get_cell_text(feed, column), MAX_LENGTH[column]
        )
    return rules
