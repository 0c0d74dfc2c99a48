"""Load feed rows into a store.

Every load has a label that acts as an idempotency key. Accepted and rejected rows are written once per
label, so a retry neither loses nor duplicates rows, even after a partial failure.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    split,
    struct,
)

from ticketlens.functions.text import is_null_or_empty, parse_id, strip
from ticketlens.ingest.validation import (
    REFUSED_ROWS,
    select_rejected_rows,
    select_records_with_provenance,
    validate,
)
from ticketlens.model import ENGINEER_FEED, Feed
from ticketlens.operators.constraints import (
    KEY_TAKEN,
    apply_rules,
    check_foreign_key,
    check_primary_key,
    is_valid,
)
from ticketlens.operators.rows import deduplicate_with_counts
from ticketlens.scratch import materialize
from ticketlens.sources.csv_feeds import RAGGED_RECORD
from ticketlens.sources.store import Store

log = logging.getLogger(__name__)


def deduplicate_and_validate(df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate rows on all stored columns, keeping the first occurrence, and validate the result."""
    dedup_columns = [
        name
        for name in df.columns
        if name in (*feed.stored_cells, *feed.optional_headers, RAGGED_RECORD)
    ]
    return validate(deduplicate_with_counts(df, dedup_columns, "line_no"), feed)


def validate_with_key_check(
    df: DataFrame, feed: Feed, existing_df: DataFrame | None = None
) -> DataFrame:
    """Validate distinct rows, accepting the first valid row per id unless the id is already in ``existing_df``."""
    return _with_primary_key_check(
        materialize(deduplicate_and_validate(df, feed)), feed, existing_df
    )


def is_loaded(store: Store, table: str, label: str) -> bool:
    return store.has(label, table, REFUSED_ROWS)


def load_feed(
    store: Store,
    feed: Feed,
    df: DataFrame,
    label: str,
    conflict_filter: Column | None = None,
) -> None:
    """Append a feed's new records to its table, record rejected rows with reasons, and silently drop duplicates.

    ``conflict_filter`` limits which existing rows are checked for primary key conflicts.
    """
    if not is_loaded(store, feed.table, label):
        load_validated_rows(
            store,
            feed,
            materialize(deduplicate_and_validate(df, feed)),
            label,
            conflict_filter,
        )


def load_validated_rows(
    store: Store,
    feed: Feed,
    validated_df: DataFrame,
    label: str,
    conflict_filter: Column | None = None,
) -> None:
    """Run the key check and write steps of ``load_feed`` on the output of ``deduplicate_and_validate``."""
    existing_df = store.read(feed.table, without=label)
    existing_df = (
        existing_df if conflict_filter is None else existing_df.filter(conflict_filter)
    )
    _write(store, feed, _with_primary_key_check(validated_df, feed, existing_df), label)


def load_until_error(store: Store, feed: Feed, df: DataFrame, label: str) -> int | None:
    """Load the rows before the first rejected row, record that rejection and skip the rest.

    Returns the ``line_no`` at which the load stopped, or None if the whole feed loaded. Records identical
    to existing ones are skipped, so the corrected feed can be reloaded in full.
    """
    existing_df = store.read(feed.table, without=label)
    already_loaded_df = existing_df.select(
        struct("*").alias("record"), lit(KEY_TAKEN).alias("reasons")
    )
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast all existing records.
    validated_df = materialize(
        validate_with_key_check(df, feed, existing_df).join(
            already_loaded_df.hint("merge"), already_loaded_df.columns, "left_anti"
        )
    )
    failed_line_no, reasons = (
        validated_df.filter(~is_valid())
        .select(F.min("line_no"), min_by("reasons", "line_no"))
        .first()
    )
    if failed_line_no is not None:
        log.warning(
            "the load of %s stopped at line %d: %s", feed.name, failed_line_no, reasons
        )
        validated_df = validated_df.filter(col("line_no") <= failed_line_no)
    _write(store, feed, validated_df, label)
    return failed_line_no


def explode_skills(df: DataFrame) -> DataFrame:
    """Explode ``skills`` into one row per ``;``-separated token, with its position and parsed topic id.

    A null list yields one row with a null token, so that it can be reported.
    """
    tokens_df = df.select(
        "*", posexplode_outer(split("skills", ";")).alias("place", "token")
    )
    return tokens_df.withColumn("topic_id", parse_id("token"))


def load_skills(store: Store, engineer_feed_df: DataFrame, label: str) -> None:
    """Link existing engineers to the existing topics listed in any of their feed rows, once per pair.

    Each token is validated independently. A rejected row holds the invalid token in its ``skills`` field.
    """
    skills_df = engineer_feed_df.select(
        "line_no", "skills", col("engineer_id").alias("delivered_id")
    )
    tokens_df = (
        explode_skills(skills_df)
        .drop("skills")
        .withColumn("engineer_id", strip("delivered_id"))
    )
    rules = {
        "missing_engineer_id": is_null_or_empty("engineer_id"),
        "missing_skills": isnull("token"),
        "bad_skill": isnotnull("token") & isnull("topic_id"),
    }
    validated_df = check_foreign_key(
        apply_rules(tokens_df, rules),
        store.read("engineers"),
        "engineer_id",
        "unknown_engineer",
    )
    validated_df = materialize(
        check_foreign_key(
            validated_df, store.read("topics"), "topic_id", "unknown_topic"
        )
    )

    join_keys = ["topic_id", "engineer_id"]
    existing_df = store.read("engineer_topics", without=label)
    # Force a sort-merge join: links compress so well that Spark would broadcast the entire existing table.
    new_links_df = (
        validated_df.filter(is_valid())
        .select(*join_keys)
        .distinct()
        .join(existing_df.hint("merge"), join_keys, "left_anti")
    )
    raw_values_df = validated_df.selectExpr(
        "line_no", "reasons", "delivered_id AS engineer_id", "token AS skills"
    )
    store.append(
        {
            "engineer_topics": new_links_df,
            REFUSED_ROWS: select_rejected_rows(raw_values_df, ENGINEER_FEED),
        },
        label,
    )


def _with_primary_key_check(
    validated_df: DataFrame, feed: Feed, existing_df: DataFrame | None
) -> DataFrame:
    existing_keys_df = None if existing_df is None else existing_df.select(feed.key)
    return check_primary_key(
        validated_df, col(f"record.{feed.key}"), "line_no", existing_keys_df
    )


def _write(store: Store, feed: Feed, validated_df: DataFrame, label: str) -> None:
    store.append(
        {
            feed.table: select_records_with_provenance(validated_df),
            REFUSED_ROWS: select_rejected_rows(validated_df, feed),
        },
        label,
    )
