"""Upsert redelivered records into a store, keeping the latest record per key instead of the first."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from ticketlens.allocation.pools import get_distinct_links
from ticketlens.functions.text import strip
from ticketlens.ingest.loading import explode_skills
from ticketlens.ingest.validation import (
    REFUSED_ROWS,
    select_rejected_rows,
    select_records_with_provenance,
    validate,
)
from ticketlens.model import (
    LOAD_LABEL,
    PROVENANCE,
    TICKET_FEEDS,
    Feed,
    FeedRows,
    Tracker,
)
from ticketlens.operators.changes import ACTION, upsert
from ticketlens.operators.joins import lookup_join, split_by_keys
from ticketlens.operators.rows import get_latest_per_key, union_all
from ticketlens.scratch import materialize, sized
from ticketlens.sources.store import Store

# Identifies the merge that wrote a row's ``action``. Partitions that are not rewritten keep earlier merges' values.
_MERGE_ID = StructField("merge_id", StringType())


def upsert_records(store: Store, feed: Feed, rows: DataFrame, label: str) -> DataFrame:
    """Upsert a feed of users, engineers or topics into its table. Returns the table with each row's ``action``.

    Invalid rows are skipped and recorded in ``refused_rows``, once per label.
    """
    validated = validate(rows, feed)
    latest = get_latest_per_key(
        _prepare_records(validated, label), [feed.key], ["line_no"]
    )
    store.append({REFUSED_ROWS: select_rejected_rows(validated, feed)}, label)
    store.replace(
        {
            feed.table: upsert(
                store.read(feed.table, PROVENANCE), latest, feed.key, _resolve_record
            )
        }
    )
    return store.read(feed.table, [ACTION])


def upsert_tickets(store: Store, feeds: FeedRows, label: str) -> DataFrame:
    """Upsert the ticket feeds into the tickets table. Returns the table with each row's ``action``.

    A correction overwrites its feed's columns, plus any optional columns for which it has a value. A ticket's
    kind is immutable, so rows from the other feed are rejected as ``wrong_kind``; a new id present in both feeds
    is inserted as a bug. Only partitions containing an updated ticket are rewritten, and tickets that were not
    redelivered bypass the joins.
    """
    validated = {feed: validate(rows, feed) for feed, rows in feeds.items()}
    records = union_all(_prepare_records(rows, label) for rows in validated.values())
    latest = records.groupBy("ticket_id").agg(
        *(
            max_by(
                struct(*records.columns), when(col("kind") == feed.kind, col("line_no"))
            ).alias(feed.name)
            for feed in TICKET_FEEDS
        ),
        *(
            bool_or(col("kind") == feed.kind).alias(f"in_{feed.name}")
            for feed in TICKET_FEEDS
        ),
    )
    latest, stored, merge_id = (
        sized(latest),
        store.read("tickets", PROVENANCE),
        uuid4().hex,
    )
    matched_ids = sized(
        stored.select("ticket_id").join(latest, "ticket_id", "left_semi")
    )
    matched = sized(
        split_by_keys(stored, matched_ids, "ticket_id")[0].join(
            matched_ids, "ticket_id", "left_semi"
        )
    )
    update_candidates, inserts = split_by_keys(latest, matched_ids, "ticket_id")
    merged = sized(upsert(matched, update_candidates, "ticket_id", _resolve_ticket))
    updated_ids = merged.filter(col(ACTION.name) == "updated").select("ticket_id")
    merged = merged.unionByName(
        upsert(matched.limit(0), inserts, "ticket_id", _resolve_ticket)
    )
    changes = merged.filter(col(ACTION.name) != "unchanged").withColumn(
        _MERGE_ID.name, lit(merge_id)
    )

    def apply_changes(rows: DataFrame) -> DataFrame:
        maybe_updated, unchanged = split_by_keys(rows, updated_ids, "ticket_id")
        return union_all(
            [
                unchanged,
                maybe_updated.join(updated_ids, "ticket_id", "left_anti"),
                changes,
            ]
        )

    store.replace(
        store.patch(
            "tickets",
            matched.join(updated_ids, "ticket_id", "left_semi"),
            apply_changes,
        )
    )

    def get_rejects(feed: Feed, rows: DataFrame) -> DataFrame:
        incoming_ids = latest.filter(f"in_{feed.name}").selectExpr("ticket_id AS id")
        kind_conflicts = merged.filter(col("kind") != feed.kind).selectExpr(
            "ticket_id AS id", "kind AS stored_kind"
        )
        kind_conflicts = sized(kind_conflicts.join(incoming_ids, "id", "left_semi"))
        candidates, unmatched = split_by_keys(
            rows.withColumn("id", col("record.ticket_id")), kind_conflicts, "id"
        )
        compared = union_all(
            [lookup_join(candidates, kind_conflicts, "id", "left"), unmatched]
        )
        reasons = coalesce("reasons", when(isnotnull("stored_kind"), "wrong_kind"))
        return select_rejected_rows(compared.withColumn("reasons", reasons), feed)

    store.append(
        {
            REFUSED_ROWS: union_all(
                get_rejects(feed, rows) for feed, rows in validated.items()
            )
        },
        label,
    )
    action = when(col(_MERGE_ID.name) == merge_id, col(ACTION.name)).otherwise(
        "unchanged"
    )
    return (
        store.read("tickets", [ACTION, _MERGE_ID])
        .withColumn(ACTION.name, action)
        .drop(_MERGE_ID.name)
    )


def diff_engineer_skills(tracker: Tracker, engineer_rows: DataFrame) -> DataFrame:
    """Return every stored or desired engineer-topic link with its ``action``: added, removed or kept.

    The desired links of an existing engineer are the known topics in their latest skill list. A list with
    no known topics is treated as an input error and removes nothing.
    """
    latest = engineer_rows.groupBy(strip("engineer_id").alias("engineer_id")).agg(
        max_by("skills", "line_no")
    )
    latest = latest.toDF("engineer_id", "skills").join(
        tracker.engineers, "engineer_id", "left_semi"
    )
    keys = ["engineer_id", "topic_id"]
    desired = (
        lookup_join(explode_skills(latest), tracker.topics, "topic_id", "left_semi")
        .select(*keys)
        .distinct()
    )
    engineers_to_sync = (
        desired.select("engineer_id").distinct().withColumn("relisted", lit(True))
    )
    stored = get_distinct_links(tracker, "engineer_topics").withColumn(
        "stored", lit(True)
    )
    pairs = stored.join(desired.withColumn("wanted", lit(True)), keys, "full")
    action = "CASE WHEN stored IS NULL THEN 'added' WHEN wanted IS NULL AND relisted THEN 'removed' ELSE 'kept' END"
    return lookup_join(pairs, engineers_to_sync, "engineer_id", "left").selectExpr(
        *keys, f"{action} AS action"
    )


def sync_engineer_skills(store: Store, engineer_rows: DataFrame) -> DataFrame:
    """Apply the changes from ``diff_engineer_skills`` to ``engineer_topics`` and return them."""
    changes = materialize(diff_engineer_skills(store.tracker(), engineer_rows))
    store.replace(
        {"engineer_topics": changes.filter("action <> 'removed'").drop("action")}
    )
    return changes


def _prepare_records(validated: DataFrame, label: str) -> DataFrame:
    return select_records_with_provenance(validated).withColumn(
        LOAD_LABEL.name, lit(label)
    )


def _resolve_record(column: str, old: Column, new: Column) -> Column:
    """Return the incoming value, but keep an existing row's provenance columns to preserve load order."""
    is_provenance = column in (field.name for field in PROVENANCE)
    return (
        when(old.isNotNull(), old[column]).otherwise(new[column])
        if is_provenance
        else new[column]
    )


def _resolve_ticket(column: str, old: Column, new: Column) -> Column:
    """Return the value from the feed matching the ticket's kind if it supplies one, otherwise the stored value."""
    inserted = coalesce(*(new[feed.name] for feed in TICKET_FEEDS))
    value = when(old.isNull(), inserted[column])
    for feed in TICKET_FEEDS:
        incoming = new[feed.name]
        kind_matches = old["kind"] == new[feed.name]["kind"]
        if column in feed.cells:
            value = value.when(kind_matches, incoming[column])
        elif column in feed.optional_headers:
            value = value.when(
                kind_matches & incoming[column].isNotNull(), incoming[column]
            )
    return value.otherwise(old[column])
