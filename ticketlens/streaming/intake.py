"""Ingest streaming bug reports and run downstream callbacks on each micro-batch's new tickets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField

from ticketlens.allocation.assignments import SKIPPED_TICKETS, append_teams
from ticketlens.allocation.authors import (
    assign_first_fit,
    compute_quota_ranges,
    count_quota_usage,
)
from ticketlens.allocation.pools import engineer_loads
from ticketlens.functions.text import parse_id
from ticketlens.functions.tickets import is_bug
from ticketlens.ingest.loading import load_feed
from ticketlens.model import BUG_FEED, LINE_NO
from ticketlens.operators.joins import build_id_range_filter
from ticketlens.sources.store import Store
from ticketlens.streaming.batches import SummaryTable, foreach_labeled_batch

BUG_HEAVY_TOPICS = "bug_heavy_topics"

_PRE_STREAM_LABEL = "before-stream"
_TOPIC_COUNT_FIELDS = [
    StructField(name, LongType()) for name in ("topic_id", "total_bugs", "new_bugs")
]
_ENGINEER_LOAD_SUMMARY = SummaryTable("engineer_loads", ["ticket_engineers"])
_QUOTA_USAGE_SUMMARY = SummaryTable("bug_quota_taken", ["users", "ticket_authors"])
_QUOTA_RANGE_FIELDS = [
    *(StructField(name, StringType()) for name in ("user_id", "kind")),
    *(StructField(name, LongType()) for name in ("first", "last")),
]

# Called with the tickets that a batch inserted and the batch's label. Must be idempotent.
BatchCallback = Callable[[DataFrame, str], None]


def load_bugs(
    bug_rows: DataFrame, store: Store, *callbacks: BatchCallback
) -> DataStreamWriter:
    """Validate each batch, append bugs with new ids to the tickets table, and record the rejected rows.

    Each batch reads only the stored tickets in the id ranges that cover its own ids.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ids = batch_df.select(parse_id("ticket_id").alias("ticket_id"))
        load_feed(
            store, BUG_FEED, batch_df, label, build_id_range_filter(ids, "ticket_id")
        )
        for callback in callbacks:
            callback(store.read("tickets", [LINE_NO], only=label), label)

    return foreach_labeled_batch(bug_rows, process_batch)


def team_assigner(store: Store, seed: int = 0) -> BatchCallback:
    """Return a callback that assigns teams to new bugs in arrival order, using engineers' remaining capacity."""

    def assign_teams(bugs: DataFrame, label: str) -> None:
        if _ENGINEER_LOAD_SUMMARY.is_stale(store):
            _ENGINEER_LOAD_SUMMARY.save(
                store, engineer_loads(store.read("ticket_engineers"))
            )
        loads = store.read(_ENGINEER_LOAD_SUMMARY.name)
        skipped = append_teams(store, bugs, ["line_no"], label, loads, seed)
        if _ENGINEER_LOAD_SUMMARY.is_stale(store):
            combined_loads = loads.union(
                engineer_loads(store.read("ticket_engineers", only=label))
            )
            _ENGINEER_LOAD_SUMMARY.save(
                store,
                combined_loads.groupBy("engineer_id").agg(F.sum("load").alias("load")),
            )
        store.append({SKIPPED_TICKETS: skipped}, label)

    return assign_teams


def author_assigner(store: Store) -> BatchCallback:
    """Return a callback that assigns each new bug, in arrival order, to the first user by id with quota left.

    Quota ranges are precomputed, so the only state to update between batches is the total quota used.
    The ranges are recomputed when another job has changed the users or the author links.
    """

    def save_quota_usage(quota_used: int) -> None:
        _QUOTA_USAGE_SUMMARY.save(
            store, store.spark.range(quota_used, quota_used + 1, numPartitions=1)
        )

    def assign_authors(bugs: DataFrame, label: str) -> None:
        if store.has(label, "ticket_authors"):
            return
        if _QUOTA_USAGE_SUMMARY.is_stale(store):
            tracker = store.tracker()
            quota_ranges = compute_quota_ranges(
                tracker.users,
                count_quota_usage(tracker.tickets, tracker.ticket_authors),
            )
            store.replace({"bug_quota": quota_ranges.filter(is_bug())})
            save_quota_usage(0)
        quota_used = store.read(_QUOTA_USAGE_SUMMARY.name).first()[0]
        bug_count = bugs.count()
        batch_ranges = store.read("bug_quota", _QUOTA_RANGE_FIELDS).filter(
            f"last >= {quota_used} AND first < {quota_used + bug_count}"
        )
        store.append(
            {
                "ticket_authors": assign_first_fit(
                    bugs, batch_ranges, ["line_no"], skip=quota_used
                )
            },
            label,
        )
        save_quota_usage(quota_used + bug_count)

    return assign_authors


def heavy_topic_publisher(store: Store, more_than: int = 10) -> BatchCallback:
    """Return a callback that incrementally updates ``bug_heavy_topics``. Existing bugs are counted only once."""

    def publish() -> None:
        counts = store.read("topic_bug_counts", _TOPIC_COUNT_FIELDS).join(
            store.read("topics"), "topic_id"
        )
        totals = counts.groupBy("topic_name").agg(
            *(F.sum(name).alias(name) for name in ("total_bugs", "new_bugs"))
        )
        store.replace({BUG_HEAVY_TOPICS: totals.filter(col("total_bugs") > more_than)})

    def append_counts(bugs: DataFrame, label: str, is_new: bool = True) -> None:
        counts = bugs.groupBy("topic_id").agg(count("*"), count_if(lit(is_new)))
        store.append(
            {"topic_bug_counts": counts.toDF("topic_id", "total_bugs", "new_bugs")},
            label,
        )
        publish()

    if not store.exists(BUG_HEAVY_TOPICS):
        append_counts(
            store.read("tickets").filter(is_bug()), _PRE_STREAM_LABEL, is_new=False
        )
    return append_counts
