"""Streaming views of the ticket feeds that do not depend on the order in which rows arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from ticketlens.functions.text import parse_id
from ticketlens.ingest.validation import select_valid_records, validate
from ticketlens.model import BUG_FEED, FEATURE_FEED, LINE_NO, SENT_AT, TABLE_SCHEMAS
from ticketlens.operators.joins import lookup_join, build_id_range_filter, tiled_join
from ticketlens.operators.rows import union_all
from ticketlens.scratch import materialize
from ticketlens.sources.store import Store
from ticketlens.streaming.batches import LatestTable, foreach_labeled_batch

LATEST_FEATURES = LatestTable(
    "latest_features",
    fields=[
        *(TABLE_SCHEMAS["tickets"][col_name] for col_name in FEATURE_FEED.cells),
        LINE_NO,
        SENT_AT,
    ],
    keys=["ticket_id"],
    order=["sent_at", "line_no"],
)
HOURLY_INTAKE = LatestTable(
    "hourly_intake",
    fields=[
        StructField("feed", StringType()),
        StructField("hour_start", TimestampType()),
        *(StructField(name, LongType()) for name in ("delivered", "bad_ids")),
    ],
    keys=["feed", "hour_start"],
    order=["delivered"],
)

_ID_EVENT_FIELDS = [
    StructField("feed", StringType()),
    TABLE_SCHEMAS["tickets"]["ticket_id"],
    LINE_NO,
    SENT_AT,
]
_ALERT_FIELDS = [
    *(
        StructField(name, LongType())
        for name in ("bug_line_no", "feature_line_no", "ticket_id")
    ),
    StructField("bug_first", BooleanType()),
]


def keep_latest_features(feature_rows: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each feature's latest valid record, by ``sent_at`` then ``line_no``, into ``LATEST_FEATURES``."""
    valid_df = select_valid_records(validate(feature_rows, FEATURE_FEED), "sent_at")
    updates_df = valid_df.select(*(field.name for field in LATEST_FEATURES.fields))
    return foreach_labeled_batch(
        updates_df,
        lambda batch_df, label: LATEST_FEATURES.merge(store, batch_df, label),
    )


def count_hourly_intake(
    bug_rows: DataFrame, feature_rows: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain row and invalid id counts per feed and UTC hour in ``HOURLY_INTAKE``.

    Spark's state holds two counters per feed and hour, so late data can always update its window. Rows are
    pre-aggregated before the shuffle, so streams read through ``with_state_partitions`` suffice at any volume.
    """
    counts = (
        _extract_id_events(bug_rows, feature_rows)
        .groupBy("feed", window("sent_at", "1 hour"))
        .agg(
            count("*").alias("delivered"),
            count_if(isnull("ticket_id")).alias("bad_ids"),
        )
        .selectExpr("feed", "window.start AS hour_start", "delivered", "bad_ids")
    )
    # Materialize a replayed batch even if it was already written, since evaluating it updates the state store.
    writer = foreach_labeled_batch(
        counts,
        lambda batch_df, label: HOURLY_INTAKE.merge(
            store, materialize(batch_df), label
        ),
    )
    return writer.outputMode("update")


def alert_on_id_clashes(
    bug_rows: DataFrame,
    feature_rows: DataFrame,
    store: Store,
    within: timedelta = timedelta(weeks=1),
) -> DataStreamWriter:
    """Write one alert per pair of bug and feature rows that share an id and were sent at most ``within`` apart."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store.append(
            {"id_sightings": batch_df.sortWithinPartitions("ticket_id")}, label
        )
        new_events = store.read("id_sightings", _ID_EVENT_FIELDS, only=label)
        prior_events = store.read(
            "id_sightings", _ID_EVENT_FIELDS, without=label
        ).filter(build_id_range_filter(new_events, "ticket_id"))
        prior_events = lookup_join(
            prior_events,
            new_events.select("ticket_id").distinct(),
            "ticket_id",
            "left_semi",
        )
        events = union_all(
            [
                new_events.withColumn("new", lit(True)),
                prior_events.withColumn("new", lit(False)),
            ]
        )
        store.append(
            {"id_clashes": _find_new_conflicts(materialize(events), within)}, label
        )

    return foreach_labeled_batch(
        _extract_id_events(bug_rows, feature_rows).dropna(), process_batch
    )


def read_id_conflicts(store: Store) -> DataFrame:
    return store.read("id_clashes", _ALERT_FIELDS)


def _extract_id_events(bug_rows: DataFrame, feature_rows: DataFrame) -> DataFrame:
    return union_all(
        df.select(
            lit(feed.name).alias("feed"),
            parse_id("ticket_id").alias("ticket_id"),
            "line_no",
            "sent_at",
        )
        for feed, df in ((BUG_FEED, bug_rows), (FEATURE_FEED, feature_rows))
    )


def _find_new_conflicts(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the id conflicts that involve at least one new event.

    Events are joined only within the same or adjacent time buckets, and previously seen bugs are joined
    only to new features, so the cost scales with the number of alerts.
    """
    window_micros = within // timedelta(microseconds=1)
    bucketed_events = events.selectExpr(
        "*",
        "unix_micros(sent_at) AS at",
        f"unix_micros(sent_at) DIV {window_micros} AS slot",
    )
    bugs = bucketed_events.filter(col("feed") == BUG_FEED.name).selectExpr(
        "ticket_id", "slot", "new AS new_bug", "line_no AS bug_line_no", "at AS bug_at"
    )
    features = bucketed_events.filter(col("feed") == FEATURE_FEED.name).selectExpr(
        "ticket_id",
        "explode(sequence(slot - 1, slot + 1)) AS slot",
        "explode(if(new, array(true, false), array(true))) AS new_bug",
        "line_no AS feature_line_no",
        "at AS feature_at",
    )
    pairs = tiled_join(bugs, features, ["ticket_id", "slot", "new_bug"]).filter(
        f"abs(bug_at - feature_at) <= {window_micros}"
    )
    return pairs.selectExpr(
        "bug_line_no",
        "feature_line_no",
        "ticket_id",
        "bug_at <= feature_at AS bug_first",
    )
