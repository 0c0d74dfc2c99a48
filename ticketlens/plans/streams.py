"""Replay the recorded feeds through the streaming jobs, with restarts, and return the stored results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketlens.allocation.pools import with_team_columns
from ticketlens.model import BUG_FEED, FEATURE_FEED, LINE_NO, TICKET_FEEDS
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES
from ticketlens.sources.store import Store
from ticketlens.sources.tables import read_feeds
from ticketlens.sources.working_copy import WorkingCopy, new_store
from ticketlens.streaming import intake, monitors
from ticketlens.streaming.batches import with_state_partitions
from ticketlens.streaming.replay import replay


def _replay_bugs(
    store: Store,
    data_dir: str,
    *callback_factories: Callable[[Store], intake.BatchCallback],
) -> DataFrame:
    """Stream the bug feed into a store and return the newly added tickets."""
    feeds = read_feeds(store.spark, data_dir, [BUG_FEED])
    replay(
        store.spark,
        feeds,
        lambda stream: intake.load_bugs(
            stream, store, *(factory(store) for factory in callback_factories)
        ),
    )
    return store.read("tickets", [LINE_NO], only="stream-*")


STREAM_LOAD_BUGS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT ticket_id, line_no, topic_id, status, kind, title, published_on, description
FROM loaded_bugs ANTI JOIN tickets USING (ticket_id)"""


def stream_load_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bug feed into the existing tickets and return the newly added bugs."""
    new_bugs = _replay_bugs(WorkingCopy(spark, data_dir, copy=["tickets"]), data_dir)
    return new_bugs.select(
        "ticket_id",
        "line_no",
        "topic_id",
        "status",
        "kind",
        "title",
        "published_on",
        "description",
    )


STREAM_BUG_HEAVY_TOPICS_SQL = f"""
SELECT topic_name, count(*) AS total_bugs, count(line_no) AS new_bugs
FROM (FROM ({STREAM_LOAD_BUGS_SQL}) UNION ALL BY NAME FROM tickets) JOIN topics USING (topic_id)
WHERE kind = 'gestion_error' GROUP BY ALL HAVING total_bugs > 10"""


def stream_bug_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published list of topics with more than ten bugs, counting existing and streamed bugs."""
    store = WorkingCopy(spark, data_dir, copy=["tickets"])
    _replay_bugs(store, data_dir, intake.heavy_topic_publisher)
    return store.read(intake.BUG_HEAVY_TOPICS)


STREAM_ASSIGN_AUTHORS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT ticket_id, line_no, user_id
FROM (SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 25 AS turn FROM loaded_bugs)
LEFT JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS turn FROM users) USING (turn)"""


def stream_assign_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed bug with its assigned author, or null if no user had remaining quota."""
    store = WorkingCopy(spark, data_dir, empty=["tickets", "ticket_authors"])
    bugs = _replay_bugs(store, data_dir, intake.author_assigner)
    return bugs.select("ticket_id", "line_no").join(
        store.read("ticket_authors"), "ticket_id", "left"
    )


def stream_assign_engineers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed bug with the team assigned at ingestion, if any."""
    store = WorkingCopy(spark, data_dir, empty=["tickets", "ticket_engineers"])
    bugs = _replay_bugs(store, data_dir, intake.team_assigner)
    return with_team_columns(
        bugs.select("ticket_id", "topic_id", "line_no"), store.read("ticket_engineers")
    )


STREAM_LATEST_FEATURES_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT ticket_id, line_no, topic_id, status, title, environment, summary FROM valid_features
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC NULLS LAST, line_no DESC) = 1"""


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each streamed feature request."""
    store = new_store(spark)
    replay(
        spark,
        read_feeds(spark, data_dir, [FEATURE_FEED]),
        partial(monitors.keep_latest_features, store=store),
    )
    return monitors.LATEST_FEATURES.read(store).select(
        "ticket_id", "line_no", *FEATURE_FEED.cells[1:]
    )


STREAM_HOURLY_INTAKE_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT feed, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS delivered,
       count(*) - count(id) AS bad_ids
FROM (SELECT 'bug_feed' AS feed, id, sent_at FROM bug_rows
      UNION ALL SELECT 'feature_feed', id, sent_at FROM feature_rows)
WHERE sent_at IS NOT NULL GROUP BY ALL"""


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of rows and invalid IDs for each ticket feed."""
    store = new_store(spark)
    session = with_state_partitions(spark)
    replay(
        session,
        read_feeds(session, data_dir, TICKET_FEEDS),
        partial(monitors.count_hourly_intake, store=store),
    )
    return monitors.HOURLY_INTAKE.read(store)


STREAM_ID_CLASHES_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT b.line_no AS bug_line_no, f.line_no AS feature_line_no, id AS ticket_id, b.sent_at <= f.sent_at AS bug_first
FROM bug_rows b JOIN feature_rows f USING (id) WHERE abs(epoch_us(b.sent_at) - epoch_us(f.sent_at)) <= 168 * 3600e6"""


def stream_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflict alerts for ticket IDs that appear in both streams within one week."""
    store = new_store(spark)
    replay(
        spark,
        read_feeds(spark, data_dir, TICKET_FEEDS),
        partial(monitors.alert_on_id_clashes, store=store),
    )
    return monitors.read_id_conflicts(store)
