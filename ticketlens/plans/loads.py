"""Create a store and load the recorded feeds into it through CSV files in the upstream delivery format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from ticketlens.allocation.pools import with_team_columns
from ticketlens.functions.tickets import is_bug
from ticketlens.ingest import delivery, loading, validation
from ticketlens.ingest.delivery import Delivery
from ticketlens.maintenance import publishing
from ticketlens.model import (
    BUG_FEED,
    ENGINEER_FEED,
    FEATURE_FEED,
    FEEDS,
    LINE_NO,
    LINK_TABLES,
    TABLE_SCHEMAS,
    TICKET_FEEDS,
    TOPIC_FEED,
    USER_FEED,
    Feed,
    Tracker,
)
from ticketlens.operators.changes import diff_rows
from ticketlens.operators.constraints import DUPLICATE_KEY
from ticketlens.operators.rows import sum_columns, count_row_occurrences
from ticketlens.plans.feeds import PARSE_BUG_DATES_SQL
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES
from ticketlens.scratch import new_scratch_path
from ticketlens.sources.store import Store
from ticketlens.sources.tables import (
    read_feed,
    read_feeds,
    read_namespace,
    read_tracker,
)
from ticketlens.sources.working_copy import WorkingCopy, new_store


def _write_csv_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> str:
    return delivery.write_delivery(
        spark, read_feeds(spark, data_dir, feeds), new_scratch_path(spark, "feeds")
    )


def _load_feeds(
    store: Store, data_dir: str, *feeds: Feed, lenient_dates: bool = False
) -> Delivery:
    feed_delivery = Delivery(
        store, _write_csv_feeds(store.spark, data_dir, *feeds), lenient_dates
    )
    feed_delivery.load(feeds)
    return feed_delivery


def _load_feed_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _load_feeds(new_store(spark), data_dir, feed).store.read(feed.table)


def _build_store(spark: SparkSession, data_dir: str, seed: int) -> Store:
    store = new_store(spark, in_catalog=True)
    delivery.build_tracker(store, _write_csv_feeds(spark, data_dir, *FEEDS), seed)
    return store


def _read_loaded_tickets(store: Store) -> DataFrame:
    tickets = store.read("tickets", only=f"{delivery.DELIVERED}-*").select(
        "ticket_id", "kind", "topic_id"
    )
    tickets_with_authors = tickets.join(
        store.read("ticket_authors", only=f"{delivery.AUTHORS}-*"), "ticket_id", "left"
    )
    return with_team_columns(
        tickets_with_authors, store.read("ticket_engineers", only=f"{delivery.TEAMS}-*")
    )


def build_tracker(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Build a tracker from the five feeds and return each stored ticket with its author and team."""
    return _read_loaded_tickets(_build_store(spark, data_dir, seed))


def build_tracker_second_delivery(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Load the five feeds into the existing tables and return each new ticket with its assigned author and team."""
    store = WorkingCopy(spark, data_dir, copy=list(TABLE_SCHEMAS))
    delivery.build_tracker(store, _write_csv_feeds(spark, data_dir, *FEEDS), seed)
    return _read_loaded_tickets(store)


def built_tracker_inventory(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Build a tracker from the five feeds and return row and null counts for each column of its seven tables."""
    return publishing.profile_columns(_build_store(spark, data_dir, seed).tracker())


def build_tracker_restart(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Check recovery and idempotency: stop a build before the link tables are written, resume it, then rerun it.

    Return one row with each table's row count, the duplicate link count and the number of rows changed by the rerun.
    """
    feed_dir = _write_csv_feeds(spark, data_dir, *FEEDS)
    store = new_store(spark, in_catalog=True)
    store.create()
    Delivery(store, feed_dir).load()

    def run_build_and_read_tables() -> dict[str, DataFrame]:
        reopened_store = Store(spark, store.root, store.namespace)
        delivery.build_tracker(reopened_store, feed_dir, seed)
        return {table: reopened_store.read(table) for table in TABLE_SCHEMAS}

    resumed_tables = run_build_and_read_tables()
    rerun_tables = run_build_and_read_tables()
    link_counts = (count_row_occurrences(rerun_tables[table]) for table in LINK_TABLES)
    return sum_columns(
        [
            publishing.count_table_rows(Tracker.of(**rerun_tables)),
            *(
                counts.selectExpr("copies - 1 AS repeated_links")
                for counts in link_counts
            ),
            *(
                diff_rows(resumed_tables[table], rerun_tables[table]).selectExpr(
                    "abs(added) AS rerun_changes"
                )
                for table in TABLE_SCHEMAS
            ),
        ]
    )


CREATE_STORE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
               count(*) AS row_count, count(*) - count({field.name}) AS null_count FROM {table}"""
    for table, schema in TABLE_SCHEMAS.items()
    for field in schema
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace, import the tables and rerun the creation; return a column profile of the catalog tables."""
    store = new_store(spark, in_catalog=True)
    publishing.import_tracker(store, read_tracker(spark, data_dir))
    store.create()
    return publishing.profile_columns(read_namespace(spark, store.namespace))


LOAD_USERS_SQL = (
    f"WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (line_no) FROM loaded_users"
)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user feed into an empty table and return the loaded users."""
    return _load_feed_table(spark, data_dir, USER_FEED)


LOAD_ENGINEERS_SQL = (
    f"WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (line_no) FROM loaded_engineers"
)


def load_engineers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the engineer feed into an empty table and return the loaded engineers."""
    return _load_feed_table(spark, data_dir, ENGINEER_FEED)


LOAD_TOPICS_SQL = (
    f"WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (line_no) FROM loaded_topics"
)


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic feed into an empty table and return the loaded topics."""
    return _load_feed_table(spark, data_dir, TOPIC_FEED)


LOAD_BUGS_SQL = f"WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (environment, summary, line_no, sent_at) FROM loaded_bugs"


def load_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bug feed into an empty table and return the loaded tickets."""
    return _load_feed_table(spark, data_dir, BUG_FEED).drop("environment", "summary")


LOAD_BUGS_LENIENT_SQL = f"""
WITH respelt AS (
    SELECT bug_feed.* REPLACE (parsed_on::VARCHAR AS published_on)
    FROM bug_feed JOIN ({PARSE_BUG_DATES_SQL}) USING (line_no))
FROM (WITH bug_feed AS (FROM respelt) FROM ({LOAD_BUGS_SQL}))"""


def load_bugs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bug feed, accepting dates with month names, two-digit years or a time of day, and return the tickets."""
    store = _load_feeds(new_store(spark), data_dir, BUG_FEED, lenient_dates=True).store
    return store.read("tickets").drop("environment", "summary")


LOAD_FEATURES_SQL = f"""
WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (published_on, description, line_no, sent_at) FROM loaded_features"""


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature feed into an empty table and return the loaded tickets."""
    return _load_feed_table(spark, data_dir, FEATURE_FEED).drop(
        "published_on", "description"
    )


LOAD_SKILLS_SQL = f"WITH {FEED_VALIDATION_CTES} FROM loaded_skills"


def load_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the engineer and topic feeds and return the engineer-topic links derived from the engineers' skills."""
    feed_delivery = _load_feeds(new_store(spark), data_dir, ENGINEER_FEED, TOPIC_FEED)
    feed_delivery.load_skills()
    return feed_delivery.store.read("engineer_topics")


APPEND_TICKETS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT *, 'tickets' AS origin FROM tickets
UNION ALL SELECT * EXCLUDE (line_no, sent_at), 'bug_feed' FROM loaded_bugs ANTI JOIN tickets USING (ticket_id)
UNION ALL SELECT * EXCLUDE (line_no, sent_at), 'feature_feed'
FROM loaded_features ANTI JOIN tickets USING (ticket_id) ANTI JOIN loaded_bugs USING (ticket_id)"""


def append_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both ticket feeds to the existing tickets and return all tickets with their origin."""
    store = _load_feeds(
        WorkingCopy(spark, data_dir, copy=["tickets"]), data_dir, *TICKET_FEEDS
    ).store
    origin = (
        when(isnull("line_no"), "tickets")
        .when(is_bug(), BUG_FEED.name)
        .otherwise(FEATURE_FEED.name)
    )
    return store.read("tickets", [LINE_NO]).withColumn("origin", origin).drop("line_no")


APPEND_USERS_SQL = f"""
WITH {FEED_VALIDATION_CTES} FROM users UNION ALL SELECT * EXCLUDE (line_no) FROM loaded_users ANTI JOIN users USING (user_id)"""


def append_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the user feed to the existing users and return all users."""
    return _load_feeds(
        WorkingCopy(spark, data_dir, copy=["users"]), data_dir, USER_FEED
    ).store.read("users")


LOAD_UNTIL_ERROR_SQL = f"""
WITH {FEED_VALIDATION_CTES},
firsts AS (FROM user_rows QUALIFY line_no = min(line_no) OVER (PARTITION BY user_id, user_name, email)),
stop AS (FROM firsts QUALIFY NOT valid OR line_no > min(line_no) OVER (PARTITION BY id) ORDER BY line_no LIMIT 1)
SELECT line_no, 'loaded' AS outcome, user_id, user_name, email FROM loaded_users kept
WHERE NOT EXISTS (FROM stop WHERE stop.line_no <= kept.line_no)
UNION ALL SELECT line_no, if(valid, 'duplicate_key', 'invalid'), user_id, user_name, email FROM stop"""


def load_until_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user feed up to the first rejected row; return the loaded users and that row's raw values."""
    store = new_store(spark)
    loading.load_until_error(
        store, USER_FEED, read_feed(spark, data_dir, USER_FEED), "strict"
    )
    loaded_users = store.read("users", [LINE_NO]).select(
        "line_no", lit("loaded").alias("outcome"), *USER_FEED.cells
    )
    outcome = when(col("reasons") == DUPLICATE_KEY, DUPLICATE_KEY).otherwise("invalid")
    raw_columns = (col("cells")[column] for column in USER_FEED.cells)
    return loaded_users.union(
        store.read(validation.REFUSED_ROWS).select("line_no", outcome, *raw_columns)
    )


QUARANTINE_TICKET_ROWS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT 'bug_feed' AS feed, line_no, ticket_id, reasons FROM bug_rows WHERE NOT valid
UNION ALL SELECT 'feature_feed', line_no, ticket_id, reasons FROM feature_rows WHERE NOT valid"""


def quarantine_ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ticket feeds and return each quarantined row with all the rules it violates."""
    store = new_store(spark)
    validation.quarantine(store, read_feeds(spark, data_dir, TICKET_FEEDS))
    return store.read(validation.QUARANTINED_ROWS).select(
        "feed", "line_no", "cells.ticket_id", "reasons"
    )
