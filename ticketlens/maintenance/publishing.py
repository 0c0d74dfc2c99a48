"""Publish a store's data: the report suite, CSV exports and table profiles."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format

from ticketlens.analytics import reports
from ticketlens.maintenance.retention import archive_old_features
from ticketlens.model import TABLE_SCHEMAS, TICKET_FEEDS, Feed, Tracker
from ticketlens.operators.rows import sum_columns, union_all
from ticketlens.session import run_concurrently
from ticketlens.sources.csv_feeds import write_csv_feed
from ticketlens.sources.files import FileSystem, VersionedFolder
from ticketlens.sources.store import Store

_ROW_COUNT_COLUMNS = {
    "users": "user_rows",
    "engineers": "engineer_rows",
    "topics": "topic_rows",
    "tickets": "ticket_rows",
    "engineer_topics": "skill_links",
    "ticket_authors": "author_links",
    "ticket_engineers": "staffing_links",
}


def run_report_suite(store: Store, today: date | None, output_folder: str) -> DataFrame:
    """Run five reports, archive the old features, and run four more on the updated tickets.

    Each report overwrites the table of the same name in a store at ``output_folder``. Returns the number of
    rows that each of the ten statements wrote or, for the update, matched.
    """
    output = Store(store.spark, output_folder)
    tracker = store.tracker()
    pre_archive = {
        "busy_engineers": reports.busy_engineers(tracker),
        "oldest_bugs": reports.oldest_bugs(tracker),
        "features_by_environment": reports.features_by_environment(tracker),
        "bug_heavy_topics": reports.bug_heavy_topics(tracker),
        "features_after_bug": reports.features_after_bug(tracker),
    }
    output.replace(pre_archive)
    archived = archive_old_features(store, today)
    tracker = store.tracker()
    post_archive = {
        "topic_specialists": reports.topic_specialists(tracker),
        "tickets_per_user": reports.tickets_per_user(tracker),
        "specialists_summary": reports.specialists_summary(tracker),
        "stale_bugs": reports.stale_bugs(tracker, today),
    }
    output.replace(post_archive)

    results = {
        name: output.read(name, rows.schema.fields)
        for name, rows in (pre_archive | post_archive).items()
    }
    results["archive_old_features"] = archived
    return union_all(
        results[name].selectExpr(
            f"{number} AS statement_no",
            f"'{name}' AS statement_name",
            "count(*) AS row_count",
        )
        for number, name in enumerate(
            [*pre_archive, "archive_old_features", *post_archive], start=1
        )
    )


def export_ticket_feeds(tickets: DataFrame, folder: str) -> dict[Feed, str]:
    """Write bugs and features as CSV files in the layouts of their feeds, with day-first dates.

    Each export becomes the current version of ``<folder>/<feed>``. Returns the output path for each feed.
    """
    fs = FileSystem(tickets.sparkSession, folder)
    formatted = tickets.withColumn(
        "published_on", date_format("published_on", "dd-MM-yyyy")
    )

    def export_feed(feed: Feed) -> str:
        target = VersionedFolder(fs, f"{folder}/{feed.name}")
        staging_path = target.draft()
        write_csv_feed(
            formatted.filter(col("kind") == feed.kind).select(*feed.cells),
            feed,
            staging_path,
        )
        return target.publish(staging_path)

    paths = run_concurrently(
        tickets.sparkSession, (partial(export_feed, feed) for feed in TICKET_FEEDS)
    )
    return dict(zip(TICKET_FEEDS, paths, strict=True))


def import_tracker(store: Store, source: Tracker) -> None:
    """Create the store and copy another tracker's rows into it unchanged. The import is idempotent."""
    store.create()
    store.append({table: source.table(table) for table in TABLE_SCHEMAS}, "import")


def count_table_rows(tracker: Tracker) -> DataFrame:
    """Return a single row with the row count of each of the seven tables."""
    return sum_columns(
        tracker.table(table).selectExpr(f"1 AS {name}")
        for table, name in _ROW_COUNT_COLUMNS.items()
    )


def profile_columns(tracker: Tracker) -> DataFrame:
    """Return the data type, row count and null count of every column in the seven tables, with one scan per table."""

    def profile_table(table: str) -> DataFrame:
        rows = tracker.table(table)
        stats_sql = ", ".join(
            f"struct('{field.name}', '{field.dataType.simpleString()}', count(*), count_if({field.name} IS NULL))"
            for field in rows.schema
        )
        profile = rows.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
            f"'{table}'", "inline(columns)"
        )
        return profile.toDF(
            "table_name", "column_name", "data_type", "row_count", "null_count"
        )

    return union_all(profile_table(table) for table in TABLE_SCHEMAS)
