"""Tests for jobs that modify a store: side outputs, recovery after interruption, and idempotency."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.support import bag, make_df, collect_rows, make_tracker
from ticketlens import Store
from ticketlens.ingest.validation import quarantine
from ticketlens.maintenance import corrections, publishing, repair
from ticketlens.maintenance.comparison import compare_trackers
from ticketlens.maintenance.updates import update_table
from ticketlens.model import (
    BUG,
    BUG_FEED,
    ENGINEER_FEED,
    FEATURE,
    FEATURE_FEED,
    LINK_TABLES,
    TICKET_FEEDS,
    USER_FEED,
)
from ticketlens.sources.jdbc import (
    SETTING_PREFIX,
    Database,
    configured_or_private_database,
)
from ticketlens.sources.tables import read_feed, read_feeds
from ticketlens.sources.working_copy import WorkingCopy

TODAY = date(2026, 1, 1)
PURGED_TABLES = ["tickets", "ticket_authors", "ticket_engineers"]


def test_repair_is_idempotent_and_logs_removed_links_once(
    spark, awkward_dir, stopping_at
):
    store = WorkingCopy(spark, awkward_dir, copy=LINK_TABLES)
    initial_counts = {table: store.read(table).count() for table in LINK_TABLES}
    with stopping_at("ticket_engineers"):
        repair.repair_link_tables(store)
    repair.repair_link_tables(store)
    rerun_summary = collect_rows(repair.repair_link_tables(store))
    assert all(row[2:5] == (0, 0, 0) for row in rerun_summary)
    logged_counts = dict(
        collect_rows(
            store.read(repair.REMOVED_LINKS).groupBy("link_table").sum("copies")
        )
    )
    assert logged_counts == {
        table: initial_counts[table] - row_count
        for table, row_count, *_ in rerun_summary
    }


def test_feed_merges_are_idempotent(spark, awkward_dir):
    store = WorkingCopy(spark, awkward_dir)
    merges = {
        "unchanged": [
            lambda: corrections.upsert_tickets(
                store, read_feeds(spark, awkward_dir, TICKET_FEEDS), "tickets"
            ),
            lambda: corrections.upsert_records(
                store, USER_FEED, read_feed(spark, awkward_dir, USER_FEED), "users"
            ),
        ],
        "kept": [
            lambda: corrections.sync_engineer_skills(
                store, read_feed(spark, awkward_dir, ENGINEER_FEED)
            )
        ],
    }
    for noop_action, jobs in merges.items():
        for merge in jobs:
            first_actions, second_actions = (
                set(bag(merge().select("action"))) for _ in range(2)
            )
            assert len(first_actions) == 3 and second_actions == {(noop_action,)}
    assert max(bag(store.read("refused_rows").select("feed", "line_no")).values()) == 1


def test_upsert_rejects_ticket_kind_changes(spark, store):
    store.append(
        {
            "tickets": make_df(
                spark, [(1, 0, None, FEATURE), (2, 0, None, "consulta")], "tickets"
            )
        }
    )
    feeds = {
        feed: make_df(
            spark,
            [(n, None, str(n), "5", None, "x" * 20, value) for n in (1, 2, 3)],
            feed.name,
        )
        for feed, value in zip(TICKET_FEEDS, ("1-1-2020", "Web"))
    }
    merged_df = corrections.upsert_tickets(store, feeds, "label").select(
        "ticket_id", "kind", "action"
    )
    assert sorted(collect_rows(merged_df)) == [
        (1, FEATURE, "updated"),
        (2, "consulta", "unchanged"),
        (3, BUG, "inserted"),
    ]
    rejected_df = (
        store.read("refused_rows")
        .filter("reasons = 'wrong_kind'")
        .select("feed", "line_no")
    )
    assert sorted(collect_rows(rejected_df)) == [
        ("bug_feed", 1),
        ("bug_feed", 2),
        ("feature_feed", 2),
        ("feature_feed", 3),
    ]


def test_upsert_updates_feature_date_only_when_provided(spark, store):
    existing_rows = [
        (n, 5, None, FEATURE, "x" * 20, None, None, date(2020, 1, 1)) for n in (1, 2)
    ]
    store.append({"tickets": make_df(spark, existing_rows, "tickets")})
    feed_df = make_df(
        spark, [(n, None, str(n), "5", None, "x" * 20) for n in (1, 2)], "feature_feed"
    )
    dated_df = feed_df.selectExpr(
        "*", "if(line_no = 1, '3-4-2021', NULL) AS published_on"
    )
    merged_df = corrections.upsert_tickets(
        store, {FEATURE_FEED: dated_df}, "label"
    ).select("published_on", "action")
    assert bag(merged_df) == bag(
        [(date(2021, 4, 3), "updated"), (date(2020, 1, 1), "unchanged")]
    )


def test_update_uses_original_values_and_validates_only_written_values(
    spark, store, stopping_at
):
    store.append(
        {
            "tickets": make_df(
                spark,
                [(1, 0, "a", BUG, "b"), (2, 0, "far too long", FEATURE, "c")],
                "tickets",
            )
        }
    )
    rejected_update = update_table(
        store, "tickets", {"status": "status", "kind": "NULL"}
    )
    assert rejected_update == (2, {"long_status": 1, "missing_kind": 2})
    assert update_table(store, "tickets", {"ticket_id": "2"}, "ticket_id = 1") == (
        1,
        {"duplicate_key": 1},
    )
    swap_assignments = {
        "status": "rpad(title, 30)",
        "title": "status",
        "kind": f"'{FEATURE}'",
    }
    with stopping_at("tickets"):
        update_table(store, "tickets", swap_assignments, "status = 'a'")
    assert update_table(store, "tickets", swap_assignments, "status = 'a' OR NULL") == (
        1,
        {},
    )
    updated_rows = [
        row[:5]
        for row in sorted(
            collect_rows(store.read("tickets").filter(f"kind = '{FEATURE}'"))
        )
    ]
    assert updated_rows == [
        (1, 0, "b".ljust(10), FEATURE, "a"),
        (2, 0, "far too long", FEATURE, "c"),
    ]


def test_compare_trackers_distinguishes_null_from_empty_and_counts_duplicate_links(
    spark,
):
    old = make_tracker(
        spark,
        users=[("a", None, "x"), ("b", "B"), ("c", "C")],
        ticket_authors=[(None, 1), ("a", 2)] * 2,
    )
    new = make_tracker(
        spark,
        users=[("a", "", "y"), ("b", "B"), ("d", "D")],
        ticket_authors=[(None, 1), *[("a", 2)] * 2],
    )
    assert bag(compare_trackers(old, new)) == bag(
        [
            ("users", "a", None, "changed", 1, 1, "user_name,email"),
            ("users", "c", None, "removed", 1, 0, None),
            ("users", "d", None, "added", 0, 1, None),
            ("ticket_authors", None, "1", "changed", 2, 1, None),
        ]
    )


def test_quarantine_routes_each_row_to_exactly_one_table(spark, awkward_dir, store):
    feeds = read_feeds(spark, awkward_dir, TICKET_FEEDS)
    quarantine(store, feeds)
    valid, invalid = (
        bag(store.read(table).select("feed", "line_no"))
        for table in ("valid_rows", "quarantined_rows")
    )
    assert valid + invalid == bag(
        (feed.name, row[0]) for feed, df in feeds.items() for row in collect_rows(df)
    )


def test_report_suite_replaces_outputs_on_rerun(spark, awkward_dir, tmp_path):
    store = WorkingCopy(spark, awkward_dir)
    first_run, second_run = (
        bag(publishing.run_report_suite(store, TODAY, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run
    assert (
        10,
        "stale_bugs",
        Store(spark, str(tmp_path)).read("stale_bugs").count(),
    ) in second_run


def test_export_writes_standard_csv_and_supersedes_previous_version(spark, tmp_path):
    for title in ("antes", 'di "sí",\nya'):
        tickets = make_df(
            spark,
            [(2**40, 1, "", BUG, title, "Web", None, date(2021, 3, 5), " a\\ ")],
            "tickets",
        )
        export_dir = Path(
            publishing.export_ticket_feeds(tickets, str(tmp_path))[BUG_FEED]
        )
    assert export_dir == max((tmp_path / "bug_feed").glob("v*"))
    (part_path,) = export_dir.glob("part-*")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        header, record = csv.reader(csv_file)
    assert header == list(BUG_FEED.headers.values())
    assert record == [str(2**40), "1", "", title, "05-03-2021", " a\\ "]


def test_publish_replaces_rows_despite_duplicate_task_writes(spark, monkeypatch):
    rows = [(1, ""), (2**40, None), (-1, "é " * 40_000)]
    with configured_or_private_database(spark) as database:
        database.publish(make_df(spark, [(7, "old")], "topics"), "topics")
        original_write = Database._write
        duplicate_writes = []

        def duplicate_first_write(self, df, table):
            original_write(self, df, table)
            if not duplicate_writes and not df.isEmpty():
                duplicate_writes.append(original_write(self, df, table))

        monkeypatch.setattr(Database, "_write", duplicate_first_write)
        database.publish(
            make_df(spark, rows, "topics").select("topic_name", "topic_id"), "topics"
        )
        assert duplicate_writes and bag(
            database.read("topics", ["topic_id"]).select("topic_id", "topic_name")
        ) == bag(rows)


def test_jdbc_table_keeps_primary_key_and_is_read_in_balanced_partitions(spark):
    rows = [(2 ** (n % 60) + n * 2**61 // 1000, f"it's {n:03}") for n in range(160)]
    with configured_or_private_database(spark) as database:
        with database.transaction() as statement:
            statement.executeUpdate(
                'CREATE TABLE topics ("topic_id" BIGINT PRIMARY KEY, "topic_name" VARCHAR(20))'
            )
        database.publish(make_df(spark, rows, "topics"), "topics")
        with pytest.raises(Exception, match="duplicate key"):
            database.publish(make_df(spark, rows[:1] * 2, "topics"), "topics")
        for keys in (["topic_id"], ["topic_name", "topic_id"]):
            partition_ids = database.read("topics", keys).selectExpr(
                "spark_partition_id()"
            )
            assert list(bag(partition_ids).values()) == [20] * 8


def test_database_uses_spark_config_and_omits_password_from_repr(spark, configure):
    with pytest.raises(RuntimeError, match=f"{SETTING_PREFIX}.url"):
        Database.from_settings(spark)
    # The URL and credentials are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:postgresql://db.invalid/tracker",
        "user": "someone",
        "password": "not-a-real-one",
    }
    configure({f"{SETTING_PREFIX}.{name}": value for name, value in settings.items()})
    with configured_or_private_database(spark) as database:
        assert {"url": database.url, **database.credentials} == settings
        assert settings["password"] not in repr(database)
