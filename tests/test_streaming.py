"""Tests for the streaming jobs under mid-batch failures and out-of-order input."""

from dataclasses import replace
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from tests.awkward import make_edge_case_tables
from tests.laws import assert_valid_teams, read_topic_pools
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    bag,
    make_df,
    collect_rows,
    run_duckdb,
    get_sample_dir,
    make_tracker,
)
from ticketlens.allocation.pools import with_team_columns
from ticketlens.maintenance.publishing import import_tracker
from ticketlens.model import BUG, BUG_FEED, FEATURE_FEED, LINE_NO, TICKET_FEEDS
from ticketlens.plans import streams
from ticketlens.sources.working_copy import WorkingCopy
from ticketlens.streaming import intake, monitors
from ticketlens.streaming.batches import run_available_now, read_feed_stream

TABLES = make_edge_case_tables()
SORTED_BUGS = sorted(TABLES["bug_feed"], key=lambda row: row[0])


class StreamingJobHarness:
    """Writes files to a streaming job's input directories and restarts the job on demand."""

    def __init__(self, spark, folder: Path, job, *feeds) -> None:
        self.spark = spark
        self.folder = folder
        self.job = job
        self.feeds = feeds
        self.sent = 0

    def send(self, *rows_per_feed) -> None:
        self.sent += 1
        for feed, rows in zip(self.feeds, rows_per_feed, strict=True):
            (self.folder / feed.name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(rows, feed.schema),
                self.folder / feed.name / f"{self.sent}.parquet",
            )

    def run(self) -> None:
        inputs = (
            read_feed_stream(self.spark, f"{self.folder}/{feed.name}", feed)
            for feed in self.feeds
        )
        run_available_now(self.job(*inputs), f"{self.folder}/checkpoint")

    def play(self, batches, injected_failure) -> None:
        """Send and process each batch, injecting a failure into the second one and then retrying it."""
        for batch_index, rows_per_feed in enumerate(batches):
            self.send(*rows_per_feed)
            if batch_index == 1:
                with injected_failure:
                    self.run()
            self.run()


def make_interleaved_batches(*feeds) -> list[list]:
    return [[TABLES[feed.name][start::2] for feed in feeds] for start in range(2)]


def test_load_and_topic_counts_recover_from_partial_batch_write(
    spark, awkward_dir, tmp_path, stopping_at
):
    store = WorkingCopy(spark, awkward_dir, copy=["tickets"])

    def job(stream_df):
        return intake.load_bugs(stream_df, store, intake.heavy_topic_publisher(store))

    harness = StreamingJobHarness(spark, tmp_path, job, BUG_FEED)
    harness.play([[SORTED_BUGS[:1]], [SORTED_BUGS[1:]]], stopping_at("refused_rows"))
    loaded_df = store.read("tickets", [LINE_NO], only="stream-*").select(
        "ticket_id", "line_no"
    )
    assert_matches_sql(
        loaded_df,
        awkward_dir,
        f"SELECT ticket_id, line_no FROM ({streams.STREAM_LOAD_BUGS_SQL})",
    )
    assert_matches_sql(
        store.read(intake.BUG_HEAVY_TOPICS),
        awkward_dir,
        streams.STREAM_BUG_HEAVY_TOPICS_SQL,
    )
    line_counts = bag(store.read("refused_rows").select("line_no")) + bag(
        loaded_df.select("line_no")
    )
    assert max(line_counts.values()) == 1


def test_team_and_author_assignments_are_valid_and_stable_across_batches(
    spark, awkward_dir, tmp_path, stopping_at
):
    store = WorkingCopy(
        spark, awkward_dir, empty=["tickets", "ticket_authors", "ticket_engineers"]
    )

    def job(stream_df):
        return intake.load_bugs(
            stream_df, store, intake.author_assigner(store), intake.team_assigner(store)
        )

    def collect_and_validate_teams() -> list[tuple]:
        bugs = store.read("tickets", [LINE_NO]).select(
            "line_no", "ticket_id", "topic_id"
        )
        teams = sorted(
            collect_rows(with_team_columns(bugs, store.read("ticket_engineers")))
        )
        assert_valid_teams([row[2:] for row in teams], read_topic_pools(awkward_dir))
        assert bag(store.read("skipped_tickets")) == bag(
            row[1:3] for row in teams if row[3] is None
        )
        return teams

    harness = StreamingJobHarness(spark, tmp_path, job, BUG_FEED)
    harness.send(SORTED_BUGS[:60])
    harness.run()
    initial_teams = collect_and_validate_teams()
    harness.send(SORTED_BUGS[60:])
    with stopping_at("skipped_tickets"):
        harness.run()
    harness.run()
    assert collect_and_validate_teams()[: len(initial_teams)] == initial_teams
    expected_sql = (
        f"SELECT user_id, ticket_id FROM ({streams.STREAM_ASSIGN_AUTHORS_SQL})"
    )
    assert_matches_sql(store.read("ticket_authors"), awkward_dir, expected_sql)


def bug_rows(ticket_ids: range) -> list[tuple]:
    return [
        (ticket_id, None, str(ticket_id), "0", None, "t", "1-1-2020")
        for ticket_id in ticket_ids
    ]


def test_stream_picks_up_users_and_links_added_by_other_jobs(spark, store, tmp_path):
    pool = {
        "engineers": list(zip("abc")),
        "engineer_topics": [(0, member) for member in "abc"],
    }
    import_tracker(
        store,
        make_tracker(
            spark,
            users=[("m",)],
            tickets=[(n, 0, None, BUG) for n in range(90, 99)],
            **pool,
        ),
    )

    def job(stream_df):
        return intake.load_bugs(
            stream_df, store, intake.author_assigner(store), intake.team_assigner(store)
        )

    harness = StreamingJobHarness(spark, tmp_path, job, BUG_FEED)
    harness.send(bug_rows(range(10)))
    harness.run()
    new_rows = {
        "users": [("z",)],
        "ticket_authors": [("m", n) for n in range(90, 99)],
        "ticket_engineers": [("a", 90)],
    }
    store.append(
        {table: make_df(spark, rows, table) for table, rows in new_rows.items()}
    )
    for ticket_ids in (range(10, 14), range(14, 30)):
        harness.send(bug_rows(ticket_ids))
        harness.run()
    assert bag(store.read("ticket_authors", only="stream-*")) == bag(
        ("m" if n < 16 else "z", n) for n in range(30)
    )
    assert bag(store.read("ticket_engineers", only="stream-*")) == bag(
        product("abc", range(19))
    )


def test_bytes_read_per_batch_do_not_scale_with_history(
    spark, store, tmp_path, configure
):
    # Vectored reads would bypass the file system's bytesRead counter.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        lambda df: intake.load_bugs(df, store, intake.team_assigner(store)),
        BUG_FEED,
    )

    def measure_bytes_read(action) -> int:
        before = statistics.get("file").getLong("bytesRead")
        action()
        return statistics.get("file").getLong("bytesRead") - before

    def measure_batch(batch_index: int) -> int:
        harness.send(bug_rows(range(10 * batch_index, 10 * batch_index + 2)))
        return measure_bytes_read(harness.run)

    import_tracker(
        store,
        make_tracker(
            spark,
            engineers=list(zip("abc")),
            engineer_topics=[(0, name) for name in "abc"],
        ),
    )
    early_bytes = [measure_batch(0), measure_batch(1)][-1]
    history = spark.range(500_000).selectExpr(
        "-abs(xxhash64(id)) AS ticket_id", "string(id % 50) AS engineer_id"
    )
    store.append({"tickets": history.select("ticket_id"), "ticket_engineers": history})
    late_bytes = [measure_batch(2), measure_batch(3)][-1]
    assert (
        late_bytes
        < 2 * early_bytes
        < measure_bytes_read(store.read("tickets").selectExpr("max(ticket_id)").collect)
        / 2
    )


def test_keeps_latest_version_regardless_of_arrival_order(
    spark, awkward_dir, store, tmp_path, stopping_at
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        partial(monitors.keep_latest_features, store=store),
        FEATURE_FEED,
    )
    harness.play(make_interleaved_batches(FEATURE_FEED), stopping_at("latest_features"))
    latest = monitors.LATEST_FEATURES.read(store).select("ticket_id", "line_no")
    assert_matches_sql(
        latest,
        awkward_dir,
        f"SELECT ticket_id, line_no FROM ({streams.STREAM_LATEST_FEATURES_SQL})",
    )


def test_sample_replay_produces_valid_teams(spark):
    teams = sorted(
        collect_rows(streams.stream_assign_engineers(spark, get_sample_dir("sf0.001"))),
        key=lambda row: row[2],
    )
    assert (
        len(teams)
        == run_duckdb(
            get_sample_dir("sf0.001"), streams.STREAM_ASSIGN_AUTHORS_SQL
        ).num_rows
    )
    assert_valid_teams(
        [(row[1], *row[3:]) for row in teams],
        read_topic_pools(get_sample_dir("sf0.001")),
    )


def test_late_rows_update_utc_hourly_counts(
    spark, awkward_dir, store, tmp_path, stopping_at, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        partial(monitors.count_hourly_intake, store=store),
        *TICKET_FEEDS,
    )
    harness.play(make_interleaved_batches(*TICKET_FEEDS), stopping_at("hourly_intake"))
    assert_matches_sql(
        monitors.HOURLY_INTAKE.read(store),
        awkward_dir,
        streams.STREAM_HOURLY_INTAKE_SQL,
    )


def test_reports_each_id_conflict_once_regardless_of_arrival_order(
    spark, awkward_dir, store, tmp_path, stopping_at
):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        partial(monitors.alert_on_id_clashes, store=store),
        *TICKET_FEEDS,
    )
    harness.play(make_interleaved_batches(*TICKET_FEEDS), stopping_at("id_clashes"))
    assert_matches_sql(
        monitors.read_id_conflicts(store), awkward_dir, streams.STREAM_ID_CLASHES_SQL
    )


def test_latest_table_compacts_stale_rows_and_still_ignores_replays(spark, store):
    table = replace(monitors.LATEST_FEATURES, merges_per_rewrite=2)
    for line_no in (3, 1, 2, 1):
        update_df = make_df(
            spark,
            [(7, line_no, None)],
            "ticket_id bigint, line_no bigint, sent_at timestamp",
        )
        table.merge(store, update_df, f"batch-{line_no}")
    assert collect_rows(store.read(table.name).select("ticket_id", "line_no")) == [
        (7, 3)
    ]
