"""End-to-end ingestion of a folder of CSV feeds into a tracker."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketlens.allocation.assignments import add_authors, assign_teams
from ticketlens.allocation.authors import get_tickets_without_author
from ticketlens.allocation.pools import get_unassigned_tickets
from ticketlens.ingest import loading
from ticketlens.model import (
    BUG,
    DIRECTORY_FEEDS,
    ENGINEER_FEED,
    FEEDS,
    PROVENANCE,
    TICKET_FEEDS,
    TOPIC_FEED,
    Feed,
    FeedRows,
    Tracker,
)
from ticketlens.operators.rows import union_all
from ticketlens.scratch import materialize
from ticketlens.session import run_concurrently
from ticketlens.sources.csv_feeds import CsvFeed, write_csv_feed
from ticketlens.sources.files import escape_glob
from ticketlens.sources.store import Store, label_for

# Label prefixes for a delivery's feed loads and ticket allocation steps.
DELIVERED = "delivered"
TEAMS = "teams"
AUTHORS = "authors"


class FailedRow(NamedTuple):
    """The row that stopped a strict build. Its raw values and rejection reasons are in ``refused_rows``."""

    feed: Feed
    line_no: int


class Delivery:
    """Loads one folder of feeds into a store.

    The folder holds a file ``<feed>.csv`` or a directory ``<feed>/`` for each feed. Each load is labeled
    with the feed's content fingerprint, and all progress is tracked in the store. As a result, every step
    is idempotent across processes and copies of the files, correcting one feed does not affect the others,
    and later deliveries append to the existing data.
    """

    def __init__(self, store: Store, folder: str, lenient_dates: bool = False) -> None:
        self.store = store
        self._lenient_dates = lenient_dates
        self.folder = folder
        self._files = cache(self._open)

    def load(self, feeds: Iterable[Feed] = FEEDS) -> None:
        """Load feeds into their tables concurrently. Within a table, earlier feeds take precedence on id conflicts."""
        feeds = list(feeds)

        def validate_feed(feed: Feed) -> DataFrame | None:
            if loading.is_loaded(self.store, feed.table, self._label(feed)):
                return None
            feed_config = replace(feed, lenient_dates=self._lenient_dates)
            return materialize(
                loading.deduplicate_and_validate(self._files(feed).rows(), feed_config)
            )

        def load_table(table: str) -> None:
            table_feeds = [feed for feed in feeds if feed.table == table]
            for feed, validated_df in zip(
                table_feeds,
                run_concurrently(
                    self.store.spark,
                    (partial(validate_feed, feed) for feed in table_feeds),
                ),
            ):
                if validated_df is not None:
                    loading.load_validated_rows(
                        self.store, feed, validated_df, self._label(feed)
                    )

        run_concurrently(
            self.store.spark,
            (partial(load_table, table) for table in {feed.table for feed in feeds}),
        )

    def load_until_error(self, feeds: Iterable[Feed]) -> FailedRow | None:
        """Load feeds sequentially, stopping at the first invalid row or primary key conflict."""
        for feed in feeds:
            failed_line_no = loading.load_until_error(
                self.store,
                feed,
                self._files(feed).rows(),
                f"{self._label(feed)}-strict",
            )
            if failed_line_no is not None:
                return FailedRow(feed, failed_line_no)
        return None

    def load_skills(self) -> None:
        """Load engineer-topic links, rerunning only if more of this delivery's engineers or topics have been loaded."""
        load_histories = [
            self.store.history(feed.table, f"{self._label(feed)}*")
            for feed in (ENGINEER_FEED, TOPIC_FEED)
        ]
        if load_histories[0] and not loading.is_loaded(
            self.store,
            "engineer_topics",
            label := f"skills-{label_for(load_histories)}",
        ):
            loading.load_skills(self.store, self._files(ENGINEER_FEED).rows(), label)

    def _open(self, feed: Feed) -> CsvFeed:
        return CsvFeed(
            self.store.spark,
            f"{escape_glob(self.folder)}/{{{feed.name},{feed.name}.csv}}",
            feed,
        )

    def _label(self, feed: Feed) -> str:
        suffix = "-lenient" if self._lenient_dates and feed in TICKET_FEEDS else ""
        return f"{DELIVERED}-{feed.name}-{self._files(feed).fingerprint}{suffix}"


def allocate_delivered_tickets(store: Store, seed: int = 0) -> None:
    """Assign teams and authors to the tickets of every delivery that has not been allocated yet.

    Tickets and users are processed in load order, with bugs before features.
    """

    def allocate_teams(tracker: Tracker, label: str) -> None:
        tickets_df = get_unassigned_tickets(tracker).withColumn(
            "loaded_second", col("kind") != BUG
        )
        assign_teams(
            store, tickets_df, ["loaded_second", "loaded_at", "line_no"], label, seed
        )

    def allocate_authors(tracker: Tracker, label: str) -> None:
        users_df = store.read("users", PROVENANCE)
        order_by = ["loaded_at", "line_no"]
        add_authors(
            store,
            get_tickets_without_author(tracker),
            order_by,
            users_df,
            [*order_by, "user_id"],
            label,
        )

    run_concurrently(
        store.spark,
        (
            partial(_run_once_per_load, store, *step)
            for step in ((TEAMS, allocate_teams), (AUTHORS, allocate_authors))
        ),
    )


def _run_once_per_load(
    store: Store, step: str, allocate: Callable[[Tracker, str], None]
) -> None:
    """Call ``allocate`` on a tracker limited to tickets from loads pending ``step``, then mark those loads done."""
    pending_loads = [
        load
        for load in store.history("tickets", f"{DELIVERED}-*")
        if not store.is_marked(f"{step}-{load}")
    ]
    if pending_loads:
        tickets_df = union_all(
            store.read("tickets", PROVENANCE, only=load) for load in pending_loads
        )
        tracker = Tracker(
            lambda table: tickets_df if table == "tickets" else store.read(table)
        )
        allocate(tracker, f"{step}-{label_for(pending_loads)}")
    for load in pending_loads:
        store.mark(f"{step}-{load}")


def build_tracker(
    store: Store,
    feed_folder: str,
    seed: int = 0,
    *,
    lenient_dates: bool = False,
    stop_on_error: bool = False,
) -> FailedRow | None:
    """Create the store if it does not exist, load the five feeds, and derive skills, teams and authors.

    With ``stop_on_error``, all loading stops at the first rejected user, engineer or topic row, which is returned.
    Links are still derived for the loaded rows, and rerunning with corrected feeds completes the build.
    """
    store.create()
    delivery = Delivery(store, feed_folder, lenient_dates)
    failed_row = None

    def load_directory_feeds() -> None:
        if not stop_on_error:
            delivery.load(DIRECTORY_FEEDS)
        delivery.load_skills()

    if stop_on_error:
        failed_row = delivery.load_until_error(DIRECTORY_FEEDS)
    run_concurrently(
        store.spark,
        [
            load_directory_feeds,
            partial(delivery.load, () if failed_row else TICKET_FEEDS),
        ],
    )
    allocate_delivered_tickets(store, seed)
    return failed_row


def write_delivery(spark: SparkSession, feeds: FeedRows, folder: str) -> str:
    """Write recorded feeds to a new folder of CSV files that ``Delivery`` can read, and return its path."""
    write_tasks = (
        partial(
            write_csv_feed,
            df.select("line_no", *feed.cells),
            feed,
            f"{folder}/{feed.name}",
        )
        for feed, df in feeds.items()
    )
    run_concurrently(spark, write_tasks)
    return folder
