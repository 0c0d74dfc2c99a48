"""The command line: ``python -m ticketlens <command>``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from ticketlens.allocation import assignments
from ticketlens.allocation.authors import get_tickets_without_author
from ticketlens.allocation.pools import get_unassigned_tickets
from ticketlens.analytics.adhoc import run_sql
from ticketlens.ingest.delivery import build_tracker
from ticketlens.maintenance import publishing, relational, retention
from ticketlens.maintenance.comparison import compare_trackers
from ticketlens.maintenance.repair import repair_link_tables
from ticketlens.maintenance.updates import update_table
from ticketlens.model import TABLE_SCHEMAS
from ticketlens.plans import get_all_jobs
from ticketlens.session import build_session
from ticketlens.sources.jdbc import Database
from ticketlens.sources.store import Store

_ARGUMENTS = {
    "store": {"help": "root folder of the store"},
    "feeds": {"help": "folder with <feed>.csv or <feed>/ for each of the five feeds"},
    "folder": {"help": "folder to publish to"},
    "statement": {"help": "Spark SQL over the seven tables"},
    "table": {
        "choices": list(TABLE_SCHEMAS),
        "metavar": "table",
        "help": "one of the seven tables",
    },
    "assignments": {
        "nargs": "+",
        "metavar": "column=expression",
        "help": "what to write, in Spark SQL",
    },
    "other": {"help": "root folder of the newer store"},
    "name": {"help": "a job that the command 'jobs' lists"},
    "data_dir": {"help": "folder with one <name>.parquet per table and recorded feed"},
    "--namespace": {"help": "the store's namespace in the catalog, if it has one"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "settles which specialists are chosen",
    },
    "--lenient-dates": {
        "action": "store_true",
        "help": "also read month names, two-digit years and times of day",
    },
    "--stop-on-error": {
        "action": "store_true",
        "help": "end all loading at the first bad user, engineer or topic",
    },
    "--where": {
        "required": True,
        "help": "the rows to change, as a condition in Spark SQL",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the day to measure ages from (default: today)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def _open_store(args: Namespace) -> Store:
    return Store(build_session(), args.store, args.namespace)


def build(args: Namespace) -> DataFrame:
    """Load a folder of CSV feeds, and derive skills, teams and authors."""
    store = _open_store(args)
    options = {"lenient_dates": args.lenient_dates, "stop_on_error": args.stop_on_error}
    if stop := build_tracker(store, args.feeds, args.seed, **options):
        raise SystemExit(
            f"stopped at line {stop.line_no} of {stop.feed.name}; mend it and build again"
        )
    return publishing.profile_columns(store.tracker())


def reports(args: Namespace) -> DataFrame:
    """Publish the nine standard reports and archive the old features."""
    return publishing.run_report_suite(_open_store(args), args.today, args.folder)


def sql(args: Namespace) -> DataFrame:
    """Run a hand-typed statement."""
    return run_sql(_open_store(args).tracker(), args.statement)


def update(args: Namespace) -> None:
    """Apply a hand-typed update, unless it would break the schema."""
    values = {
        name.strip(): value
        for name, _, value in (typed.partition("=") for typed in args.assignments)
    }
    if faults := update_table(_open_store(args), args.table, values, args.where).faults:
        raise SystemExit(f"nothing was changed: {faults}")


def compare(args: Namespace) -> DataFrame:
    """List the rows in which another store differs."""
    store = _open_store(args)
    return compare_trackers(store.tracker(), Store(store.spark, args.other).tracker())


def assign(args: Namespace) -> None:
    """Give teams and authors to the stored tickets that lack them."""
    store = _open_store(args)
    tracker = store.tracker()
    label = store.state(*TABLE_SCHEMAS)
    assignments.assign_teams(
        store, get_unassigned_tickets(tracker), ["ticket_id"], label, args.seed
    )
    assignments.add_authors(
        store,
        get_tickets_without_author(tracker),
        ["ticket_id"],
        tracker.users,
        ["user_id"],
        label,
    )


def rebalance(args: Namespace) -> DataFrame:
    """Move tickets away from the engineers above the limit."""
    return assignments.rebalance_overloaded_engineers(_open_store(args), args.seed)


def repair(args: Namespace) -> DataFrame:
    """Remove null keys, orphans and repeats from the link tables."""
    return repair_link_tables(_open_store(args))


def purge(args: Namespace) -> None:
    """Move the stale bugs and their links to the archive."""
    retention.purge_stale_bugs(_open_store(args), args.today)


def export(args: Namespace) -> None:
    """Write the tickets as CSV feeds and print where they are."""
    print(
        *publishing.export_ticket_feeds(
            _open_store(args).read("tickets"), args.folder
        ).values(),
        sep="\n",
    )


def migrate(args: Namespace) -> DataFrame:
    """Fill a new store from the Spanish-named tables of the database named in spark.ticketlens.jdbc.url."""
    store = _open_store(args)
    relational.migrate_tracker(Database.from_settings(store.spark), store)
    return publishing.profile_columns(store.tracker())


def publish(args: Namespace) -> None:
    """Replace the rows of the Spanish-named tables of the database named in spark.ticketlens.jdbc.url."""
    store = _open_store(args)
    relational.publish_tracker(store, Database.from_settings(store.spark))


def jobs(args: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def run(args: Namespace) -> DataFrame:
    """Run a ready-made job over a data folder."""
    if args.name not in get_all_jobs():
        raise SystemExit(f"there is no job {args.name}; the command 'jobs' lists them")
    return get_all_jobs()[args.name](build_session(), args.data_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "ticketlens",
        description="Load, check, staff and analyse an issue tracker's data.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Namespace], DataFrame | None], *arguments: str) -> None:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])

    on_store = ("store", "--namespace")
    add(
        build,
        *on_store,
        "feeds",
        "--seed",
        "--lenient-dates",
        "--stop-on-error",
        "--output",
    )
    add(reports, *on_store, "folder", "--today", "--output")
    add(sql, *on_store, "statement", "--output")
    add(update, *on_store, "table", "assignments", "--where")
    add(compare, *on_store, "other", "--output")
    add(assign, *on_store, "--seed")
    add(rebalance, *on_store, "--seed", "--output")
    add(repair, *on_store, "--output")
    add(purge, *on_store, "--today")
    add(export, *on_store, "folder")
    add(migrate, *on_store, "--output")
    add(publish, *on_store)
    add(jobs)
    add(run, "name", "data_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ticketlens").setLevel(logging.INFO)
    result = args.command(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
