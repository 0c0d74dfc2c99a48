"""Retention jobs that archive and purge old tickets."""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketlens.functions.tickets import is_old_feature, is_stale_bug
from ticketlens.model import (
    ARCHIVE_FEATURES_AFTER_YEARS,
    ARCHIVED,
    BUGS_STALE_AFTER_YEARS,
    TABLE_SCHEMAS,
)
from ticketlens.operators.changes import update_where
from ticketlens.operators.joins import lookup_join
from ticketlens.session import run_concurrently
from ticketlens.sources.store import Store

_TICKET_LINKS = ("ticket_authors", "ticket_engineers")


def archive_old_features(
    store: Store, today: date | None = None, years: int = ARCHIVE_FEATURES_AFTER_YEARS
) -> DataFrame:
    """Mark features published more than ``years`` years ago as archived. Returns their pre-update rows.

    Only the year partitions with a feature that still needs archiving are rewritten.
    """
    tickets = store.read("tickets")
    is_old = is_old_feature(today, years)
    to_archive = tickets.filter(is_old & ~col("status").eqNullSafe(ARCHIVED))
    if not to_archive.isEmpty():
        store.replace(
            store.patch(
                "tickets",
                to_archive,
                lambda rows: update_where(rows, is_old, {"status": ARCHIVED}),
            )
        )
    return tickets.filter(is_old)


def purge_stale_bugs(
    store: Store, today: date | None = None, years: int = BUGS_STALE_AFTER_YEARS
) -> None:
    """Move bugs published more than ``years`` years ago, and all their links, to the archive tables.

    Rows are archived before they are deleted from a live table, and tickets are deleted last, so a retry
    after an interruption finds the same stale bugs and completes the move.
    """
    tickets = store.read("tickets")
    is_stale = is_stale_bug(today, years)
    stale = tickets.filter(is_stale)
    if stale.isEmpty():
        return
    to_archive, retained = (
        {
            table: lookup_join(store.read(table), stale, "ticket_id", how)
            for table in _TICKET_LINKS
        }
        for how in ("left_semi", "left_anti")
    )
    to_archive["tickets"] = stale
    run_concurrently(
        store.spark,
        (
            partial(_copy_to_archive, store, table, rows)
            for table, rows in to_archive.items()
        ),
    )
    store.replace(
        retained | store.patch("tickets", stale, lambda rows: rows.filter(~is_stale))
    )


def read_archive(store: Store, table: str, only: str = "*") -> DataFrame:
    return store.read(f"archived_{table}", TABLE_SCHEMAS[table].fields, only=only)


def _copy_to_archive(store: Store, table: str, rows: DataFrame) -> None:
    """Append rows to the archive, skipping any that an interrupted run copied from the same live table version."""
    label_prefix = f"from-{store.version(table)}"
    rows = rows.select(*TABLE_SCHEMAS[table].names)
    if store.labels(f"archived_{table}", f"{label_prefix}-*"):
        rows = rows.exceptAll(read_archive(store, table, only=f"{label_prefix}-*"))
    store.append({f"archived_{table}": rows}, f"{label_prefix}-{uuid4().hex}")
