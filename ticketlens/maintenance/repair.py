"""Repair data quality issues in the stored tables caused by reruns and manual edits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    lower,
    map_from_arrays,
    try_element_at,
)

from ticketlens.functions.text import strip
from ticketlens.model import LINK_TABLES, PARENT_TABLE, STATUSES, TABLE_SCHEMAS
from ticketlens.operators.changes import update_where
from ticketlens.operators.constraints import apply_rules, check_foreign_key, is_valid
from ticketlens.operators.rows import union_all
from ticketlens.scratch import materialize
from ticketlens.session import run_concurrently
from ticketlens.sources.store import Store

REMOVED_LINKS = "removed_links"
_VIOLATION_TYPES = ("null_keys", "orphans", "repeats")


def repair_link_tables(store: Store) -> DataFrame:
    """Remove invalid and duplicate rows from the three link tables and return a row count reconciliation.

    Removed rows are logged in ``removed_links``: the ``link``, its ``fault`` and the number of ``copies`` removed.
    """
    validated = run_concurrently(
        store.spark,
        (partial(_validate_and_log_links, store, table) for table in LINK_TABLES),
    )
    pairs = dict(zip(LINK_TABLES, validated, strict=True))
    store.replace(
        {
            table: rows.filter(is_valid()).drop("count", "reasons")
            for table, rows in pairs.items()
        }
    )

    removed = (_build_removal_log(table, rows) for table, rows in pairs.items())
    retained = (
        store.read(table).selectExpr(f"'{table}' AS link_table", "count(*) AS copies")
        for table in LINK_TABLES
    )
    return (
        union_all([*removed, *retained])
        .groupBy("link_table")
        .agg(
            expr("sum(copies) AS rows_before"),
            *(
                expr(f"sum(if(fault = '{violation}', copies, 0)) AS {violation}")
                for violation in _VIOLATION_TYPES
            ),
            expr("sum(if(fault IS NULL, copies, 0)) AS rows_after"),
        )
    )


def repair_statuses(store: Store) -> None:
    """Normalize statuses that differ from a canonical value only in case or padding, since reports miss them."""
    status_map = map_from_arrays(
        lit([status.lower() for status in STATUSES]), lit(list(STATUSES))
    )
    canonical_status = try_element_at(status_map, lower(strip("status")))
    needs_repair = canonical_status != col("status")
    normalize_statuses = partial(
        update_where, condition=needs_repair, values={"status": canonical_status}
    )
    store.replace(
        store.patch(
            "tickets", store.read("tickets").filter(needs_repair), normalize_statuses
        )
    )


def _validate_and_log_links(store: Store, table: str) -> DataFrame:
    """Log a link table's violations and return its distinct pairs with their ``count`` and ``reasons``."""
    left, right = keys = TABLE_SCHEMAS[table].names
    pairs = apply_rules(
        store.read(table).groupBy(*keys).count(),
        {"null_keys": isnull(left) | isnull(right)},
    )
    for key in keys:
        pairs = check_foreign_key(pairs, store.read(PARENT_TABLE[key]), key, "orphans")
    pairs = materialize(pairs)
    # The label identifies the table state being repaired, so a retry does not duplicate the log entries.
    store.append(
        {REMOVED_LINKS: _build_removal_log(table, pairs)},
        f"{table}-{store.state(table)}",
    )
    return pairs


def _build_removal_log(table: str, pairs: DataFrame) -> DataFrame:
    map_entries = ", ".join(
        f"'{key}', string({key})" for key in TABLE_SCHEMAS[table].names
    )
    return pairs.selectExpr(
        f"'{table}' AS link_table",
        f"map({map_entries}) AS link",
        "coalesce(reasons, 'repeats') AS fault",
        "count - int(reasons IS NULL) AS copies",
    ).filter("copies > 0")
