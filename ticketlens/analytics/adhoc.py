"""Ad hoc SQL queries over a tracker."""

from __future__ import annotations

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame

from ticketlens.model import TABLE_SCHEMAS, Tracker
from ticketlens.sources.spanish import to_spanish

# Temp views are shared across a session's threads, so a query must resolve them before another tracker replaces them.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    tracker: Tracker, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL statement with the seven tables registered under their English and Spanish names.

    ``parameters`` are bound to ``:name`` markers. The tables remain registered as temporary views
    in the session, so later statements can use them.
    """
    views = {table: tracker.table(table) for table in TABLE_SCHEMAS} | to_spanish(
        tracker
    )
    with _TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return tracker.tickets.sparkSession.sql(statement, args=dict(parameters or {}))
