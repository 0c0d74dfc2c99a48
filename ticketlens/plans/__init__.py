"""Predefined jobs over a data directory, each a function ``(spark, data_dir)`` that returns a DataFrame.

A data directory holds the seven tables and the five recorded feeds as ``<name>.parquet``. Jobs treat it
as read-only and write any output to a new store in the shared directory. Where a job can be expressed in
plain SQL, an equivalent DuckDB query is defined next to it, and the tests compare their results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Default as-of date for age calculations, fixed so that job results are reproducible.
REPORTING_DATE = date(2026, 1, 1)


def get_all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
