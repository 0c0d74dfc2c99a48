"""Materialize and collect intermediate tables, releasing temporary resources afterwards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketlens.scratch import sized

_LOW_RESOURCE_CONF = {
    # Delete a step's shuffle files as soon as its result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process one megabyte at a time, and the JVM and the Python worker each hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame with low memory and disk usage, and write it to the shared scratch directory."""
    conf = df.sparkSession.conf
    original_conf = {
        name: value
        for name, override in _LOW_RESOURCE_CONF.items()
        if (value := conf.get(name)) != override
    }
    try:
        for name in original_conf:
            conf.set(name, _LOW_RESOURCE_CONF[name])
        return sized(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def collect_columns(df: DataFrame) -> dict[str, np.ndarray]:
    """Collect a DataFrame of bounded size as one NumPy array per column, flattening list columns."""
    columns = df.toArrow()
    columns = {name: _copy_to_numpy(columns[name]) for name in columns.column_names}
    pa.default_memory_pool().release_unused()
    return columns


def _copy_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        (pc.list_flatten(column) if pa.types.is_list(column.type) else column)
        .to_numpy()
        .copy()
    )
