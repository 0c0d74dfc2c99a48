"""Convert timestamped observations into validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    zeroifnull,
)

from ticketlens.operators.ranking import CHUNK, with_range_chunks


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], value: str, time: str, tiebreaker: str
) -> DataFrame:
    """Return one row per run of equal ``value`` within a key, with ``version``, ``valid_from`` and ``valid_to``.

    Runs are detected within range chunks and then merged across chunk boundaries, so a key with any number
    of observations is distributed across tasks. Keys and times must not be null; values may be.
    """
    chunk_keys = [*keys, CHUNK]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(time, tiebreaker)
    is_run_start = lag(time).over(chunk_window).isNull() | ~lag(value).over(
        chunk_window
    ).eqNullSafe(col(value))
    runs = (
        with_range_chunks(
            df.select(*keys, value, time, tiebreaker), [*keys, time, tiebreaker]
        )
        .withColumn("opens_run", is_run_start)
        .filter("opens_run")
        .withColumns(
            {
                "run": row_number().over(chunk_window),
                "run_end": lead(time).over(chunk_window),
            }
        )
    )
    return (
        runs.join(_compute_chunk_boundaries(runs, keys, value, time), chunk_keys)
        .filter("run > continued")
        .select(
            *keys,
            expr("periods_before + run - continued").alias("version"),
            value,
            col(time).alias("valid_from"),
            coalesce("run_end", "next_change").alias("valid_to"),
        )
    )


def _compute_chunk_boundaries(
    runs: DataFrame, keys: Sequence[str], value: str, time: str
) -> DataFrame:
    """Compute the metadata needed to merge a key's runs across adjacent chunks.

    ``continued`` is 1 if the chunk's first run continues the previous chunk's last run. ``periods_before`` counts
    the periods that start in earlier chunks, and ``next_change`` is the first period start in any later chunk.
    """
    key_window = Window.partitionBy(*keys).orderBy(CHUNK)
    chunk_stats = runs.groupBy(*keys, CHUNK).agg(
        count("*").alias("runs"),
        min_by(value, "run").alias("opening"),
        max_by(value, "run").alias("closing"),
        F.min(time).alias("first_start"),
        F.min("run_end").alias("second_start"),
    )
    is_continued = lag(CHUNK).over(key_window).isNotNull() & lag("closing").over(
        key_window
    ).eqNullSafe(col("opening"))
    periods_before = F.sum(expr("runs - continued")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_change = expr("if(continued = 1, second_start, first_start)")
    following_chunks = (
        Window.partitionBy(*keys)
        .orderBy(desc(CHUNK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunk_stats.withColumn("continued", is_continued.cast("int")).select(
        *keys,
        CHUNK,
        "continued",
        zeroifnull(periods_before).alias("periods_before"),
        F.min(first_change).over(following_chunks).alias("next_change"),
    )
