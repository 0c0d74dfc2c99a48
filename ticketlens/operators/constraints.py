"""Integrity constraints that a database would enforce on insert but Parquet does not.

Validation results go in a ``reasons`` column: the names of the rules that a row violates, or null for a valid row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    substring,
    when,
)

from ticketlens.functions.text import exceeds_max_length
from ticketlens.model import MAX_LENGTH, REQUIRED_COLUMNS
from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import sized

DUPLICATE_KEY = "duplicate_key"
KEY_TAKEN = "key_taken"

Rules = Mapping[str, Column]


def apply_rules(rows: DataFrame, rules: Rules) -> DataFrame:
    """Evaluate row-level rules and add ``reasons``: the violated rule names, comma-separated, in the order given."""
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return rows.withColumn("reasons", nullif(reasons, lit("")))


def is_valid() -> Column:
    return col("reasons").isNull()


def build_column_rules(table: str, columns: Iterable[str]) -> Rules:
    """Build the not-null and maximum length rules for the given columns. Length checks ignore trailing spaces."""
    rules = {}
    for column in columns:
        if column in REQUIRED_COLUMNS.get(table, ()):
            rules[f"missing_{column}"] = isnull(column)
        if column in MAX_LENGTH:
            rules[f"long_{column}"] = exceeds_max_length(column, MAX_LENGTH[column])
    return rules


def truncate_to_max_length(column: str, value: Column) -> Column:
    return substring(value, 1, MAX_LENGTH[column]) if column in MAX_LENGTH else value


def check_primary_key(
    rows: DataFrame, key: Column, order: str, stored_keys: DataFrame | None = None
) -> DataFrame:
    """Update ``reasons`` so that only the first valid row per key stays valid, or none if the key is already stored.

    ``order`` must be unique within each key. The first rows are found by aggregation, and only the conflicting
    keys are joined back. These are usually few enough to avoid shuffling the input.
    """
    keyed = rows.withColumn("_key", key)
    stats = (
        keyed.filter(is_valid())
        .groupBy("_key")
        .agg(F.min(order).alias("_first"), count("*").alias("_claims"))
    )
    reason = when(col(order) > col("_first"), DUPLICATE_KEY)
    conflicts = stats.filter("_claims > 1")
    if stored_keys is not None:
        # Apply the semi join first so that a small batch filters a large table without shuffling it.
        existing = (
            stored_keys.toDF("_key")
            .join(stats, "_key", "left_semi")
            .withColumn("_taken", lit(True))
        )
        # A plain join would reuse the partitioning, so one task would hold the buffers of both key checks at once.
        reason = reason.when(col("_taken"), KEY_TAKEN)
        conflicts = lookup_join(conflicts, existing, "_key", "full")
    joined = lookup_join(keyed, sized(conflicts), "_key", "left")
    return joined.withColumn("reasons", coalesce("reasons", reason)).select(
        *rows.columns
    )


def check_foreign_key(
    rows: DataFrame, parent: DataFrame, key: str, reason: str
) -> DataFrame:
    """Set ``reasons`` to ``reason`` for otherwise valid rows whose key is missing from the parent; null keys pass."""
    joined = lookup_join(
        rows, parent.select(key, lit(True).alias("_found")), key, "left"
    )
    is_orphan = col(key).isNotNull() & col("_found").isNull()
    return joined.withColumn(
        "reasons", coalesce("reasons", when(is_orphan, reason))
    ).select(*rows.columns)
