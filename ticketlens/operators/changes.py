"""Updates and upserts, implemented as transformations that return the resulting table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StringType, StructField

from ticketlens.operators.rows import count_row_occurrences

ACTION = StructField("action", StringType())

Resolver = Callable[[str, Column, Column], Column]


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns in the rows where the condition is true; rows where it is false or null are unchanged."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def _take_new(column: str, old: Column, new: Column) -> Column:
    return new[column]


def upsert(
    target: DataFrame, changes: DataFrame, key: str, resolve: Resolver = _take_new
) -> DataFrame:
    """Merge one change per key into a table, adding ``action``: inserted, updated or unchanged.

    ``resolve(column, old, new)`` returns a column's merged value for a key in ``changes``. ``old`` and
    ``new`` are the existing and incoming rows as structs; ``old`` is null for a new key.
    """
    old, new = col("old"), col("new")
    joined = target.select(key, struct("*").alias("old")).join(
        changes.select(key, struct("*").alias("new")), key, "full"
    )
    values = (
        (
            col(key)
            if name == key
            else when(new.isNull(), old[name])
            .otherwise(resolve(name, old, new))
            .alias(name)
        )
        for name in target.columns
    )
    action = (
        when(old.isNull(), "inserted")
        .when(old == col("merged"), "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("merged", struct(*values)).select(
        "merged.*", action.alias(ACTION.name)
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count changed, with the delta in ``added`` (negative for removals)."""
    signed = before.withColumn("added", lit(-1)).unionByName(
        after.withColumn("added", lit(1))
    )
    return (
        count_row_occurrences(signed, "added")
        .toDF(*before.columns, "added")
        .filter("added <> 0")
    )
