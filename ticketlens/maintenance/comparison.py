"""Compare two copies of a tracker row by row, to verify a migration or to see what maintenance changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from ticketlens.model import LINK_TABLES, TABLE_SCHEMAS, Tracker
from ticketlens.operators.joins import split_by_keys
from ticketlens.operators.rows import union_all
from ticketlens.scratch import sized

_ROW_COUNTS = ("count_if(is_old) AS old_rows", "count_if(NOT is_old) AS new_rows")
_IN_BOTH = "old_rows > 0 AND new_rows > 0"


def compare_trackers(old: Tracker, new: Tracker) -> DataFrame:
    """Return one row per table and key whose row count or values differ, using null-safe equality.

    Link tables use both columns as a composite key. ``change`` is added, removed or changed, and ``changed_columns``
    lists the differing columns of a changed row. Keys are only aggregated, so heavily duplicated links cause no skew.
    """
    return union_all(
        _diff_table(table, old.table(table), new.table(table))
        for table in TABLE_SCHEMAS
    )


def _diff_table(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    num_keys = 2 if table in LINK_TABLES else 1
    keys = TABLE_SCHEMAS[table].names[:num_keys]
    value_cols = TABLE_SCHEMAS[table].names[num_keys:]
    combined = union_all(
        [old.withColumn("is_old", lit(True)), new.withColumn("is_old", lit(False))]
    )
    if value_cols:
        compared = _compare_records(combined, keys[0], value_cols)
    else:
        compared = combined.groupBy(*keys).agg(
            *map(expr, _ROW_COUNTS), lit("").alias("differing")
        )
    return compared.filter("old_rows <> new_rows OR differing <> ''").selectExpr(
        f"'{table}' AS table_name",
        *(
            f"string({key}) AS key_{position}"
            for position, key in zip((1, 2), (*keys, "NULL"))
        ),
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
        "old_rows",
        "new_rows",
        f"if({_IN_BOTH}, nullif(differing, ''), NULL) AS changed_columns",
    )


def _compare_records(combined: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Return the row counts and ``differing`` columns of every key that differs; unchanged keys may also appear.

    Most records are identical in both copies, so the first pass shuffles only 120 bits of each row's SHA-256. Full
    values are then compared for keys present in both copies, except those with one row in each and matching digests.
    """
    encoded_cols = (
        f"coalesce(octet_length(string({name})) || ':' || string({name}), '-')"
        for name in value_cols
    )
    digests = combined.selectExpr(
        key, "is_old", f"sha2({' || '.join(encoded_cols)}, 256) AS digest"
    )
    is_match = " AND ".join(
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10))) = 0"
        for start in (1, 16)
    )
    key_counts = digests.groupBy(key).agg(
        *map(expr, _ROW_COUNTS), expr(is_match).alias("agree")
    )
    candidate_keys = sized(
        key_counts.filter("NOT (old_rows = 1 AND new_rows = 1 AND agree)").drop("agree")
    )

    name_if_changed = (
        "if(max(if(is_old, {0}, NULL)) <=> max(if(is_old, NULL, {0})), NULL, '{0}')"
    )
    differing = concat_ws(
        ",", *(expr(name_if_changed.format(name)) for name in value_cols)
    ).alias("differing")
    candidate_rows, _ = split_by_keys(combined, candidate_keys.filter(_IN_BOTH), key)
    compared = candidate_rows.groupBy(key).agg(*map(expr, _ROW_COUNTS), differing)
    return union_all(
        [compared.filter(_IN_BOTH), candidate_keys.filter(f"NOT ({_IN_BOTH})")]
    )
