"""Ad hoc table updates, applied atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from ticketlens.model import REQUIRED_COLUMNS, TABLE_SCHEMAS
from ticketlens.operators.changes import update_where
from ticketlens.operators.constraints import (
    DUPLICATE_KEY,
    build_column_rules,
    truncate_to_max_length,
)
from ticketlens.sources.store import Store

log = logging.getLogger(__name__)


class UpdateResult(NamedTuple):
    """The number of rows an update matched and, if it was rejected, the violation count for each rule."""

    matched: int
    faults: dict[str, int]


def update_table(
    store: Store, table: str, assignments: Mapping[str, str], condition: str = "true"
) -> UpdateResult:
    """Set columns to SQL expressions in rows matching a SQL condition. Both are evaluated on the pre-update row.

    The whole update is rejected if an assigned value would violate a not-null, maximum length (ignoring trailing
    spaces) or primary key constraint.
    """
    schema = TABLE_SCHEMAS[table]
    if unknown := assignments.keys() - set(schema.names):
        raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
    values = {
        name: expr(sql).cast(schema[name].dataType) for name, sql in assignments.items()
    }
    truncated = {
        name: truncate_to_max_length(name, value) for name, value in values.items()
    }
    apply_update = partial(update_where, condition=expr(condition), values=truncated)
    rows = store.read(table)

    matched = rows.filter(condition)
    rules = build_column_rules(table, values)
    count, *violation_counts = (
        matched.withColumns(values)
        .agg(F.count("*"), *map(count_if, rules.values()))
        .first()
    )
    violations = dict(zip(rules, violation_counts, strict=True))
    if table in REQUIRED_COLUMNS and (key := REQUIRED_COLUMNS[table][0]) in values:
        violations[DUPLICATE_KEY] = (
            apply_update(rows).groupBy(key).count().filter("count > 1").count()
        )
    result = UpdateResult(
        count, {rule: total for rule, total in violations.items() if total}
    )

    if result.faults:
        log.warning(
            "the update of %d rows of %s was refused: %s", count, table, result.faults
        )
        return result
    if count:
        store.replace(store.patch(table, matched, apply_update))
    log.info("the update matched %d rows of %s", count, table)
    return result
