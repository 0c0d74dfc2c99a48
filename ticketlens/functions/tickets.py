"""Filter predicates for the tickets table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from ticketlens.functions.dates import years_before
from ticketlens.model import (
    ARCHIVE_FEATURES_AFTER_YEARS,
    BUG,
    BUGS_STALE_AFTER_YEARS,
    FEATURE,
    OPEN_STATUSES,
)


def is_bug() -> Column:
    return col("kind") == BUG


def is_feature() -> Column:
    return col("kind") == FEATURE


def is_open() -> Column:
    return col("status").isin(*OPEN_STATUSES)


def is_dated() -> Column:
    return col("published_on").isNotNull()


def is_older_than(years: int, today: date | None = None) -> Column:
    """Return true if published strictly before the cutoff. A null date yields false rather than null."""
    return is_dated() & (col("published_on") < years_before(today, years))


def is_stale_bug(
    today: date | None = None, years: int = BUGS_STALE_AFTER_YEARS
) -> Column:
    return is_bug() & is_older_than(years, today)


def is_old_feature(
    today: date | None = None, years: int = ARCHIVE_FEATURES_AFTER_YEARS
) -> Column:
    return is_feature() & is_older_than(years, today)
