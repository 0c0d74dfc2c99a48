"""Parse manually entered dates and compute age cutoffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array_position,
    coalesce,
    concat,
    current_date,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from ticketlens.functions.text import strip

MONTH_NAMES = "january february march april may june july august september october november december".split()

# The patterns reject out-of-range fields up front, because a failed cast is very slow.
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(0?[1-9]|1[0-2])"
_YEAR = "((?!0000)[0-9]{4})"
_DAY_FIRST = rf"\A{_DAY}[-/.]{_MONTH}[-/.]{_YEAR}\z"
_MONTH_FIRST = rf"\A{_MONTH}[-/.]{_DAY}[-/.]{_YEAR}\z"
_YEAR_FIRST = rf"\A{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}\z"
_NAMED_MONTH = rf"\A{_DAY}[-/.]([A-Za-z]+)[-/.]{_YEAR}\z"


def _parse_date_layout(
    text: Column, pattern: str, iso_replacement: Column | str
) -> Column:
    """Parse a date matching ``pattern``, or return null. Uses a cast, which unlike a parser ignores the time zone."""
    return when(
        text.rlike(pattern),
        regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def day_first(text: Column) -> Column:
    return _parse_date_layout(text, _DAY_FIRST, "$3-$2-$1")


def month_first(text: Column) -> Column:
    return _parse_date_layout(text, _MONTH_FIRST, "$3-$1-$2")


def year_first(text: Column) -> Column:
    return _parse_date_layout(text, _YEAR_FIRST, "$1-$2-$3")


def month_name(text: Column) -> Column:
    """Parse a day-month-year date with a full or three-letter English month name."""
    month_names = lit([*MONTH_NAMES, *(name[:3] for name in MONTH_NAMES)])
    position = array_position(month_names, lower(regexp_extract(text, _NAMED_MONTH, 2)))
    month = (nullif(position, lit(0)) - 1) % 12 + 1
    return _parse_date_layout(
        text, _NAMED_MONTH, concat(lit("$3-"), month.cast("string"), lit("-$1"))
    )


def parse_date(text: Column | str) -> Column:
    """Parse a numeric date with a four-digit year, trying day-first, month-first and year-first in that order."""
    stripped = strip(text)
    return coalesce(day_first(stripped), month_first(stripped), year_first(stripped))


def normalize_date_text(text: Column | str) -> Column:
    """Normalize a date string: drop the time, convert spaces and separators to dashes, expand ``yy`` to ``20yy``."""
    date_only = regexp_replace(strip(text), r" [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z", "")
    dash_separated = translate(date_only, " /.", "---")
    return regexp_replace(
        dash_separated,
        r"\A(?<head>[0-9]{1,2}-[^-]+-)(?<year>[0-9]{2})\z",
        "${head}20${year}",
    )


def parse_lenient_date(text: Column | str) -> Column:
    """Parse like ``parse_date``, also accepting month names, two-digit years, space separators and a trailing time."""
    normalized = normalize_date_text(text)
    return coalesce(
        parse_date(text),
        day_first(normalized),
        month_first(normalized),
        year_first(normalized),
        month_name(normalized),
    )


def years_before(today: date | None, years: int) -> Column:
    """Subtract ``years`` calendar years from ``today``, which defaults to the session's current date."""
    return add_months(current_date() if today is None else lit(today), -12 * years)
