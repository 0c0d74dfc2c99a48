"""Clean, validate, normalize and tokenize text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    trim,
    when,
)

# The code points that have the Unicode White_Space property.
WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))

# Spanish articles, prepositions, pronouns and conjunctions, which say nothing about a ticket's subject.
STOP_WORDS = (
    "al como con cuando de del desde el en entre es esa ese esta este hasta hay la las le les lo los me mi ni no "
    "para pero por que se si sin sobre su sus tras un una unas unos ya"
).split()


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_shorter_than(text: Column | str, length: int) -> Column:
    """Return true if text is null or has fewer than ``length`` code points, including whitespace."""
    return coalesce(F.length(text), lit(-1)) < length


def is_null_or_empty(text: Column | str) -> Column:
    """Return true if text is null or empty."""
    return is_shorter_than(text, 1)


def exceeds_max_length(text: Column | str, max_length: int) -> Column:
    """Return true if text has more than ``max_length`` code points, ignoring trailing spaces."""
    return F.length(rtrim(text)) > max_length


def parse_id(text: Column | str) -> Column:
    """Trim text and parse optionally signed ASCII digits as a 64-bit integer, or return null if invalid."""
    digits = strip(text)
    return when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))


def compose(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    # Text with only code points below the first combining mark (U+0300) is already NFC, so skip the reflective call.
    return when(text.rlike(r"[^\x00-\x{02FF}]"), normalized).otherwise(text)


def fold(text: Column) -> Column:
    """Normalize case, whitespace and Unicode form for comparison, preserving accents."""
    return trim(regexp_replace(lower(compose(text)), f"[{WHITE_SPACE}]+", " "))


def words(*columns: str) -> Column:
    """Tokenize the given columns into lowercase words of two or more letters, preserving order."""
    text = lower(compose(concat_ws(" ", *columns)))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]{2,}"), 0)


def content_words(*columns: str) -> Column:
    """Tokenize the given columns with ``words`` and remove stop words."""
    return F.filter(words(*columns), lambda word: ~word.isin(STOP_WORDS))
