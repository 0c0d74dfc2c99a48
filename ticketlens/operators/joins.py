"""Skew-tolerant joins. A plain ``join`` in this library implies that both sides have few rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ticketlens.scratch import sized

_ROUTE = "_route"
_MAX_ID_BLOCKS = 2000
_FILTER_WORD_BITS = 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has at most a few rows per key.

    Spark broadcasts the lookup table if its measured size allows, and otherwise splits the skewed
    partitions of ``df`` across tasks. It skips that optimization when the lookup table was just
    aggregated by the same keys, or when the next step would reuse the join's partitioning. An extra
    join column derived from the key forces dedicated shuffles, so the optimization always applies.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(col(keys[0]).cast("string"))
    return (
        df.withColumn(_ROUTE, key_hash)
        .join(lookup_df.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    Only the first group needs to be joined, which helps when wide rows rarely match. The split uses an 8 MiB
    Bloom filter, which has a low false positive rate up to about ten million keys. Rows with the same key, including
    null, end up in the same group. The key must have the same type in both DataFrames.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - _FILTER_WORD_BITS)
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = sized(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def build_id_range_filter(df: DataFrame, key: str, ranges: int = 32) -> Column:
    """Build a predicate covering all integer ids in ``df`` with a few ranges, split at the widest gaps.

    Parquet predicate pushdown skips data outside the ranges, so a small batch can look up its ids in a large table.
    """
    shifts = range(0, 64, 7)
    counts = df.agg(
        *(approx_count_distinct(shiftright(key, shift)) for shift in shifts)
    ).first()
    shift = next(
        shift
        for shift, count in zip(shifts, counts, strict=True)
        if count <= _MAX_ID_BLOCKS
    )
    blocks = df.dropna(subset=key).groupBy(shiftright(key, shift))
    spans = sorted(
        blocks.agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    )
    split_points = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1].high - spans[i].low
    )[: ranges - 1]
    bounds = pairwise(sorted({0, *split_points, len(spans)}))
    return expr(
        " OR ".join(
            f"{key} BETWEEN {spans[a].low}L AND {spans[b - 1].high}L" for a, b in bounds
        )
        or "false"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = 500
) -> DataFrame:
    """Run a salted many-to-many inner join, for keys that may be skewed on both sides.

    Each side of a skewed key is salted into buckets of about ``tile`` rows, and each pair of left and right
    buckets becomes a separate join key. Keys with few rows have one bucket per side and are not replicated.
    """

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            ceil(F.count("*") / tile).alias(f"{salt_col}_bands")
        )
        return counts.filter(col(f"{salt_col}_bands") > 1)

    bucket_counts = count_buckets(left, "_left").join(
        count_buckets(right, "_right"), list(keys), "full"
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            coalesce(f"{name}_bands", lit(1)) for name in (salt_col, other_salt_col)
        )
        return lookup_join(df, bucket_counts, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(salt_col),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(other_salt_col),
        )

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
