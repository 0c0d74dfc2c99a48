"""Approximate aggregations using fixed-size sketches, which avoid the shuffle an exact aggregation needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    year,
)

from ticketlens.functions.dates import years_before
from ticketlens.functions.tickets import is_dated, is_open
from ticketlens.model import Tracker
from ticketlens.operators.joins import lookup_join


def topic_reporters(tracker: Tracker, log2_entries: int = 14) -> DataFrame:
    """Estimate the number of distinct ticket authors per topic, by year and overall (period ``all``).

    A theta sketch retains the lowest ``2 ** log2_entries`` hashes. It is exact up to that many users and,
    at the default size, has a standard error of 0.8 percent beyond that. It is unaffected by duplicates
    or row order. The yearly sketches are merged for the total, so the links are scanned only once.
    """
    period = coalesce(year("published_on").cast("string"), lit("undated"))
    sketch = theta_sketch_agg(xxhash64("user_id"), log2_entries)
    yearly_sketches = (
        lookup_join(tracker.ticket_authors.dropna(), tracker.tickets, "ticket_id")
        .groupBy("topic_id", period.alias("period"))
        .agg(count("*").alias("links"), sketch.alias("sketch"))
    )
    return (
        yearly_sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("topic_id", "period")
        .agg(
            F.sum("links").alias("link_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", log2_entries)).alias(
                "reporters"
            ),
        )
    )


def backlog_age_quantiles(
    tickets: DataFrame, today: date | None = None, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 age in days of open tickets per topic and kind, with rank error 1/accuracy."""
    age_days = datediff(years_before(today, 0), "published_on")
    return (
        tickets.filter(is_open() & is_dated())
        .groupBy("topic_id", "kind")
        .agg(
            count("*").alias("open_tickets"),
            percentile_approx(age_days, [0.5, 0.9, 0.99], accuracy).alias("ages"),
        )
        .selectExpr(
            "topic_id",
            "kind",
            "open_tickets",
            "ages[0] AS p50_days",
            "ages[1] AS p90_days",
            "ages[2] AS p99_days",
        )
    )


def heavy_authors(ticket_authors: DataFrame, share: float = 0.005) -> DataFrame:
    """Return the users whose fraction of all author links exceeds ``share``.

    A frequent-items sketch yields at most 2/share candidates with no false negatives. A second scan
    counts the candidates and groups all other users under a null key, avoiding a shuffle of every user id.
    """
    links = ticket_authors.dropna()
    candidates = links.freqItems(["user_id"], share / 2).first()[0]
    counts = links.groupBy(
        when(col("user_id").isin(candidates), col("user_id")).alias("user_id")
    ).count()
    totals = counts.selectExpr(
        "user_id", "count AS links", "sum(count) OVER () AS total_links"
    )
    return totals.filter(f"user_id IS NOT NULL AND links > {share} * total_links")
