"""Ticket distributions and trends by topic, status and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnull,
    lag,
    last,
    lead,
    lit,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from ticketlens.allocation.pools import get_distinct_links
from ticketlens.functions.text import parse_id
from ticketlens.functions.tickets import (
    is_bug,
    is_dated,
    is_feature,
    is_older_than,
    is_open,
)
from ticketlens.model import FeedRows, Tracker
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.periods import build_validity_periods
from ticketlens.operators.ranking import top_n_per_group
from ticketlens.operators.rows import union_all


def status_cube(tracker: Tracker) -> DataFrame:
    """Count tickets and distinct authors for every grouping set of topic, kind and status.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for topic, 2 for kind, 1 for status.
    Both measures are pre-aggregated at the finest grain before the cube expands the rows eightfold.
    """
    dims = ["topic_id", "kind", "status"]
    counts = tracker.tickets.groupBy(*dims).count()
    authors = (
        lookup_join(tracker.ticket_authors.dropna(), tracker.tickets, "ticket_id")
        .select(*dims, "user_id")
        .distinct()
    )
    cube = union_all([counts, authors]).cube(*dims)
    return cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("ticket_count"),
        count_distinct("user_id").alias("author_count"),
    ).select("rolled_up", *dims, "ticket_count", "author_count")


def backlog_aging(tracker: Tracker, today: date | None = None) -> DataFrame:
    """Count open tickets per topic, kind and age band, including how many are unassigned."""
    age_band = (
        when(~is_dated(), "undated")
        .when(is_older_than(5, today), "over_5y")
        .when(is_older_than(3, today), "3y_to_5y")
        .when(is_older_than(1, today), "1y_to_3y")
        .otherwise("under_1y")
    )
    staffed = (
        tracker.ticket_engineers.dropna()
        .select("ticket_id")
        .distinct()
        .withColumn("staffed", lit(True))
    )
    return (
        tracker.tickets.filter(is_open())
        .join(staffed, "ticket_id", "left")
        .groupBy("topic_id", "kind", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_tickets"),
            count_if(isnull("staffed")).alias("unstaffed"),
            F.min("published_on").alias("oldest_on"),
        )
    )


def monthly_trend(tickets: DataFrame) -> DataFrame:
    """Count bugs and features per topic and month, with a running total and year-over-year change.

    Missing months are zero-filled. The windows run over monthly aggregates, so partition size is
    bounded by the number of months.
    """
    topic_window = Window.partitionBy("topic_id").orderBy("month_start")
    counts = (
        tickets.filter(is_dated() & (is_bug() | is_feature()))
        .groupBy("topic_id", trunc("published_on", "month").alias("month_start"))
        .agg(count_if(is_bug()).alias("bugs"), count_if(is_feature()).alias("features"))
    )
    month_index = expr("12 * year(month_start) + month(month_start)")
    gap_filled = (
        counts.withColumn(
            "gap", zeroifnull(lead(month_index).over(topic_window) - month_index - 1)
        )
        .selectExpr("*", "explode(sequence(0, gap)) AS ahead")
        .selectExpr(
            "topic_id",
            "add_months(month_start, ahead) AS month_start",
            "if(ahead = 0, bugs, 0) AS bugs",
            "if(ahead = 0, features, 0) AS features",
        )
    )
    total = col("bugs") + col("features")
    return gap_filled.withColumns(
        {
            "running_total": F.sum(total).over(topic_window),
            "year_change": total - lag(total, 12).over(topic_window),
        }
    )


def count_daily_bugs(tickets: DataFrame) -> DataFrame:
    """Count bugs per topic and day, omitting days with no bugs."""
    return (
        tickets.filter(is_bug() & is_dated())
        .groupBy("topic_id", "published_on")
        .agg(F.count("*").alias("bugs"))
    )


def bug_spike_days(
    tickets: DataFrame, lookback_days: int = 28, factor: int = 3, min_bugs: int = 5
) -> DataFrame:
    """Return the days when a topic's bug count reaches ``min_bugs`` and exceeds ``factor`` times its trailing mean."""
    trailing_window = (
        Window.partitionBy("topic_id")
        .orderBy(unix_date("published_on"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_counts = count_daily_bugs(tickets).withColumn(
        "prior_bugs", zeroifnull(F.sum("bugs").over(trailing_window))
    )
    return daily_counts.filter(
        f"bugs >= {min_bugs} AND {lookback_days} * bugs > {factor} * prior_bugs"
    )


def oldest_open_bugs_per_topic(tracker: Tracker, count: int = 10) -> DataFrame:
    """Return the ``count`` oldest dated open bugs per known topic, breaking ties by lowest ticket id."""
    bugs = tracker.tickets.filter(is_bug() & is_open() & is_dated())
    oldest = top_n_per_group(
        bugs, ["topic_id"], ["published_on", "ticket_id"], count
    ).join(tracker.topics, "topic_id")
    return oldest.select(
        "topic_id", "place", "topic_name", "ticket_id", "title", "published_on"
    )


def bug_to_feature_lag(tracker: Tracker) -> DataFrame:
    """For each feature and requester, return their prior bug count on its topic, the latest bug and the lag in days.

    Only bugs from earlier dates count. The as-of lookup runs over one row per user, topic and day, so
    window partition size is bounded by the number of days, however many tickets a user files.
    """
    daily_keys = ["user_id", "topic_id", "published_on"]
    dated = tracker.tickets.filter(is_dated() & (is_bug() | is_feature()))
    authored = lookup_join(
        get_distinct_links(tracker, "ticket_authors"), dated, "ticket_id"
    ).select("ticket_id", "kind", *daily_keys)
    prior_window = (
        Window.partitionBy(*daily_keys[:2])
        .orderBy("published_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        authored.groupBy(*daily_keys)
        .agg(
            count_if(is_bug()).alias("bugs"),
            F.max(when(is_bug(), col("ticket_id"))).alias("bug_id"),
            bool_or(is_feature()).alias("requested"),
        )
        .select(
            *daily_keys,
            "requested",
            zeroifnull(F.sum("bugs").over(prior_window)).alias("earlier_bugs"),
            last("bug_id", ignorenulls=True).over(prior_window).alias("last_bug_id"),
            F.max(expr("if(bugs > 0, published_on, NULL)"))
            .over(prior_window)
            .alias("last_bug_on"),
        )
    )
    return lookup_join(
        authored.filter(is_feature()), history.filter("requested"), daily_keys
    ).selectExpr(
        "ticket_id",
        "user_id",
        "earlier_bugs",
        "last_bug_id",
        "datediff(published_on, last_bug_on) AS lag_days",
    )


def status_history(feeds: FeedRows) -> DataFrame:
    """Build status validity periods per feed and ticket id, using the sender's ``sent_at`` as event time."""
    observations = union_all(
        df.select(
            lit(feed.name).alias("feed"),
            parse_id("ticket_id").alias("ticket_id"),
            "status",
            "sent_at",
            "line_no",
        )
        for feed, df in feeds.items()
    )
    valid_observations = observations.dropna(subset=["ticket_id", "sent_at"])
    return build_validity_periods(
        valid_observations, ["feed", "ticket_id"], "status", "sent_at", "line_no"
    )
