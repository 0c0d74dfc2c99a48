"""Standard reports.

Link tables are not deduplicated, so every duplicate link is counted. People and topics are reported
by name, so records with the same name are merged. String comparisons are exact.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc

from ticketlens.functions.tickets import is_bug, is_dated, is_feature, is_stale_bug
from ticketlens.model import BUGS_STALE_AFTER_YEARS, MOBILE, SECURITY_TOPIC, Tracker
from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import materialize

_SHORTLIST_SIZE = 1000


def with_authors(tracker: Tracker, tickets: DataFrame) -> DataFrame:
    """Join tickets to their authors' names, returning one row per link to a known user."""
    return lookup_join(
        lookup_join(tracker.ticket_authors, tickets, "ticket_id"),
        tracker.users.drop("email"),
        "user_id",
    )


def specialties(tracker: Tracker) -> DataFrame:
    """Return one row per link between a known engineer and a known topic, with both names."""
    links = lookup_join(tracker.engineer_topics, tracker.topics, "topic_id")
    return lookup_join(links, tracker.engineers.drop("email"), "engineer_id")


def count_by_name(
    df: DataFrame, lookup_df: DataFrame, join_key: str, name_col: str, count_col: str
) -> DataFrame:
    """Count rows per name in ``lookup_df``. Pre-aggregating by the join key avoids skew from hot keys."""
    return (
        df.groupBy(join_key)
        .count()
        .join(lookup_df, join_key)
        .groupBy(name_col)
        .agg(F.sum("count").alias(count_col))
    )


def busy_engineers(tracker: Tracker, more_than: int = 5) -> DataFrame:
    """Return the engineer names whose assignment count exceeds ``more_than``."""
    assignments = tracker.ticket_engineers.dropna()
    totals = count_by_name(
        assignments, tracker.engineers, "engineer_id", "engineer_name", "total_tickets"
    )
    return totals.filter(col("total_tickets") > more_than)


def oldest_bugs(tracker: Tracker, count: int = 10) -> DataFrame:
    """Return the ``count`` oldest (bug, author) pairs, oldest first and null dates last.

    A fixed-size shortlist of the oldest bugs nearly always yields enough pairs, and broadcasting it
    avoids shuffling a large table. Falls back to joining all bugs if the shortlist yields too few.
    """
    sort_cols = [asc_nulls_last("published_on"), "ticket_id"]
    bugs = tracker.tickets.filter(is_bug()).select("ticket_id", "title", "published_on")

    def get_oldest_pairs(candidates: DataFrame) -> DataFrame:
        return (
            with_authors(tracker, candidates)
            .orderBy(*sort_cols, "user_id")
            .limit(count)
        )

    pairs = materialize(
        get_oldest_pairs(broadcast(bugs.orderBy(*sort_cols).limit(_SHORTLIST_SIZE)))
    )
    if len(pairs.take(count)) < count:
        pairs = get_oldest_pairs(bugs)
    return (
        pairs.orderBy(*sort_cols, "user_id")
        .limit(count)
        .selectExpr("title", "published_on", "user_name AS author")
    )


def features_by_environment(tracker: Tracker, environment: str = MOBILE) -> DataFrame:
    """Return the feature requests for an environment, with their topic and each requester."""
    features = tracker.tickets.filter(
        is_feature() & (col("environment") == environment)
    )
    return (
        with_authors(tracker, features)
        .join(tracker.topics, "topic_id")
        .select("title", "topic_name", "user_name")
    )


def bug_heavy_topics(tracker: Tracker, more_than: int = 10) -> DataFrame:
    """Return the topic names whose bug count exceeds ``more_than``."""
    totals = count_by_name(
        tracker.tickets.filter(is_bug()),
        tracker.topics,
        "topic_id",
        "topic_name",
        "total_bugs",
    )
    return totals.filter(col("total_bugs") > more_than)


def requests_after_own_bug(tracker: Tracker) -> DataFrame:
    """Return the feature-author links where the author reported a bug on the same topic on an earlier date.

    Checking the earliest bug is sufficient, so each link joins to one date instead of fanning out to every bug.
    """
    dated = tracker.tickets.filter(is_dated())
    bugs = lookup_join(tracker.ticket_authors, dated.filter(is_bug()), "ticket_id")
    first_bugs = bugs.groupBy("user_id", "topic_id").agg(
        F.min("published_on").alias("first_bug_on")
    )
    requests = lookup_join(
        tracker.ticket_authors, dated.filter(is_feature()), "ticket_id"
    )
    return lookup_join(requests, first_bugs, ["user_id", "topic_id"]).filter(
        "first_bug_on < published_on"
    )


def features_after_bug(tracker: Tracker) -> DataFrame:
    """Return the distinct title, requester and topic of features filed after a bug by the same user on that topic."""
    enriched = lookup_join(
        lookup_join(requests_after_own_bug(tracker), tracker.users, "user_id"),
        tracker.topics,
        "topic_id",
    )
    return enriched.selectExpr(
        "title", "user_name AS requester", "topic_name"
    ).distinct()


def topic_specialists(tracker: Tracker, topic: str = SECURITY_TOPIC) -> DataFrame:
    """Return the engineers who specialize in a topic with the given name."""
    return (
        specialties(tracker)
        .filter(col("topic_name") == topic)
        .select("engineer_name", "topic_name")
    )


def tickets_per_user(tracker: Tracker) -> DataFrame:
    """Count the stored tickets filed under each user name, sorted by descending count."""
    author_links = lookup_join(
        tracker.ticket_authors, tracker.tickets, "ticket_id", "left_semi"
    )
    totals = count_by_name(
        author_links, tracker.users, "user_id", "user_name", "total_tickets"
    )
    return totals.orderBy(desc("total_tickets"), "user_name")


def specialists_summary(tracker: Tracker) -> DataFrame:
    """Return one row listing a ``topic: specialists`` count per topic, sorted by name; null if there are none."""
    links = lookup_join(
        tracker.engineer_topics, tracker.engineers, "engineer_id", "left_semi"
    )
    totals = count_by_name(
        links, tracker.topics, "topic_id", "topic_name", "specialists"
    )
    return totals.selectExpr(
        "listagg(concat(topic_name, ': ', specialists), ', ') WITHIN GROUP (ORDER BY topic_name) AS summary"
    )


def stale_bugs(
    tracker: Tracker, today: date | None = None, years: int = BUGS_STALE_AFTER_YEARS
) -> DataFrame:
    """Return the bugs published more than ``years`` years before ``today``, regardless of status."""
    return tracker.tickets.filter(is_stale_bug(today, years)).select(
        "ticket_id", "title", "published_on", "status"
    )
