"""Simple listings of the stored tables by id, for drilling down from a report metric to its source rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, desc, expr, lit, when

from ticketlens.allocation.pools import get_distinct_links, get_topic_pools, with_load
from ticketlens.analytics import reports
from ticketlens.functions.dates import years_before
from ticketlens.functions.tickets import (
    is_bug,
    is_feature,
    is_old_feature,
    is_older_than,
    is_stale_bug,
)
from ticketlens.model import (
    ARCHIVE_FEATURES_AFTER_YEARS,
    BUGS_STALE_AFTER_YEARS,
    MAX_TICKETS_PER_ENGINEER,
    KINDS,
    MOBILE,
)
from ticketlens.operators.joins import lookup_join
from ticketlens.plans import REPORTING_DATE
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES
from ticketlens.scratch import sized
from ticketlens.sources.tables import read_table, read_tracker

TICKET_INDEX_SQL = "SELECT ticket_id, topic_id, kind FROM tickets"


def ticket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's id, topic and kind, the only ticket columns the allocators read."""
    return read_table(spark, data_dir, "tickets").select(
        "ticket_id", "topic_id", "kind"
    )


BUGS_AND_FEATURES_SQL = (
    f"{TICKET_INDEX_SQL} WHERE kind IN ('gestion_error', 'funcionalidad')"
)


def bugs_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bugs and features, the two ticket kinds that count against a user's quota."""
    return ticket_index(spark, data_dir).filter(col("kind").isin(*KINDS))


ENVIRONMENT_FEATURES_SQL = """
SELECT ticket_id, topic_id, status, title FROM tickets WHERE kind = 'funcionalidad' AND environment = 'Movil'"""


def environment_features(
    spark: SparkSession, data_dir: str, environment: str = MOBILE
) -> DataFrame:
    """Return all features for an environment, including those without a known topic or author."""
    features = read_table(spark, data_dir, "tickets").filter(
        is_feature() & (col("environment") == environment)
    )
    return features.select("ticket_id", "topic_id", "status", "title")


OLD_TICKETS_SQL = "SELECT ticket_id, kind, status, published_on FROM tickets WHERE year(published_on) < 2023"


def old_tickets(
    spark: SparkSession, data_dir: str, years: int = 3, today: date = REPORTING_DATE
) -> DataFrame:
    """Return tickets of any kind that are older than the given number of years."""
    tickets = read_table(spark, data_dir, "tickets").select(
        "ticket_id", "kind", "status", "published_on"
    )
    return tickets.filter(is_older_than(years, today))


TICKETS_PAST_RETENTION_SQL = """
SELECT ticket_id, kind,
       CASE kind WHEN 'gestion_error' THEN DATE '2021-01-01' WHEN 'funcionalidad' THEN DATE '2023-01-01' END AS cutoff,
       (cutoff - published_on)::INT AS days_past
FROM tickets WHERE published_on < cutoff"""


def tickets_past_retention(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return tickets eligible for archiving or purging, with the retention cutoff for their kind."""
    bug_cutoff = years_before(today, BUGS_STALE_AFTER_YEARS)
    feature_cutoff = years_before(today, ARCHIVE_FEATURES_AFTER_YEARS)
    return (
        read_table(spark, data_dir, "tickets")
        .filter(is_stale_bug(today) | is_old_feature(today))
        .withColumn("cutoff", when(is_bug(), bug_cutoff).otherwise(feature_cutoff))
        .selectExpr(
            "ticket_id", "kind", "cutoff", "datediff(cutoff, published_on) AS days_past"
        )
    )


OLDEST_TICKETS_SQL = """
SELECT ticket_id, kind, title, published_on FROM tickets ORDER BY published_on NULLS LAST, ticket_id LIMIT 10"""


def oldest_tickets(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` oldest tickets of any kind, with or without an author, oldest first."""
    tickets = read_table(spark, data_dir, "tickets").select(
        "ticket_id", "kind", "title", "published_on"
    )
    return tickets.orderBy(asc_nulls_last("published_on"), "ticket_id").limit(count)


TICKETS_WITH_TOPIC_SQL = "SELECT topic_id, ticket_id, kind, topic_name FROM tickets JOIN topics USING (topic_id)"


def tickets_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose topic exists in the topics table, with the topic name."""
    return lookup_join(
        ticket_index(spark, data_dir), read_table(spark, data_dir, "topics"), "topic_id"
    )


AUTHORED_TICKETS_SQL = """
SELECT ticket_id, kind, title, topic_name, user_id, user_name
FROM tickets JOIN topics USING (topic_id) JOIN ticket_authors USING (ticket_id) JOIN users USING (user_id)"""


def authored_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author links whose ticket, topic and user all exist."""
    tracker = read_tracker(spark, data_dir)
    authored = lookup_join(
        reports.with_authors(tracker, tracker.tickets), tracker.topics, "topic_id"
    )
    return authored.select(
        "ticket_id", "kind", "title", "topic_name", "user_id", "user_name"
    )


REQUESTS_AFTER_OWN_BUG_SQL = """
WITH filed AS (FROM tickets JOIN ticket_authors USING (ticket_id))
SELECT ticket_id, user_id, topic_id, published_on,
       min(published_on) FILTER (kind = 'gestion_error') OVER (PARTITION BY user_id, topic_id) AS first_bug_on
FROM filed WHERE user_id IS NOT NULL QUALIFY kind = 'funcionalidad' AND first_bug_on < published_on"""


def requests_after_own_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author links for features requested after the same user reported a bug on the same topic."""
    requests = reports.requests_after_own_bug(read_tracker(spark, data_dir))
    return requests.select(
        "ticket_id", "user_id", "topic_id", "published_on", "first_bug_on"
    )


USER_TOPICS_SQL = """
SELECT DISTINCT user_id, topic_id FROM ticket_authors JOIN tickets USING (ticket_id) WHERE user_id IS NOT NULL"""


def user_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (user, topic) pairs for which the user has filed a ticket."""
    tracker = read_tracker(spark, data_dir)
    user_tickets = lookup_join(
        tracker.ticket_authors.dropna(), tracker.tickets, "ticket_id"
    )
    return user_tickets.select("user_id", "topic_id").distinct()


SPECIALTIES_SQL = """
SELECT engineer_id, topic_id, topic_name, engineer_name
FROM engineer_topics JOIN topics USING (topic_id) JOIN engineers USING (engineer_id)"""


def specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link between a known engineer and a known topic, with both names."""
    return reports.specialties(read_tracker(spark, data_dir))


SPECIALTIES_PER_ENGINEER_SQL = """
SELECT engineer_id, string_agg(topic_name, ', ' ORDER BY topic_id) AS specialties
FROM (SELECT DISTINCT * FROM engineer_topics) JOIN topics USING (topic_id) JOIN engineers USING (engineer_id)
GROUP BY 1"""


def specialties_per_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialist's topics as a comma-separated list, bounded by the size of the topics table."""
    tracker = read_tracker(spark, data_dir)
    engineer_topics = get_distinct_links(
        tracker, "engineer_topics", "engineer_id"
    ).join(tracker.topics, "topic_id")
    topic_names = expr("listagg(topic_name, ', ') WITHIN GROUP (ORDER BY topic_id)")
    return engineer_topics.groupBy("engineer_id").agg(topic_names.alias("specialties"))


TOPICS_BY_VOLUME_SQL = """
SELECT topic_name, count(*) AS total_tickets FROM tickets JOIN topics USING (topic_id) GROUP BY 1"""


def topics_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per topic name, sorted by descending count."""
    tracker = read_tracker(spark, data_dir)
    totals = reports.count_by_name(
        tracker.tickets, tracker.topics, "topic_id", "topic_name", "total_tickets"
    )
    return totals.orderBy(desc("total_tickets"), "topic_name")


TOPIC_CAPTIONS_SQL = f"SELECT topic_name, topic_name || ': ' || total_tickets AS caption FROM ({TOPICS_BY_VOLUME_SQL})"


def topic_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ``name: ticket count`` caption for each topic that has tickets, for menus and legends."""
    caption = concat("topic_name", lit(": "), col("total_tickets").cast("string"))
    return topics_by_volume(spark, data_dir).select(
        "topic_name", caption.alias("caption")
    )


TICKET_POOL_SIZES_SQL = f"""
WITH {ENGINEER_POOL_CTES}
SELECT topic_id, ticket_id, count(engineer_id) AS pool_size FROM tickets LEFT JOIN pool USING (topic_id) GROUP BY ALL"""


def ticket_pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the specialists for each ticket's topic, regardless of their workload."""
    tracker = read_tracker(spark, data_dir)
    pool_sizes = sized(
        get_topic_pools(tracker)
        .groupBy("topic_id")
        .agg(F.count("*").alias("pool_size"))
    )
    return lookup_join(
        tracker.tickets.select("topic_id", "ticket_id"), pool_sizes, "topic_id", "left"
    ).fillna(0)


ASSIGNMENTS_PER_ENGINEER_SQL = "SELECT engineer_id, count(ticket_id) AS assignments FROM ticket_engineers GROUP BY 1"


def assignments_per_engineer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links with a non-null ticket id per engineer id, including duplicates, unknown ids and null engineers."""
    links = read_table(spark, data_dir, "ticket_engineers")
    return links.groupBy("engineer_id").agg(F.count("ticket_id").alias("assignments"))


POOL_MEMBER_LOADS_SQL = f"""
WITH {ENGINEER_POOL_CTES} SELECT engineer_id, topic_id, held AS "load", greatest(20 - held, 0) AS spare FROM pool"""


def pool_member_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool member's workload and spare capacity, as used when staffing the backlog."""
    tracker = read_tracker(spark, data_dir)
    return with_load(get_topic_pools(tracker), tracker.ticket_engineers)


OVERLOADED_ENGINEERS_SQL = f"""
WITH {ENGINEER_POOL_CTES} SELECT engineer_id, held AS "load" FROM loads WHERE engineer_id IS NOT NULL AND held > 20"""


def overloaded_engineers(
    spark: SparkSession, data_dir: str, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Return engineer ids assigned more than ``limit`` distinct tickets."""
    links = get_distinct_links(read_tracker(spark, data_dir), "ticket_engineers")
    return (
        links.groupBy("engineer_id")
        .agg(F.count("*").alias("load"))
        .filter(col("load") > limit)
    )
