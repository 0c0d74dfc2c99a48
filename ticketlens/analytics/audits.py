"""Data quality checks that find stored rows violating the data model's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, split

from ticketlens import model
from ticketlens.allocation.pools import get_distinct_links
from ticketlens.functions.text import fold, is_null_or_empty, is_shorter_than
from ticketlens.functions.tickets import is_bug, is_dated, is_feature
from ticketlens.model import LINK_TABLES, PARENT_TABLE, TABLE_SCHEMAS, Tracker
from ticketlens.operators.constraints import apply_rules, is_valid
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.rows import union_all

# Rule name -> (link table, grouping key, minimum link count, maximum link count).
CARDINALITIES = {
    "engineer_skills": ("engineer_topics", "engineer_id", 1, model.MAX_SKILLS),
    "topic_engineers": (
        "engineer_topics",
        "topic_id",
        model.TEAM_SIZE,
        model.TEAM_SIZE,
    ),
    "engineer_tickets": (
        "ticket_engineers",
        "engineer_id",
        1,
        model.MAX_TICKETS_PER_ENGINEER,
    ),
    "ticket_engineers": (
        "ticket_engineers",
        "ticket_id",
        model.TEAM_SIZE,
        model.TEAM_SIZE,
    ),
    "user_tickets": (
        "ticket_authors",
        "user_id",
        0,
        len(model.KINDS) * model.AUTHOR_QUOTA,
    ),
    "ticket_authors": ("ticket_authors", "ticket_id", 1, 1),
    "topic_tickets": ("tickets", "topic_id", 1, None),
    "ticket_topic": ("tickets", "ticket_id", 1, 1),
}


def missing_parents(tracker: Tracker) -> DataFrame:
    """Return the non-null foreign keys in the link tables that have no parent row, with a row count for each."""

    def find_orphan_keys(table: str, key: str) -> DataFrame:
        counts = tracker.table(table).filter(isnotnull(key)).groupBy(key).count()
        return counts.join(
            tracker.table(PARENT_TABLE[key]), key, "left_anti"
        ).selectExpr(
            f"'{table}' AS link_table",
            f"'{key}' AS column_name",
            f"string({key}) AS missing_key",
            "count AS link_rows",
        )

    return union_all(
        find_orphan_keys(table, key)
        for table in LINK_TABLES
        for key in TABLE_SCHEMAS[table].names
    )


def value_breaches(tracker: Tracker) -> DataFrame:
    """Return one (rule, record_id) row for each value rule that a ticket or topic violates."""
    rules = {
        "bad_kind": ~col("kind").isin(*model.KINDS),
        "bad_status": ~col("status").isin(*model.STATUSES),
        "bad_environment": ~col("environment").isin(*model.ENVIRONMENTS),
        "feature_title_short": is_feature()
        & is_shorter_than("title", model.MIN_FEATURE_TITLE_LENGTH),
        "feature_summary_missing": is_feature() & is_null_or_empty("summary"),
        "bug_title_missing": is_bug() & is_null_or_empty("title"),
        "bug_date_missing": is_bug() & ~is_dated(),
        "bug_description_missing": is_bug() & is_null_or_empty("description"),
    }
    duplicates = _find_duplicate_titles(
        tracker.tickets.filter(is_feature()).select("ticket_id", "title")
    )
    unlisted_topics = tracker.topics.filter(
        ~col("topic_name").isin(*model.LISTED_TOPICS)
    )
    violations = [
        apply_rules(tracker.tickets, rules)
        .filter(~is_valid())
        .select(explode(split("reasons", ",")), "ticket_id"),
        duplicates.select(lit("feature_title_repeated"), "ticket_id"),
        unlisted_topics.select(lit("topic_name_unlisted"), "topic_id"),
    ]
    return union_all(df.toDF("rule", "record_id") for df in violations)


def cardinality_breaches(tracker: Tracker) -> DataFrame:
    """Return one row per ``CARDINALITIES`` rule and record whose count ``n`` of valid links is out of range."""
    valid_links = {
        table: get_distinct_links(tracker, table, *TABLE_SCHEMAS[table].names)
        for table in LINK_TABLES
    }
    valid_links["tickets"] = lookup_join(
        tracker.tickets, tracker.topics, "topic_id", "left_semi"
    )

    def find_violations(
        rule: str, table: str, key: str, min_count: int, max_count: int | None
    ) -> DataFrame:
        counts = tracker.table(PARENT_TABLE[key]).join(
            valid_links[table].groupBy(key).count(), key, "left"
        )
        counts = counts.selectExpr(
            f"'{rule}' AS rule",
            f"string({key}) AS record_id",
            "coalesce(count, 0) AS n",
        )
        return counts.filter((col("n") < min_count) | (col("n") > lit(max_count)))

    return union_all(
        find_violations(rule, *spec) for rule, spec in CARDINALITIES.items()
    )


def off_skill_staffing(tracker: Tracker) -> DataFrame:
    """Return assignments outside the engineer's specialties, with the number of teammates who have the specialty."""
    links = lookup_join(
        get_distinct_links(tracker, "ticket_engineers", "engineer_id"),
        tracker.tickets,
        "ticket_id",
    )
    skills = get_distinct_links(tracker, "engineer_topics").withColumn(
        "skilled", lit(True)
    )
    assignments = lookup_join(
        links.select("ticket_id", "engineer_id", "topic_id"),
        skills,
        ["engineer_id", "topic_id"],
        "left",
    )
    teams = assignments.groupBy("ticket_id").agg(
        count("skilled").alias("skilled_teammates"), count("*").alias("size")
    )
    off_skill = lookup_join(
        assignments.filter("skilled IS NULL"),
        teams.filter("skilled_teammates < size"),
        "ticket_id",
    )
    return off_skill.select("ticket_id", "engineer_id", "topic_id", "skilled_teammates")


def duplicate_feature_titles(tickets: DataFrame) -> DataFrame:
    """Return features with duplicate titles after normalizing case, whitespace and Unicode form."""
    return _find_duplicate_titles(
        tickets.filter(is_feature()).select(
            "ticket_id", fold(col("title")).alias("title")
        )
    )


def _find_duplicate_titles(titles: DataFrame) -> DataFrame:
    titles = titles.filter(~is_null_or_empty("title"))
    groups = titles.groupBy("title").agg(
        F.min("ticket_id").alias("first_ticket_id"), count("*").alias("group_size")
    )
    return lookup_join(titles, groups.filter("group_size > 1"), "title").drop("title")
