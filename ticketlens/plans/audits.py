"""Data quality audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.analytics import audits
from ticketlens.model import LINK_TABLES, PARENT_TABLE, TABLE_SCHEMAS
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES
from ticketlens.sources.tables import read_table, read_tracker

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS link_table, '{key}' AS column_name, {key}::VARCHAR AS missing_key, count(*) AS link_rows
        FROM {table} ANTI JOIN {PARENT_TABLE[key]} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table in LINK_TABLES
    for key in TABLE_SCHEMAS[table].names
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the link tables."""
    return audits.missing_parents(read_tracker(spark, data_dir))


AUDIT_VALUES_SQL = """
WITH bugs AS (FROM tickets WHERE kind = 'gestion_error'), features AS (FROM tickets WHERE kind = 'funcionalidad')
SELECT 'bad_kind' AS rule, ticket_id AS record_id FROM tickets WHERE kind NOT IN ('gestion_error', 'funcionalidad')
UNION ALL SELECT 'bad_status', ticket_id FROM tickets
          WHERE status NOT IN ('Abierto', 'Progreso', 'Resuelto', 'Cerrado', 'Archivado')
UNION ALL SELECT 'bad_environment', ticket_id FROM tickets WHERE environment NOT IN ('Web', 'Movil')
UNION ALL SELECT 'feature_title_short', ticket_id FROM features WHERE coalesce(length(title), 0) < 20
UNION ALL SELECT 'feature_title_repeated', ticket_id FROM features
          WHERE title <> '' QUALIFY count(*) OVER (PARTITION BY title) > 1
UNION ALL SELECT 'feature_summary_missing', ticket_id FROM features WHERE coalesce(summary, '') = ''
UNION ALL SELECT 'bug_title_missing', ticket_id FROM bugs WHERE coalesce(title, '') = ''
UNION ALL SELECT 'bug_date_missing', ticket_id FROM bugs WHERE published_on IS NULL
UNION ALL SELECT 'bug_description_missing', ticket_id FROM bugs WHERE coalesce(description, '') = ''
UNION ALL SELECT 'topic_name_unlisted', topic_id FROM topics
          WHERE topic_name NOT IN ('Backend', 'Seguridad', 'UX/UI')"""


def audit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets and topics that violate a value constraint."""
    return audits.value_breaches(read_tracker(spark, data_dir))


AUDIT_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, {entity}_id::VARCHAR AS record_id, count(DISTINCT partner) AS n
        FROM {entity}s LEFT JOIN (
            SELECT {entity}_id, {related}_id AS partner FROM {link_table} link SEMI JOIN {related}s USING ({related}_id)
        ) USING ({entity}_id) GROUP BY {entity}_id HAVING NOT ({constraint})"""
    for rule, entity, related, link_table, constraint in [
        (
            "engineer_skills",
            "engineer",
            "topic",
            "engineer_topics",
            "n BETWEEN 1 AND 2",
        ),
        ("topic_engineers", "topic", "engineer", "engineer_topics", "n = 3"),
        (
            "engineer_tickets",
            "engineer",
            "ticket",
            "ticket_engineers",
            "n BETWEEN 1 AND 20",
        ),
        ("ticket_engineers", "ticket", "engineer", "ticket_engineers", "n = 3"),
        ("user_tickets", "user", "ticket", "ticket_authors", "n <= 50"),
        ("ticket_authors", "ticket", "user", "ticket_authors", "n = 1"),
        ("topic_tickets", "topic", "ticket", "tickets", "n >= 1"),
        ("ticket_topic", "ticket", "topic", "tickets", "n = 1"),
    ]
)


def audit_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with too few or too many links."""
    return audits.cardinality_breaches(read_tracker(spark, data_dir))


AUDIT_OFF_SKILL_STAFFING_SQL = f"""
WITH {ENGINEER_POOL_CTES}
SELECT ticket_id, engineer_id, topic_id, count(held) OVER (PARTITION BY ticket_id) AS skilled_teammates
FROM seats JOIN tickets USING (ticket_id) LEFT JOIN pool USING (topic_id, engineer_id) QUALIFY held IS NULL"""


def audit_off_skill_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments outside the engineer's specialties."""
    return audits.off_skill_staffing(read_tracker(spark, data_dir))


DUPLICATE_FEATURE_TITLES_SQL = r"""
SELECT ticket_id, min(ticket_id) OVER same AS first_ticket_id, count(*) OVER same AS group_size
FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(title)), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS folded FROM tickets)
WHERE kind = 'funcionalidad' AND folded <> '' WINDOW same AS (PARTITION BY folded) QUALIFY group_size > 1"""


def duplicate_feature_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with duplicate titles after normalizing case, whitespace and Unicode form."""
    return audits.duplicate_feature_titles(read_table(spark, data_dir, "tickets"))
