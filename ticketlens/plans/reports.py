"""Run the standard reports, individually or as a suite, and ad hoc SQL queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlens.analytics import adhoc, reports
from ticketlens.maintenance import publishing
from ticketlens.plans import REPORTING_DATE
from ticketlens.scratch import new_scratch_path
from ticketlens.sources.tables import read_tracker
from ticketlens.sources.working_copy import WorkingCopy

BUSY_ENGINEERS_SQL = """
SELECT engineer_name, count(ticket_id) AS total_tickets
FROM ticket_engineers JOIN engineers USING (engineer_id) GROUP BY ALL HAVING total_tickets > 5"""


def busy_engineers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineer names with more than five assignments."""
    return reports.busy_engineers(read_tracker(spark, data_dir))


OLDEST_BUGS_SQL = """
SELECT title, published_on, user_name AS author
FROM tickets JOIN ticket_authors USING (ticket_id) JOIN users USING (user_id)
WHERE kind = 'gestion_error' ORDER BY published_on NULLS LAST, ticket_id, user_id LIMIT 10"""


def oldest_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest bug-author pairs by publication date."""
    return reports.oldest_bugs(read_tracker(spark, data_dir))


FEATURES_BY_ENVIRONMENT_SQL = """
SELECT title, topic_name, user_name
FROM tickets JOIN topics USING (topic_id) JOIN ticket_authors USING (ticket_id) JOIN users USING (user_id)
WHERE kind = 'funcionalidad' AND environment = 'Movil'"""


def features_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mobile feature requests with their topic and requester."""
    return reports.features_by_environment(read_tracker(spark, data_dir))


BUG_HEAVY_TOPICS_SQL = """
SELECT topic_name, count(*) FILTER (kind = 'gestion_error') AS total_bugs
FROM tickets JOIN topics USING (topic_id) GROUP BY ALL HAVING total_bugs > 10"""


def bug_heavy_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic names with more than ten bugs."""
    return reports.bug_heavy_topics(read_tracker(spark, data_dir))


FEATURES_AFTER_BUG_SQL = """
WITH filed AS (FROM tickets JOIN ticket_authors USING (ticket_id))
SELECT DISTINCT feature.title, user_name AS requester, topic_name
FROM filed feature JOIN filed bug USING (user_id, topic_id) JOIN users USING (user_id) JOIN topics USING (topic_id)
WHERE feature.kind = 'funcionalidad' AND bug.kind = 'gestion_error' AND bug.published_on < feature.published_on"""


def features_after_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature requests whose requester previously reported a bug on the same topic."""
    return reports.features_after_bug(read_tracker(spark, data_dir))


TOPIC_SPECIALISTS_SQL = """
SELECT engineer_name, topic_name
FROM engineer_topics JOIN topics USING (topic_id) JOIN engineers USING (engineer_id) WHERE topic_name = 'Seguridad'"""


def topic_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineers who specialize in security."""
    return reports.topic_specialists(read_tracker(spark, data_dir))


TICKETS_PER_USER_SQL = """
SELECT user_name, count(*) AS total_tickets
FROM ticket_authors JOIN users USING (user_id) SEMI JOIN tickets USING (ticket_id) GROUP BY ALL"""


def tickets_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts per user name, in descending order."""
    return reports.tickets_per_user(read_tracker(spark, data_dir))


SPECIALISTS_SUMMARY_SQL = """
WITH counts AS (
    SELECT topic_name, count(*) AS n
    FROM engineer_topics JOIN topics USING (topic_id) SEMI JOIN engineers USING (engineer_id) GROUP BY ALL)
SELECT string_agg(format('{}: {}', topic_name, n), ', ' ORDER BY topic_name) AS summary FROM counts"""


def specialists_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of specialist counts per topic."""
    return reports.specialists_summary(read_tracker(spark, data_dir))


STALE_BUGS_SQL = """
SELECT ticket_id, title, published_on, status FROM tickets WHERE kind = 'gestion_error' AND year(published_on) < 2021"""


def stale_bugs(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Return the bugs that are more than five years old."""
    return reports.stale_bugs(read_tracker(spark, data_dir), today)


_REPORT_QUERIES = {
    "busy_engineers": BUSY_ENGINEERS_SQL,
    "oldest_bugs": OLDEST_BUGS_SQL,
    "features_by_environment": FEATURES_BY_ENVIRONMENT_SQL,
    "bug_heavy_topics": BUG_HEAVY_TOPICS_SQL,
    "features_after_bug": FEATURES_AFTER_BUG_SQL,
    "topic_specialists": TOPIC_SPECIALISTS_SQL,
    "tickets_per_user": TICKETS_PER_USER_SQL,
    "specialists_summary": SPECIALISTS_SUMMARY_SQL,
    "stale_bugs": STALE_BUGS_SQL,
}
RUN_REPORT_SUITE_SQL = " UNION ALL ".join(
    f"SELECT {statement_no} AS statement_no, '{name}' AS statement_name, count(*) AS row_count FROM ({statement})"
    for statement_no, (name, statement) in enumerate(_REPORT_QUERIES.items(), start=1)
)


def run_report_suite(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Publish the nine reports, archive old feature requests and return the row count for each statement."""
    store = WorkingCopy(spark, data_dir, copy=["tickets"])
    return publishing.run_report_suite(store, today, new_scratch_path(spark, "reports"))


ADHOC_SQL_SQL = """
SELECT topic_name, count(*) AS open_assignments, count(DISTINCT engineer_id) AS engineers_involved
FROM tickets JOIN topics USING (topic_id) JOIN ticket_engineers USING (ticket_id) JOIN engineers USING (engineer_id)
WHERE status IN ('Abierto', 'Progreso') GROUP BY topic_name"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = ADHOC_SQL_SQL
) -> DataFrame:
    """Run a SQL statement against the seven tables. The default summarizes open assignments per topic."""
    return adhoc.run_sql(read_tracker(spark, data_dir), statement)
