"""Exact and approximate ticket aggregations by topic, status and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlens.analytics import sketches, trends
from ticketlens.model import TICKET_FEEDS
from ticketlens.plans import REPORTING_DATE
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES
from ticketlens.sources.tables import read_feeds, read_table, read_tracker
from ticketlens.sources.working_copy import write_and_read_back

TICKET_STATUS_CUBE_SQL = """
SELECT grouping(topic_id, kind, status)::INT AS rolled_up, topic_id, kind, status,
       count(DISTINCT ticket_id) AS ticket_count, count(DISTINCT user_id) AS author_count
FROM tickets LEFT JOIN ticket_authors USING (ticket_id) GROUP BY CUBE (topic_id, kind, status) HAVING count(*) > 0"""


def ticket_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tickets and authors by topic, kind and status, with all subtotals."""
    return trends.status_cube(read_tracker(spark, data_dir))


BACKLOG_AGING_SQL = """
SELECT topic_id, kind,
       CASE WHEN published_on IS NULL THEN 'undated' WHEN year(published_on) < 2021 THEN 'over_5y'
            WHEN year(published_on) < 2023 THEN '3y_to_5y' WHEN year(published_on) < 2025 THEN '1y_to_3y'
            ELSE 'under_1y' END AS age_band,
       count(*) AS open_tickets, count(*) FILTER (somebody IS NULL) AS unstaffed, min(published_on) AS oldest_on
FROM tickets
LEFT JOIN (SELECT ticket_id, min(engineer_id) AS somebody FROM ticket_engineers GROUP BY 1) USING (ticket_id)
WHERE status IN ('Abierto', 'Progreso') GROUP BY ALL"""


def backlog_aging(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Summarize open tickets by topic, kind and age band."""
    return trends.backlog_aging(read_tracker(spark, data_dir), today)


MONTHLY_TICKET_TREND_SQL = """
WITH dated AS (
    SELECT topic_id, kind, date_trunc('month', published_on)::DATE AS month_start
    FROM tickets WHERE published_on IS NOT NULL AND kind IN ('gestion_error', 'funcionalidad')),
months AS (
    SELECT topic_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY 1),
counts AS (
    SELECT topic_id, month_start, count(*) FILTER (kind = 'gestion_error') AS bugs,
           count(*) FILTER (kind = 'funcionalidad') AS features
    FROM months LEFT JOIN dated USING (topic_id, month_start) GROUP BY ALL)
SELECT *, (sum(bugs + features) OVER so_far)::BIGINT AS running_total,
       bugs + features - lag(bugs + features, 12) OVER so_far AS year_change
FROM counts WINDOW so_far AS (PARTITION BY topic_id ORDER BY month_start)"""


def monthly_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bugs and feature requests per topic and month."""
    return trends.monthly_trend(read_table(spark, data_dir, "tickets"))


BUG_SPIKE_DAYS_SQL = """
WITH days AS (
    SELECT topic_id, published_on, count(*) AS bugs
    FROM tickets WHERE kind = 'gestion_error' AND published_on IS NOT NULL GROUP BY ALL)
SELECT d.topic_id, d.published_on, d.bugs, coalesce(sum(p.bugs), 0)::BIGINT AS prior_bugs
FROM days d LEFT JOIN days p ON p.topic_id = d.topic_id AND d.published_on - p.published_on BETWEEN 1 AND 28
WHERE d.bugs >= 5 GROUP BY 1, 2, 3 HAVING 28 * d.bugs > 3 * prior_bugs"""


def bug_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a topic's bug count spiked relative to its daily average over the previous four weeks."""
    return trends.bug_spike_days(read_table(spark, data_dir, "tickets"))


OLDEST_OPEN_BUGS_PER_TOPIC_SQL = """
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY published_on, ticket_id))::INT AS place,
       topic_name, ticket_id, title, published_on
FROM tickets JOIN topics USING (topic_id)
WHERE kind = 'gestion_error' AND status IN ('Abierto', 'Progreso') AND published_on IS NOT NULL QUALIFY place <= 10"""


def oldest_open_bugs_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest unresolved bugs per topic."""
    return trends.oldest_open_bugs_per_topic(read_tracker(spark, data_dir))


BUG_TO_FEATURE_LAG_SQL = """
WITH filed AS (
    SELECT DISTINCT ticket_id, user_id, topic_id, kind, published_on FROM ticket_authors JOIN tickets USING (ticket_id)
    WHERE user_id IS NOT NULL AND published_on IS NOT NULL)
SELECT f.ticket_id, f.user_id, count(b.ticket_id) AS earlier_bugs,
       first(b.ticket_id ORDER BY b.published_on DESC, b.ticket_id DESC) AS last_bug_id,
       min(f.published_on - b.published_on)::INT AS lag_days
FROM filed f LEFT JOIN (FROM filed WHERE kind = 'gestion_error') b
  ON b.user_id = f.user_id AND b.topic_id = f.topic_id AND b.published_on < f.published_on
WHERE f.kind = 'funcionalidad' GROUP BY ALL"""


def bug_to_feature_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days between each feature request and its requester's latest prior bug on the same topic."""
    return trends.bug_to_feature_lag(read_tracker(spark, data_dir))


TICKET_STATUS_HISTORY_SQL = f"""
WITH {FEED_VALIDATION_CTES},
changes AS (
    FROM (SELECT 'bug_feed' AS feed, id, status, sent_at, line_no FROM bug_rows
          UNION ALL SELECT 'feature_feed', id, status, sent_at, line_no FROM feature_rows)
    WHERE id IS NOT NULL AND sent_at IS NOT NULL WINDOW sent AS (PARTITION BY feed, id ORDER BY sent_at, line_no)
    QUALIFY row_number() OVER sent = 1 OR status IS DISTINCT FROM lag(status) OVER sent)
SELECT feed, id AS ticket_id, row_number() OVER sent AS version, status, sent_at AS valid_from,
       lead(sent_at) OVER sent AS valid_to
FROM changes WINDOW sent AS (PARTITION BY feed, id ORDER BY sent_at, line_no)"""


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status history of each ticket in the feeds, with validity intervals (SCD Type 2)."""
    return write_and_read_back(
        "ticket_status_history",
        trends.status_history(read_feeds(spark, data_dir, TICKET_FEEDS)),
    )


def approx_topic_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ticket authors for each topic, per year and overall."""
    return sketches.topic_reporters(read_tracker(spark, data_dir))


def approx_backlog_age_quantiles(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DATE
) -> DataFrame:
    """Compute approximate age quantiles of open tickets by topic and kind."""
    return sketches.backlog_age_quantiles(read_table(spark, data_dir, "tickets"), today)


APPROX_HEAVY_AUTHORS_SQL = """
SELECT user_id, count(*) AS links, (sum(count(*)) OVER ())::BIGINT AS total_links
FROM ticket_authors WHERE user_id IS NOT NULL AND ticket_id IS NOT NULL GROUP BY 1 QUALIFY 200 * links > total_links"""


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: users who account for more than 0.5% of all ticket-author links."""
    return sketches.heavy_authors(read_table(spark, data_dir, "ticket_authors"))
