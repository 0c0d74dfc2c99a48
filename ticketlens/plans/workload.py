"""Query plans for engineer workload, user quotas, engineer pools and unstaffed tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.analytics import workload
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES
from ticketlens.sources.tables import read_tracker
from ticketlens.sources.working_copy import write_and_read_back

ENGINEER_LOAD_SQL = """
SELECT engineer_id, engineer_name, count(DISTINCT ticket_id) AS assigned,
       count(DISTINCT ticket_id) FILTER (status IN ('Abierto', 'Progreso')) AS open_tickets,
       greatest(20 - assigned, 0) AS spare
FROM engineers LEFT JOIN ticket_engineers USING (engineer_id) LEFT JOIN tickets USING (ticket_id) GROUP BY 1, 2"""


def engineer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engineer's ticket counts and remaining capacity."""
    return workload.engineer_load(read_tracker(spark, data_dir))


USER_QUOTA_USAGE_SQL = """
SELECT user_id, count(DISTINCT ticket_id) FILTER (kind = 'gestion_error') AS bugs,
       count(DISTINCT ticket_id) FILTER (kind = 'funcionalidad') AS features,
       greatest(25 - bugs, 0) AS bug_quota_left, greatest(25 - features, 0) AS feature_quota_left
FROM users LEFT JOIN ticket_authors USING (user_id) LEFT JOIN tickets USING (ticket_id) GROUP BY 1"""


def user_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ticket count and remaining quota by ticket kind."""
    return workload.user_quota_usage(read_tracker(spark, data_dir))


UNSTAFFED_TICKETS_SQL = f"""
WITH {ENGINEER_POOL_CTES}
SELECT ticket_id, topic_id, count(engineer_id) AS pool_size, count(*) FILTER (held < 20) AS available,
       CASE WHEN pool_size = 0 THEN 'no_specialist' WHEN pool_size < 3 THEN 'too_few_specialists'
            WHEN available < 3 THEN 'no_capacity' ELSE 'waiting' END AS reason
FROM pending LEFT JOIN pool USING (topic_id) GROUP BY 1, 2"""


def unstaffed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets with no assigned engineer, each with the reason."""
    return workload.unstaffed_tickets(read_tracker(spark, data_dir))


TICKET_CANDIDATES_SQL = f"""
WITH {ENGINEER_POOL_CTES},
options AS (
    SELECT ticket_id, count(*) AS n, min({{'held': held, 'id': engineer_id}}) AS best
    FROM tickets JOIN pool USING (topic_id) ANTI JOIN seats USING (ticket_id, engineer_id) WHERE held < 20 GROUP BY 1)
SELECT ticket_id, topic_id, coalesce(n, 0) AS candidates, best.id AS best_engineer_id, best.held AS best_load
FROM tickets LEFT JOIN options USING (ticket_id)"""


def ticket_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of specialists still assignable to each ticket, and the least loaded one."""
    return workload.ticket_candidates(read_tracker(spark, data_dir))


TOPIC_CAPACITY_SQL = f"""
WITH {ENGINEER_POOL_CTES},
demand AS (
    SELECT topic_id, topic_name, count(ticket_id) AS n FROM topics FULL JOIN tickets USING (topic_id) GROUP BY ALL),
shares AS (SELECT topic_id, 20 / count(*) OVER (PARTITION BY engineer_id) AS seats FROM pool)
SELECT topic_id, topic_name, n AS ticket_count, count(seats) AS pool_size,
       if(pool_size < 3, 0, least(n, 20 * pool_size // 3)) AS staffable, coalesce(sum(seats), 0) AS fair_seats,
       fair_seats / nullif(3 * n, 0) AS coverage
FROM demand LEFT JOIN shares USING (topic_id) GROUP BY 1, 2, 3"""


def topic_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's demand for engineers with its capacity."""
    return workload.topic_capacity(read_tracker(spark, data_dir))


TOPIC_ENGINEER_POOLS_SQL = f"""
WITH {ENGINEER_POOL_CTES}
SELECT topic_id, topic_name, count(engineer_id) AS pool_size,
       string_agg(engineer_id, ';' ORDER BY engineer_id) AS engineer_ids
FROM topics LEFT JOIN pool USING (topic_id) GROUP BY ALL"""


def topic_engineer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's roster of specialists."""
    return workload.topic_rosters(read_tracker(spark, data_dir))


TOPIC_ROSTER_PAGES_SQL = f"""
WITH {ENGINEER_POOL_CTES}
SELECT topic_id, page, count(*) AS members, string_agg(engineer_id, ';' ORDER BY engineer_id) AS engineer_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY topic_id ORDER BY engineer_id) + 99) // 100 AS page FROM pool)
GROUP BY ALL"""


def topic_roster_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's roster, paginated at 100 specialists per page."""
    return workload.topic_roster_pages(read_tracker(spark, data_dir))


TICKET_DETAIL_SQL = """
WITH filers AS (
    SELECT ticket_id, count(*) AS n, string_agg(user_name, ', ' ORDER BY user_id) AS authors
    FROM (SELECT DISTINCT * FROM ticket_authors) JOIN users USING (user_id) GROUP BY 1),
workers AS (
    SELECT ticket_id, count(*) AS n, string_agg(engineer_name, ', ' ORDER BY engineer_id) AS team
    FROM (SELECT DISTINCT * FROM ticket_engineers) JOIN engineers USING (engineer_id) GROUP BY 1)
SELECT ticket_id, kind, status, title, published_on, topic_name, coalesce(filers.n, 0) AS author_count, authors,
       coalesce(workers.n, 0) AS engineer_count, team
FROM tickets LEFT JOIN topics USING (topic_id) LEFT JOIN filers USING (ticket_id) LEFT JOIN workers USING (ticket_id)"""


def ticket_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one denormalized row per ticket with its topic, authors and team."""
    return write_and_read_back(
        "ticket_detail", workload.ticket_detail(read_tracker(spark, data_dir))
    )
