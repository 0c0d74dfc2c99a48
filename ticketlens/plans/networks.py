"""Graph analysis of engineers, topics and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.analytics import networks
from ticketlens.sources.tables import read_tracker

# Find the connected components of ``nodes(node)`` and ``links(node, shared)`` by propagating each local minimum ID.
_CONNECTED_COMPONENTS_CTES = """
hubs AS (SELECT node, min(node) OVER (PARTITION BY shared) AS hub FROM links),
edges AS (SELECT node AS a, hub AS b FROM hubs UNION SELECT hub, node FROM hubs),
reach(node, origin) AS (
    SELECT node, node FROM nodes ANTI JOIN (FROM hubs WHERE hub < node) USING (node)
    UNION SELECT b, origin FROM reach JOIN edges ON a = node WHERE origin < b),
lowest AS (SELECT node, min(origin) AS group_id FROM reach GROUP BY 1),
grouped AS (
    FROM lowest JOIN (SELECT group_id, count(DISTINCT node) AS size, count(DISTINCT shared) AS shared
                      FROM lowest LEFT JOIN links USING (node) GROUP BY 1) USING (group_id))"""

ENGINEER_PAIRS_SQL = """
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY engineer_id) AS held
    FROM (SELECT DISTINCT * FROM ticket_engineers WHERE ticket_id IS NOT NULL))
SELECT a.engineer_id AS engineer_a, b.engineer_id AS engineer_b, count(*) AS shared_tickets,
       count(*) / (min(a.held + b.held) - count(*)) AS overlap
FROM links a JOIN links b USING (ticket_id) WHERE a.engineer_id < b.engineer_id GROUP BY 1, 2"""


def engineer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared ticket count and Jaccard similarity for each pair of engineers with tickets in common."""
    return networks.engineer_pairs(read_tracker(spark, data_dir))


ENGINEER_CIRCLES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT engineer_id AS node FROM engineers),
links AS (
    SELECT engineer_id AS node, ticket_id AS shared
    FROM ticket_engineers JOIN engineers USING (engineer_id) WHERE ticket_id IS NOT NULL), {_CONNECTED_COMPONENTS_CTES}
SELECT node AS engineer_id, group_id AS circle_id, size AS circle_size, shared AS circle_tickets FROM grouped"""


def engineer_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of engineers linked by shared tickets."""
    return networks.engineer_circles(read_tracker(spark, data_dir))


TOPIC_STAFFING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT topic_id AS node FROM topics),
links AS (
    SELECT topic_id AS node, engineer_id AS shared
    FROM engineer_topics JOIN topics USING (topic_id) JOIN engineers USING (engineer_id)), {_CONNECTED_COMPONENTS_CTES}
SELECT node AS topic_id, group_id, size AS group_topics, shared AS group_engineers FROM grouped"""


def topic_staffing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of topics linked by shared engineers."""
    return networks.topic_staffing_groups(read_tracker(spark, data_dir))


PERSON_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT *, role || ':' || person_id AS node
    FROM (SELECT 'user' AS role, user_id AS person_id, email FROM users
          UNION ALL SELECT 'engineer', engineer_id, email FROM engineers)),
links AS (
    SELECT node, translate(clue, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shared
    FROM (SELECT node, unnest(['#' || regexp_replace(person_id, '[-. ]', '', 'g'), '@' || trim(email, ' ')]) AS clue
          FROM nodes) WHERE length(clue) > 1), {_CONNECTED_COMPONENTS_CTES}
SELECT role, person_id, group_id, size AS group_size FROM nodes JOIN grouped USING (node)"""


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping user and engineer accounts linked by a normalized ID or email."""
    return networks.person_identity_groups(read_tracker(spark, data_dir))
