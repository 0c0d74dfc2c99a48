"""Profile the recorded feeds and recover their malformed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.functions.dates import MONTH_NAMES
from ticketlens.ingest import inspection, salvage
from ticketlens.model import BUG_FEED, FEATURE_FEED, FEEDS, TICKET_FEEDS
from ticketlens.operators.rows import union_all
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES, parse_date_sql, trim_sql
from ticketlens.sources.tables import read_feed, read_feeds, read_table

LOAD_RECONCILIATION_SQL = f"WITH {FEED_VALIDATION_CTES} " + " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS feed, count(*) AS delivered, count(*) FILTER (class = 1) AS repeats,
           count(*) FILTER (class = 2) AS invalid, count(*) FILTER (class = 3) AS key_clashes,
           count(*) FILTER (class IS NULL) AS loaded
    FROM (SELECT CASE WHEN line_no > min(line_no) OVER (PARTITION BY {", ".join(feed.stored_cells)}) THEN 1
                      WHEN NOT valid THEN 2
                      WHEN line_no > min(line_no) OVER (PARTITION BY id, valid) THEN 3
                      {"WHEN id IN (SELECT ticket_id FROM valid_bugs) THEN 3" if feed is FEATURE_FEED else ""}
                 END AS class
          FROM {feed.name.replace("_feed", "_rows")})""" for feed in FEEDS)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each of the five feeds by load outcome."""
    return inspection.reconciliation(read_feeds(spark, data_dir))


FEED_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS feed, {trim_sql(feed.key)} AS record_id, count(*) AS row_count,
           count(DISTINCT [{", ".join(feed.cells[1:])}]) AS versions,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM {feed.name} WHERE record_id <> '' GROUP BY ALL HAVING versions > 1"""
    for feed in FEEDS
)


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting versions within a feed."""
    return inspection.key_conflicts(read_feeds(spark, data_dir))


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS feed, '{column}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_cells,
           count(*) FILTER (core = '') AS blank_cells, count(*) FILTER (core NOT IN ('', cell)) AS padded_cells,
           count(DISTINCT cell) AS distinct_values, min(length(cell)) AS min_length, max(length(cell)) AS max_length
    FROM (SELECT {column} AS cell, {trim_sql(column)} AS core FROM {feed.name})"""
    for feed in FEEDS
    for column in feed.cells
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: null, blank, padded and distinct value counts, and min and max length."""
    return inspection.column_profile(read_feeds(spark, data_dir))


PARSE_BUG_DATES_SQL = f"""
WITH fields AS (
    SELECT line_no, regexp_replace({trim_sql("published_on")}, ' [0-9][0-9](:[0-9][0-9]){{1,2}}$', '') AS text,
           regexp_split_to_array(text, '[-/. ]') AS pieces, if(len(pieces) = 3, pieces, NULL) AS f,
           if(length(f[3]) = 2, '20' || f[3], f[3]) AS last_year, lower(regexp_extract(f[2], '^[A-Za-z]+$')) AS word,
           coalesce(list_position({MONTH_NAMES}, word), list_position({[name[:3] for name in MONTH_NAMES]}, word)) AS m
    FROM bug_feed),
readings AS (
    SELECT line_no, {parse_date_sql("last_year", "f[2]", "f[1]")} AS dmy, {parse_date_sql("last_year", "f[1]", "f[2]")} AS mdy,
           {parse_date_sql("f[1]", "f[2]", "f[3]")} AS ymd, {parse_date_sql("last_year", "m", "f[1]")} AS named
    FROM fields)
SELECT line_no, coalesce(dmy, mdy, ymd, named) AS parsed_on,
       CASE parsed_on WHEN dmy THEN 'day_first' WHEN mdy THEN 'month_first' WHEN ymd THEN 'year_first'
                      WHEN named THEN 'month_name' ELSE 'unreadable' END AS reading,
       coalesce(dmy <> mdy, false) AS ambiguous
FROM readings"""


def parse_bug_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date in the bug feed leniently."""
    return inspection.with_parsed_dates(read_feed(spark, data_dir, BUG_FEED))


ASSIGN_SERIAL_IDS_SQL = f"""
WITH {FEED_VALIDATION_CTES},
used AS (SELECT ticket_id AS id FROM tickets UNION ALL SELECT id FROM bug_rows UNION ALL SELECT id FROM feature_rows),
unnumbered AS (
    SELECT 'bug_feed' AS feed, min(line_no) AS line_no FROM bug_feed WHERE coalesce({trim_sql("ticket_id")}, '') = ''
    GROUP BY topic_id, status, title, published_on, description
    UNION ALL SELECT 'feature_feed', min(line_no) FROM feature_feed WHERE coalesce({trim_sql("ticket_id")}, '') = ''
    GROUP BY topic_id, status, title, environment, summary)
SELECT *, (SELECT greatest(max(id), 0) FROM used) + row_number() OVER (ORDER BY feed, line_no) AS ticket_id
FROM unnumbered"""


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential ticket ids for feed rows that have no id."""
    return salvage.assign_serial_ids(
        read_table(spark, data_dir, "tickets"),
        read_feeds(spark, data_dir, TICKET_FEEDS),
    )


def recover_fused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ticket rows that were merged by a missing quote back into separate records."""
    feeds = read_feeds(spark, data_dir, TICKET_FEEDS)
    return union_all(
        salvage.split_fused_records(df, feed) for feed, df in feeds.items()
    )
