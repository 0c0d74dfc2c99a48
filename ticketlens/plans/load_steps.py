"""Individual load steps, for debugging why a feed row was or was not loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
)

from ticketlens.functions.dates import parse_date
from ticketlens.functions.text import is_shorter_than, parse_id, strip
from ticketlens.ingest import loading, validation
from ticketlens.ingest.delivery import write_delivery
from ticketlens.model import (
    BUG_FEED,
    DIRECTORY_FEEDS,
    ENGINEER_FEED,
    FEATURE_FEED,
    MIN_FEATURE_TITLE_LENGTH,
    TICKET_FEEDS,
    USER_FEED,
    Feed,
)
from ticketlens.operators.constraints import (
    DUPLICATE_KEY,
    KEY_TAKEN,
    apply_rules,
    check_foreign_key,
    is_valid,
)
from ticketlens.operators.rows import deduplicate_with_counts, union_all
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES, parse_id_sql
from ticketlens.scratch import new_scratch_path
from ticketlens.sources.csv_feeds import RAGGED_RECORD, read_csv_feed
from ticketlens.sources.tables import read_feed, read_feeds, read_table
from ticketlens.sources.working_copy import new_store

USERS_READ_FROM_CSV_SQL = """
SELECT line_no, nullif(user_id, '') AS user_id, nullif(user_name, '') AS user_name, nullif(email, '') AS email
FROM user_feed"""


def users_read_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the user feed through CSV to show the rows as the loader reads them."""
    csv_dir = write_delivery(
        spark,
        read_feeds(spark, data_dir, [USER_FEED]),
        new_scratch_path(spark, "feeds"),
    )
    return read_csv_feed(spark, f"{csv_dir}/{USER_FEED.name}", USER_FEED).drop(
        RAGGED_RECORD
    )


USERS_WITH_SOURCE_HEADERS_SQL = (
    'SELECT line_no, user_id AS "RUT", user_name AS "nombUsuario", email FROM user_feed'
)


def users_with_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user feed with its source column names, for raising row-level issues with the provider."""
    return (
        read_feed(spark, data_dir, USER_FEED)
        .drop("sent_at")
        .withColumnsRenamed(dict(USER_FEED.headers))
    )


STORED_ENGINEER_CELLS_SQL = (
    "SELECT line_no, engineer_id, engineer_name, email FROM engineer_feed"
)


def stored_engineer_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the engineer feed columns that are stored in the engineers table and therefore used to deduplicate."""
    return read_feed(spark, data_dir, ENGINEER_FEED).select(
        "line_no", *ENGINEER_FEED.stored_cells
    )


DISTINCT_BUG_ROWS_SQL = """
SELECT * EXCLUDE (line_no, sent_at), min(line_no) AS line_no, count(*) AS copies FROM bug_feed GROUP BY ALL"""


def distinct_bug_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bug feed, returning each row's first line number and occurrence count."""
    return deduplicate_with_counts(
        read_feed(spark, data_dir, BUG_FEED), BUG_FEED.cells, "line_no"
    )


CLEANED_USER_IDS_SQL = f"WITH {FEED_VALIDATION_CTES} SELECT line_no, user_id AS delivered, id AS user_id FROM user_rows"


def cleaned_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw user id alongside its trimmed value."""
    df = read_feed(spark, data_dir, USER_FEED)
    return df.select(
        "line_no", col("user_id").alias("delivered"), strip("user_id").alias("user_id")
    )


NUMERIC_BUG_IDS_SQL = f"WITH {FEED_VALIDATION_CTES} SELECT line_no, id AS ticket_id, topic AS topic_id FROM bug_rows"


def numeric_bug_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bug feed's ticket and topic ids as numbers, returning null for unparseable values."""
    parsed_ids = (
        parse_id(column).alias(column) for column in ("ticket_id", "topic_id")
    )
    return read_feed(spark, data_dir, BUG_FEED).select("line_no", *parsed_ids)


STRICT_BUG_DATES_SQL = f"""
WITH {FEED_VALIDATION_CTES} SELECT line_no, published_on AS delivered, day AS published_on FROM bug_rows"""


def strict_bug_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bug date alongside the result of the loader's strict date parsing."""
    df = read_feed(spark, data_dir, BUG_FEED).withColumnRenamed(
        "published_on", "delivered"
    )
    return df.select(
        "line_no", "delivered", parse_date("delivered").alias("published_on")
    )


FEATURE_TITLE_LENGTHS_SQL = """
SELECT length(title)::INT AS title_length, count(*) AS row_count FROM feature_feed GROUP BY 1"""


def feature_title_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature feed rows by title length, to show how many the length limits reject."""
    by_length = read_feed(spark, data_dir, FEATURE_FEED).groupBy(
        length("title").alias("title_length")
    )
    return by_length.agg(count("*").alias("row_count"))


FEATURES_WITH_FULL_TITLE_SQL = (
    "SELECT line_no, ticket_id, title FROM feature_feed WHERE length(title) >= 20"
)


def features_with_full_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature feed rows whose title meets the minimum length."""
    df = read_feed(spark, data_dir, FEATURE_FEED).select(
        "line_no", "ticket_id", "title"
    )
    return df.filter(~is_shorter_than("title", MIN_FEATURE_TITLE_LENGTH))


BUGS_NAMING_A_TOPIC_SQL = (
    "SELECT line_no, ticket_id, topic_id FROM bug_feed WHERE topic_id IS NOT NULL"
)


def bugs_naming_a_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bug feed rows with a non-null topic id."""
    return (
        read_feed(spark, data_dir, BUG_FEED)
        .select("line_no", "ticket_id", "topic_id")
        .dropna(subset="topic_id")
    )


SKILL_LISTS_SQL = """
SELECT line_no, engineer_id, skills, len(string_split(skills, ';'))::INT AS tokens
FROM engineer_feed WHERE skills IS NOT NULL"""


def skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw skill list with its token count, including empty tokens."""
    df = read_feed(spark, data_dir, ENGINEER_FEED).dropna(subset="skills")
    return df.select(
        "line_no", "engineer_id", "skills", size(split("skills", ";")).alias("tokens")
    )


SKILL_TOKENS_SQL = f"""
SELECT *, {parse_id_sql("token")} AS topic_id
FROM (SELECT line_no, unnest(coalesce(string_split(skills, ';'), [NULL])) AS token FROM engineer_feed)"""


def skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw skill list into one row per token, with its parsed topic id."""
    return loading.explode_skills(read_feed(spark, data_dir, ENGINEER_FEED)).select(
        "line_no", "token", "topic_id"
    )


UNUSABLE_SKILL_TOKENS_SQL = f"""
SELECT *, if(topic_id IS NULL, 'bad_skill', 'unknown_topic') AS reasons
FROM ({SKILL_TOKENS_SQL}) ANTI JOIN topics USING (topic_id) WHERE token IS NOT NULL"""


def unusable_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill tokens that are malformed or reference an unknown topic. Rows without a skill list are skipped."""
    tokens = apply_rules(
        skill_tokens(spark, data_dir).dropna(subset="token"),
        {"bad_skill": isnull("topic_id")},
    )
    topics = read_table(spark, data_dir, "topics")
    return check_foreign_key(tokens, topics, "topic_id", "unknown_topic").filter(
        ~is_valid()
    )


def _find_rule_violations(
    rule_prefix: str, spark: SparkSession, data_dir: str, *feeds: Feed
) -> DataFrame:
    """Return one row per feed value that violates a rule named ``<rule_prefix>_<column>``."""
    rejected_df = union_all(
        validation.select_rejected_rows(validation.validate(df, feed), feed)
        for feed, df in read_feeds(spark, data_dir, feeds).items()
    )
    failed_cols = regexp_extract_all("reasons", lit(rf"\b{rule_prefix}_(\w+)"))
    return rejected_df.select(
        "feed", "line_no", explode(failed_cols).alias("column_name")
    )


MISSING_USER_CELLS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT 'user_feed' AS feed, line_no, column_name
FROM (SELECT line_no, unnest(['user_id', 'user_name', 'email']) AS column_name, unnest([id, user_name, email]) AS cell
      FROM user_rows) WHERE coalesce(cell, '') = ''"""


def missing_user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the user feed."""
    return _find_rule_violations("missing", spark, data_dir, USER_FEED)


OVERLONG_BUG_CELLS_SQL = """
SELECT 'bug_feed' AS feed, line_no, column_name
FROM (SELECT line_no, unnest(['status', 'title', 'description']) AS column_name,
             unnest([status, title, description]) AS cell, unnest([10, 64, 200]) AS most FROM bug_feed)
WHERE length(rtrim(cell, ' ')) > most"""


def overlong_bug_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bug feed values that exceed their column's maximum length."""
    return _find_rule_violations("long", spark, data_dir, BUG_FEED)


BUG_KEY_CLASHES_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT line_no, id AS ticket_id,
       CASE WHEN line_no > min(line_no) OVER (PARTITION BY id) THEN 'duplicate_key'
            WHEN id IN (SELECT ticket_id FROM tickets) THEN 'key_taken' END AS clash
FROM bug_rows SEMI JOIN ({DISTINCT_BUG_ROWS_SQL}) USING (line_no) WHERE valid QUALIFY clash IS NOT NULL"""


def bug_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find otherwise valid bug feed rows whose id conflicts with an earlier row or a stored ticket."""
    validated_df = loading.validate_with_key_check(
        read_feed(spark, data_dir, BUG_FEED),
        BUG_FEED,
        read_table(spark, data_dir, "tickets"),
    )
    conflicts = validated_df.filter(col("reasons").isin(DUPLICATE_KEY, KEY_TAKEN))
    return conflicts.selectExpr("line_no", "record.ticket_id", "reasons AS clash")


QUARANTINE_DIRECTORY_ROWS_SQL = f"""
WITH {FEED_VALIDATION_CTES}
SELECT 'user_feed' AS feed, line_no FROM user_rows WHERE NOT valid
UNION ALL SELECT 'engineer_feed', line_no FROM engineer_rows WHERE NOT valid
UNION ALL SELECT 'topic_feed', line_no FROM topic_rows WHERE NOT valid"""


def quarantine_directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from the user, engineer and topic feeds, and return their feed and line number."""
    store = new_store(spark)
    validation.quarantine(store, read_feeds(spark, data_dir, DIRECTORY_FEEDS))
    return store.read(validation.QUARANTINED_ROWS).select("feed", "line_no")


DELIVERED_TICKET_KINDS_SQL = """
SELECT 'gestion_error' AS kind, line_no, ticket_id FROM bug_feed
UNION ALL SELECT 'funcionalidad', line_no, ticket_id FROM feature_feed"""


def delivered_ticket_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ticket id with the ticket kind of its source feed."""
    return union_all(
        df.select(lit(feed.kind).alias("kind"), "line_no", "ticket_id")
        for feed, df in read_feeds(spark, data_dir, TICKET_FEEDS).items()
    )


VALID_TICKET_RECORDS_SQL = f"""
WITH {FEED_VALIDATION_CTES} SELECT * EXCLUDE (sent_at) FROM (FROM valid_bugs UNION ALL FROM valid_features)"""


def valid_ticket_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows from both ticket feeds in the tickets table schema, before id conflicts are resolved."""
    return union_all(
        validation.select_valid_records(validation.validate(df, feed))
        for feed, df in read_feeds(spark, data_dir, TICKET_FEEDS).items()
    )
