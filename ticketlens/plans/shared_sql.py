"""Common table expressions (CTEs) shared by the jobs' SQL statements."""

from ticketlens.functions.text import WHITE_SPACE_CODE_POINTS

_WHITESPACE_SQL = (
    "concat("
    + ", ".join(f"chr({code_point})" for code_point in WHITE_SPACE_CODE_POINTS)
    + ")"
)


def trim_sql(column: str) -> str:
    return f"trim({column}, {_WHITESPACE_SQL})"


def parse_id_sql(column: str) -> str:
    return f"try_cast(regexp_extract({trim_sql(column)}, '^[+-]?[0-9]+$') AS BIGINT)"


def parse_date_sql(year: str, month: str, day: str) -> str:
    return f"""
        CASE WHEN regexp_full_match({year} || '-' || {month} || '-' || {day}, '[0-9]{{4}}(-[0-9]{{1,2}}){{2}}')
              AND {year} <> '0000' THEN try_cast({year} || '-' || {month} || '-' || {day} AS DATE) END"""


def _length_check_sql(column: str, max_length: int) -> str:
    return f"CASE WHEN length(rtrim({column}, ' ')) > {max_length} THEN 'long_{column}' END"


def _truncate_sql(column: str, max_length: int) -> str:
    return f"nullif(substring({column}, 1, {max_length}), '') AS {column}"


def _build_person_ctes(role: str, max_name_length: int) -> str:
    return f"""
{role}_rows AS (
    SELECT *, {trim_sql(f"{role}_id")} AS id, coalesce(
        length(id) BETWEEN 1 AND 12 AND {role}_name <> '' AND email <> ''
        AND length(rtrim({role}_name, ' ')) <= {max_name_length} AND length(rtrim(email, ' ')) <= 35, false) AS valid
    FROM {role}_feed),
valid_{role}s AS (
    SELECT id AS {role}_id, {_truncate_sql(f"{role}_name", max_name_length)}, {_truncate_sql("email", 35)}, line_no
    FROM {role}_rows WHERE valid),
loaded_{role}s AS (FROM valid_{role}s QUALIFY line_no = min(line_no) OVER (PARTITION BY {role}_id))"""


# Per feed: ``*_rows`` adds a cleaned ``id`` and a ``valid`` flag, ``valid_*`` filters and ``loaded_*`` deduplicates.
FEED_VALIDATION_CTES = f"""
{_build_person_ctes("user", 35)},
{_build_person_ctes("engineer", 60)},
topic_rows AS (
    SELECT *, {parse_id_sql("topic_id")} AS id,
           coalesce(id IS NOT NULL AND topic_name <> '' AND length(rtrim(topic_name, ' ')) <= 20, false) AS valid
    FROM topic_feed),
loaded_topics AS (
    SELECT id AS topic_id, {_truncate_sql("topic_name", 20)}, line_no FROM topic_rows WHERE valid
    QUALIFY line_no = min(line_no) OVER (PARTITION BY id)),
loaded_skills AS (
    SELECT DISTINCT topic_id, engineer_id
    FROM (SELECT {parse_id_sql("token")} AS topic_id, id AS engineer_id
          FROM (SELECT id, unnest(string_split(skills, ';')) AS token FROM engineer_rows))
    SEMI JOIN loaded_topics USING (topic_id) SEMI JOIN loaded_engineers USING (engineer_id)),
bug_rows AS (
    SELECT *, {parse_id_sql("ticket_id")} AS id, {parse_id_sql("topic_id")} AS topic,
           CASE WHEN len(f) = 3 THEN coalesce({parse_date_sql("f[3]", "f[2]", "f[1]")}, {parse_date_sql("f[3]", "f[1]", "f[2]")},
                                              {parse_date_sql("f[1]", "f[2]", "f[3]")}) END AS day,
           concat_ws(',', if(id IS NULL, 'bad_ticket_id', NULL), if(topic IS NULL, 'bad_topic_id', NULL),
                     {_length_check_sql("status", 10)}, {_length_check_sql("title", 64)}, if(day IS NULL, 'bad_date', NULL),
                     {_length_check_sql("description", 200)}) AS reasons, reasons = '' AS valid
    FROM (SELECT *, regexp_split_to_array({trim_sql("published_on")}, '[-/.]') AS f FROM bug_feed)),
valid_bugs AS (
    SELECT id AS ticket_id, topic AS topic_id, {_truncate_sql("status", 10)}, 'gestion_error' AS kind, {_truncate_sql("title", 64)},
           NULL::VARCHAR AS environment, NULL::VARCHAR AS summary, day AS published_on, {_truncate_sql("description", 200)},
           line_no, sent_at
    FROM bug_rows WHERE valid),
loaded_bugs AS (FROM valid_bugs QUALIFY line_no = min(line_no) OVER (PARTITION BY ticket_id)),
feature_rows AS (
    SELECT *, {parse_id_sql("ticket_id")} AS id, {parse_id_sql("topic_id")} AS topic,
           concat_ws(',', if(id IS NULL, 'bad_ticket_id', NULL), if(topic IS NULL, 'bad_topic_id', NULL),
                     {_length_check_sql("status", 10)}, if(length(title) >= 20, NULL, 'short_title'), {_length_check_sql("title", 64)},
                     {_length_check_sql("environment", 5)}, {_length_check_sql("summary", 150)}) AS reasons, reasons = '' AS valid
    FROM feature_feed),
valid_features AS (
    SELECT id AS ticket_id, topic AS topic_id, {_truncate_sql("status", 10)}, 'funcionalidad' AS kind, {_truncate_sql("title", 64)},
           {_truncate_sql("environment", 5)}, {_truncate_sql("summary", 150)}, NULL::DATE AS published_on, NULL::VARCHAR AS description,
           line_no, sent_at
    FROM feature_rows WHERE valid),
loaded_features AS (FROM valid_features QUALIFY line_no = min(line_no) OVER (PARTITION BY ticket_id))"""

# ``pool`` has one row per topic and known specialist, with their ticket count; ``pending`` has the unassigned tickets.
ENGINEER_POOL_CTES = """
loads AS (SELECT engineer_id, count(DISTINCT ticket_id) AS held FROM ticket_engineers GROUP BY ALL),
pool AS (
    SELECT DISTINCT topic_id, engineer_id, coalesce(held, 0) AS held
    FROM engineer_topics JOIN engineers USING (engineer_id) LEFT JOIN loads USING (engineer_id)
    WHERE topic_id IS NOT NULL),
seats AS (SELECT DISTINCT ticket_id, engineer_id FROM ticket_engineers JOIN engineers USING (engineer_id)),
pending AS (FROM tickets ANTI JOIN seats USING (ticket_id))"""
