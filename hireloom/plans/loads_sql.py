"""DuckDB reference SQL for the output of the jobs in :mod:`hireloom.plans.loads`."""

from hireloom.plans.records_sql import leaves
from hireloom.sql_parts import (
    ACTIVE,
    LINK_RESPONSE_RECORDS,
    CHILD_TARGETS,
    FACT_RECORDS,
    FACT_TARGETS,
    DEFAULT_WATERMARK,
    IN_FEED,
    LAST_FETCHED_ORDER,
    SOURCE_WATERMARKS,
    RUN_TIMESTAMP,
    STORED_FACTS,
    STORED_KEYS,
    attribute,
    field,
    qualify_first_row,
    parse_timestamp,
    related_link_url,
    records,
    related_id,
    build_scan_summary_sql,
    tally,
    build_upsert_sql,
)

_AUDIT_COLUMNS = f"country, {RUN_TIMESTAMP} AS creation_dtm"
_DATE_COLUMNS = (
    f"{attribute('created-at')} AS created_at, {attribute('updated-at')} AS updated_at"
)

APPLICATION_ROW = f"""
    id, source, {_DATE_COLUMNS}, {attribute("rejected-at")} AS rejected_at,
    {attribute("changed-stage-at")} AS changed_stage_at,
    {attribute("referring-site")} AS referring_site, {related_id("candidate")} AS candidate_id,
    {related_id("job")} AS job_id, {related_id("stage")} AS stage_id,
    {related_id("reject-reason")} AS reject_reason_id, '' AS reject_reason_type, {_AUDIT_COLUMNS}"""
JOB_ROW = f"""
    id, source, {_DATE_COLUMNS}, {attribute("title")} AS title,
    {attribute("human-status")} AS human_status, {attribute("feed")} AS feed,
    {related_id("department")} AS department_id, {related_id("location")} AS location_id,
    {related_id("role")} AS role_id, {related_id("user")} AS user_id,
    {field("links.careersite-job-internal-url")} AS internal_url, {_AUDIT_COLUMNS}"""
CANDIDATE_ROW = f"""
    id, source, {_DATE_COLUMNS}, {attribute("first-name")} AS first_name,
    {attribute("last-name")} AS last_name, {attribute("email")} AS email,
    {attribute("phone")} AS phone, {attribute("tags")} AS tags, {_AUDIT_COLUMNS}"""
ACTIVITY_ROW = f"""
    id, source, {attribute("created-at")} AS created_at, candidate_id,
    {related_id("user")} AS user_id, {attribute("code")} AS code, {_AUDIT_COLUMNS}"""

LATEST_VERSION = qualify_first_row(
    "source, entity, id", f"updated DESC, {LAST_FETCHED_ORDER}"
)


def _stages_sql(parent_relation: str) -> str:
    """Build a subquery for the stage link responses of the applications in ``parent_relation``."""
    return f"""(
        FROM (SELECT DISTINCT source, country, {related_link_url("stage")} AS url FROM {parent_relation}
              WHERE entity = 'job_application')
        JOIN {LINK_RESPONSE_RECORDS} USING (source, url))"""


def _activities_sql(parent_relation: str) -> str:
    """Build a subquery for the latest stage change of each candidate in ``parent_relation``."""
    return f"""(
        FROM (SELECT source, country, id AS candidate_id, {related_link_url("activities")} AS url FROM {parent_relation}
              WHERE entity = 'candidate')
        JOIN {records("activity_pages")} USING (source, url)
        WHERE {attribute("code")} = 'stage'
        {qualify_first_row("source, candidate_id", f"id::BIGINT DESC, {LAST_FETCHED_ORDER}")})"""


_INCREMENTAL_RECORDS = f"""(
    FROM {FACT_RECORDS} JOIN {SOURCE_WATERMARKS} USING (source, entity)
    WHERE updated >= read_from AND {IN_FEED})"""
_LATEST_RECORDS = f"(FROM {_INCREMENTAL_RECORDS} {LATEST_VERSION})"
_LATEST_RESPONSE = qualify_first_row("source, id", "fetched_at DESC, response_id DESC")
_STAGES = f"(FROM {_stages_sql(_INCREMENTAL_RECORDS)} {_LATEST_RESPONSE})"
_ACTIVITIES = _activities_sql(_INCREMENTAL_RECORDS)
_DIMENSIONS = f"""(
    FROM {records("dim_pages")} JOIN {ACTIVE} USING (source)
    {qualify_first_row("source, entity, id", LAST_FETCHED_ORDER)})"""
_EXISTING_KEYS = (
    f"(SELECT DISTINCT entity, source, id, true AS known FROM {STORED_KEYS})"
)

SYNCED_APPLICATIONS = f"""
    WITH changes AS (SELECT {APPLICATION_ROW} FROM {_LATEST_RECORDS} WHERE entity = 'job_application')
    {build_upsert_sql("wh_applications", "changes")}"""

SYNCED_JOBS = f"""
    WITH changes AS (SELECT {JOB_ROW} FROM {_LATEST_RECORDS} WHERE entity = 'job')
    {build_upsert_sql("wh_jobs", "changes")}"""

SYNCED_CANDIDATES = f"""
    WITH changes AS (SELECT {CANDIDATE_ROW} FROM {_LATEST_RECORDS} WHERE entity = 'candidate')
    {build_upsert_sql("wh_candidates", "changes")}"""

SYNCED_STAGES = f"""
    WITH changes AS (
        SELECT id, source, {attribute("name")} AS name, {attribute("stage-type")} AS stage_type,
               {_AUDIT_COLUMNS}
        FROM {_STAGES})
    {build_upsert_sql("wh_stages", "changes")}"""

SYNCED_ACTIVITIES = f"""
    WITH changes AS (SELECT {ACTIVITY_ROW} FROM {_ACTIVITIES})
    {build_upsert_sql("wh_activities", "changes")}"""

SYNCED_DIMENSIONS = f"""
    WITH changes AS (
        SELECT id, source, entity, {attribute("name")} AS name,
               {related_id("department")} AS department_id,
               {related_id("location")} AS location_id, {_AUDIT_COLUMNS}
        FROM {_DIMENSIONS})
    {build_upsert_sql("wh_dimensions", "changes", "source, entity, id")}"""

WRITTEN_FACT_KEYS = f"""
    SELECT entity, source, id, if(known, 'update', 'insert') AS action, updated_at
    FROM (SELECT entity, source, id, {attribute("updated-at")} AS updated_at FROM {_LATEST_RECORDS}
          UNION SELECT 'stages', source, id, NULL FROM {_STAGES}
          UNION SELECT 'activities', source, id, NULL FROM {_ACTIVITIES})
    LEFT JOIN {_EXISTING_KEYS} USING (entity, source, id)"""

APPLICATION_SYNC_COUNTS = f"""
    SELECT source, mark AS mark_before, greatest(mark, newest) AS mark_after,
           coalesce(added, 0) AS inserted, coalesce(overwritten, 0) AS updated
    FROM {SOURCE_WATERMARKS}
    LEFT JOIN (SELECT source, entity, max(updated) AS newest, {tally("known IS NULL")} AS added,
                      {tally("known")} AS overwritten
               FROM {_LATEST_RECORDS} LEFT JOIN {_EXISTING_KEYS} USING (entity, source, id) GROUP BY ALL)
    USING (source, entity)
    WHERE entity = 'job_application'"""

FULL_SYNC_COUNTS = f"""
    WITH loaded AS (
        SELECT entity, source, id, true AS loaded FROM ({WRITTEN_FACT_KEYS})
        UNION ALL SELECT entity, source, id, true FROM {_DIMENSIONS})
    SELECT source, entity, {tally("loaded AND known IS NULL")} AS inserted,
           {tally("loaded AND known")} AS updated, count(*) AS target_ids
    FROM loaded l FULL JOIN {_EXISTING_KEYS} USING (entity, source, id)
    GROUP BY ALL HAVING bool_or(l.loaded)"""

FIRST_LOAD_SUMMARY = f"""
    SELECT source, entity, count(*) AS target_rows, min(latest) AS oldest_update,
           max(latest) AS mark
    FROM (SELECT source, entity, id, max(updated) AS latest
          FROM {FACT_RECORDS} JOIN {ACTIVE} USING (source)
          WHERE updated >= {DEFAULT_WATERMARK} AND {IN_FEED} GROUP BY ALL)
    GROUP BY ALL"""

PARTIAL_REFRESH_OUTCOMES = f"""
    WITH pairs AS (
        SELECT source, entity,
               bool_and(complete) AND NOT (entity = 'candidate' AND source IN (
                   SELECT source FROM {build_scan_summary_sql("activity_pages")} WHERE NOT complete)) AS whole
        FROM {build_scan_summary_sql("fact_pages")} JOIN {ACTIVE} USING (source) GROUP BY source, entity),
    merged AS (
        SELECT source, entity, {tally("known IS NULL")} AS inserted,
               {tally("known")} AS overwritten, max(updated) AS newest
        FROM {_LATEST_RECORDS} JOIN pairs USING (source, entity)
        LEFT JOIN {_EXISTING_KEYS} USING (entity, source, id)
        WHERE whole GROUP BY ALL),
    marks AS (SELECT source, entity, max(updated) AS mark FROM {STORED_FACTS} GROUP BY ALL)
    SELECT source, entity, if(whole, 'SUCCESS', 'ERROR') AS status,
           coalesce(inserted, 0) AS inserted, coalesce(overwritten, 0) AS updated,
           greatest(mark, newest) AS mark_after
    FROM pairs LEFT JOIN merged USING (source, entity) LEFT JOIN marks USING (source, entity)"""

CANDIDATES_AFTER_RESTART = f"""
    SELECT source, id, candidate_rows, last_update, coalesce(n, 0) AS activity_rows,
           last_activity_id
    FROM (SELECT source, id, count(*) AS candidate_rows,
                 max({parse_timestamp("updated_at")}) AS last_update
          FROM ({SYNCED_CANDIDATES}) GROUP BY ALL)
    LEFT JOIN (SELECT source, candidate_id AS id, count(*) AS n,
                      max(a.id::BIGINT) AS last_activity_id
               FROM ({SYNCED_ACTIVITIES}) a GROUP BY source, candidate_id) USING (source, id)"""

OUTCOMES_WITHOUT_STAGES = f"""
    SELECT source, entity, status, coalesce(added, 0) AS inserted,
           coalesce(overwritten, 0) AS updated, coalesce(n, 0) + inserted AS target_rows,
           greatest(mark, newest) AS mark_after
    FROM (SELECT source, unnest({[*FACT_TARGETS, *CHILD_TARGETS]}) AS entity,
                 unnest(['merged', 'held_back', 'merged', 'failed', 'merged']) AS status
          FROM {ACTIVE})
    LEFT JOIN (SELECT source, entity, 'merged' AS status, {tally("action = 'insert'")} AS added,
                      {tally("action = 'update'")} AS overwritten,
                      max({parse_timestamp("updated_at")}) AS newest
               FROM ({WRITTEN_FACT_KEYS}) GROUP BY ALL) USING (source, entity, status)
    LEFT JOIN (SELECT source, entity, count(*) AS n, max(updated) AS mark
               FROM {STORED_KEYS} GROUP BY ALL) USING (source, entity)"""

KEYS_MERGED_LATER = f"""
    WITH moves AS MATERIALIZED (SELECT entity, source, id FROM {_ACTIVITIES}),
    waiting AS (
        SELECT entity, source, id,
               if(entity IN {list(FACT_TARGETS)}, {parse_timestamp("updated_at")}, NULL) AS updated
        FROM staged_rows ANTI JOIN moves USING (entity, source)
        WHERE entity IN {[*FACT_TARGETS, *CHILD_TARGETS]}
        UNION ALL SELECT entity, source, id, updated FROM {_INCREMENTAL_RECORDS}
        UNION ALL SELECT 'stages', source, id, NULL FROM {_STAGES}
        UNION ALL SELECT *, NULL FROM moves)
    SELECT entity, source, id, if(n IS NULL, 'insert', 'update') AS action,
           coalesce(n, 1) AS target_rows, max(updated) AS updated_at
    FROM waiting
    LEFT JOIN (SELECT entity, source, id, count(*) AS n FROM {STORED_KEYS} GROUP BY ALL)
    USING (entity, source, id)
    GROUP BY ALL"""

# Paths that are set to '' in a batch. With if_present, the patch applies when any record in the
# batch has the path; otherwise it applies when none does.
_PATCHES = """(VALUES
    ('candidate', 'relationships.user.data', false),
    ('users', 'relationships.department.data.id', false),
    ('job_application', 'relationships.reject-reason.data.id', false),
    ('job_application', 'relationships.reject-reason.data.type', true),
    ('job', 'links.careersite-job-internal-url', false),
    ('job', 'relationships.department.data.id', false),
    ('job', 'relationships.location.data.id', false),
    ('job', 'relationships.role.data', false),
    ('job', 'relationships.role.data.id', false),
    ('job', 'relationships.role.data.type', false)) patches(entity, path, if_present)"""

ALL_STORED_FIELDS = f"""
    WITH facts AS MATERIALIZED (
        FROM {FACT_RECORDS} JOIN {ACTIVE} USING (source) WHERE updated >= {DEFAULT_WATERMARK} AND {IN_FEED}),
    loaded AS MATERIALIZED (
        SELECT entity, source, id, record, candidate_id,
               1 = row_number() OVER (PARTITION BY entity, source, id
                   ORDER BY updated DESC, {LAST_FETCHED_ORDER}, candidate_id DESC) AS wins
        FROM (FROM facts
              UNION ALL BY NAME
              SELECT * EXCLUDE (updated) FROM {records("dim_pages")} JOIN {ACTIVE} USING (source)
              UNION ALL BY NAME
              SELECT * EXCLUDE (updated), 'stages' AS entity, response_id AS page_id
              FROM {_stages_sql("facts")}
              UNION ALL BY NAME
              SELECT * EXCLUDE (updated) FROM {_activities_sql("facts")})),
    found AS MATERIALIZED (
        SELECT entity, source, id, wins, path, json_extract_string(node, '$') AS value
        FROM {leaves("loaded", "id, wins")}),
    blanks AS (
        SELECT entity, source, id, path, '' AS value
        FROM loaded JOIN {_PATCHES} USING (entity)
        LEFT JOIN (SELECT DISTINCT entity, source, path, true AS present FROM found)
        USING (entity, source, path)
        WHERE wins AND if_present = coalesce(present, false))
    SELECT entity, source, id, path, value
    FROM found ANTI JOIN blanks USING (entity, source, id, path) WHERE wins AND value IS NOT NULL
    UNION ALL FROM blanks
    UNION ALL SELECT entity, source, id, 'candidate_id', candidate_id
    FROM loaded WHERE wins AND entity = 'activities'"""

_ORIGINAL_PATHS = {
    "job": r"attributes\.(title|human-status|feed)|links\.careersite-job-internal-url"
    r"|relationships\.(department|location|role|user)\.data\.id",
    "job_application": r"attributes\.(rejected-at|changed-stage-at|referring-site)"
    r"|relationships\.((candidate|job|stage|reject-reason)\.data\.id|reject-reason\.data\.type)",
    "candidate": r"attributes\.(first-name|last-name|email|phone|tags)",
}
_IS_ORIGINAL = " OR ".join(
    rf"entity = '{entity}' AND regexp_full_match(path, 'id|attributes\.(cre|upd)ated-at|{pattern}')"
    for entity, pattern in _ORIGINAL_PATHS.items()
)

ADDED_COLUMN_PROFILE = f"""
    WITH offered AS MATERIALIZED (
        SELECT *, max(updated) FILTER (WHERE run_no <= 3) OVER (PARTITION BY source, entity)
                  AS next_mark
        FROM {_INCREMENTAL_RECORDS}),
    winners AS MATERIALIZED (
        SELECT sync_no, source, entity, record, coalesce(n, 1) AS copies
        FROM ((SELECT 1 AS sync_no, * FROM offered WHERE run_no <= 3 {LATEST_VERSION})
              UNION ALL
              (SELECT 2, * FROM offered WHERE run_no <= 3 OR coalesce(updated >= next_mark, true)
               {qualify_first_row("source, entity, id", f"updated DESC, run_no <= 3, {LAST_FETCHED_ORDER}")}))
        LEFT JOIN (SELECT entity, source, id, count(*) AS n FROM {STORED_FACTS} GROUP BY ALL)
        USING (entity, source, id))
    SELECT sync_no, entity, source, path, sum(copies)::BIGINT AS filled_rows,
           count(DISTINCT value) AS distinct_values,
           sum(copies * length(value))::BIGINT AS total_length
    FROM (SELECT *, json_extract_string(node, '$') AS value
          FROM {leaves("winners", "sync_no, copies")})
    WHERE value <> '' AND NOT ({_IS_ORIGINAL})
    GROUP BY ALL"""
