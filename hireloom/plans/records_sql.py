"""DuckDB SQL equivalents of the job results in :mod:`hireloom.plans.records`."""

from hireloom.sql_parts import (
    ACTIVE,
    APPLICATION_RECORDS,
    FACT_RECORDS,
    LAST_FETCHED_ORDER,
    LISTED_RECORDS,
    IS_TRANSIENT,
    attribute,
    field,
    qualify_first_row,
    parse_timestamp,
    related_link_url,
    opened,
    records,
    related_id,
)


def leaves(
    relation: str,
    passthrough_columns: str = "landed_in, page_id, position, run_no, scan_id",
) -> str:
    """Build a subquery returning each JSON leaf as a row with its dotted ``path`` and ``node``."""
    members = """unnest(map_entries(json_transform(node, '"MAP(VARCHAR, JSON)"'))) AS member"""
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT {passthrough_columns}, source, entity, NULL::VARCHAR AS path, record AS node
            FROM {relation}
            UNION ALL
            SELECT * EXCLUDE (path, node, member), concat_ws('.', path, member.key),
                   coalesce(member.value, 'null'::JSON)
            FROM (SELECT *, {members} FROM nodes WHERE json_type(node) = 'OBJECT'))
        FROM nodes WHERE json_type(node) <> 'OBJECT')"""


LISTED_RECORD_ROWS = f"""
    SELECT landed_in, page_id, position, source, entity, page, page_count, id,
           {field("type")} AS record_type, {attribute("updated-at")} AS updated_at
    FROM {LISTED_RECORDS}"""

INVALID_PAGES = f"""
    SELECT landed_in, page_id, source, entity, page,
           CASE WHEN coalesce(body, '') = '' THEN 'empty'
                WHEN json_type(doc) = 'OBJECT' THEN 'no_data' ELSE 'malformed' END AS reason,
           recovered
    FROM (SELECT *, bool_or(sound) OVER (PARTITION BY landed_in, source, entity, scan_id, page)
                    AS recovered
          FROM (FROM {opened("dim_pages")} UNION ALL FROM {opened("fact_pages")}
                UNION ALL FROM {opened("activity_pages")}))
    WHERE NOT sound"""

LINK_OUTCOMES = f"""
    WITH tried AS (
        SELECT *, row_number() OVER (PARTITION BY source, url ORDER BY fetched_at, response_id)
                  AS attempt
        FROM link_responses)
    SELECT source, url,
           CASE WHEN status = 200 THEN 'ok' WHEN {IS_TRANSIENT} THEN 'gave_up' ELSE 'refused' END
           AS outcome, attempt::INTEGER AS attempts, status, body
    FROM tried
    WINDOW link AS (PARTITION BY source, url)
    QUALIFY attempt = least(5, count(*) OVER link, min(if({IS_TRANSIENT}, NULL, attempt)) OVER link)"""

PREVIEWED_APPLICATIONS = f"""
    SELECT source, scan_id, page, position, id, {attribute("created-at")} AS created_at
    FROM {APPLICATION_RECORDS}
    SEMI JOIN (FROM {opened("fact_pages")} WHERE sound AND page BETWEEN 1 AND 9
               {qualify_first_row("source, entity, scan_id, page", "fetched_at DESC, page_id DESC")})
    USING (page_id)"""

FACT_LEAVES = f"""
    SELECT page_id, position, path, entity, json_extract_string(node, '$') AS value
    FROM {leaves(FACT_RECORDS)}"""

FOREIGN_KEY_VALUES = f"""
    WITH members AS (
        SELECT source, entity, id, unnest(json_keys(record, '$.relationships')) AS relationship,
               json_extract(unnest(json_extract(record, '$.relationships.*')), '$.data') AS data
        FROM {LISTED_RECORDS}),
    related AS (
        SELECT *, unnest(if(json_type(data) = 'ARRAY', json_extract(data, '$[*]'), [data]))
                  AS record
        FROM members)
    SELECT DISTINCT source, entity, id, relationship, {field("type")} AS related_type,
                    {field("id")} AS related_id
    FROM related WHERE related_id IS NOT NULL"""

CANDIDATE_ACTIVITIES = f"""
    SELECT source, candidate_id, id::BIGINT AS activity_id, {attribute("code")} AS code,
           {parse_timestamp(attribute("created-at"))} AS created_at, {related_id("user")} AS user_id
    FROM (SELECT DISTINCT source, id::BIGINT AS candidate_id, {related_link_url("activities")} AS url
          FROM {FACT_RECORDS} WHERE entity = 'candidate')
    JOIN {records("activity_pages")} USING (source, url)
    {qualify_first_row("source, candidate_id, id", LAST_FETCHED_ORDER)}"""

LATEST_STAGE_CHANGES = f"""
    SELECT source, candidate_id, id::BIGINT AS activity_id, {attribute("job-id")} AS job_id,
           {attribute("stage-type")} AS stage_type, {related_id("user")} AS user_id,
           {parse_timestamp(attribute("created-at"))} AS created_at
    FROM (SELECT DISTINCT source, id::BIGINT AS candidate_id, {related_link_url("activities")} AS url
          FROM {FACT_RECORDS} JOIN {ACTIVE} USING (source) WHERE entity = 'candidate')
    JOIN {records("activity_pages")} USING (source, url)
    WHERE {attribute("code")} = 'stage'
    {qualify_first_row("source, candidate_id", f"id::BIGINT DESC, {LAST_FETCHED_ORDER}")}"""

CHANGE_SEQUENCE = f"""
    SELECT page_id, position, source, entity, id, updated AS updated_at,
           row_number() OVER (
               PARTITION BY source, entity
               ORDER BY updated NULLS LAST, id::BIGINT, fetched_at, page_id, position) AS seq
    FROM {FACT_RECORDS}"""
