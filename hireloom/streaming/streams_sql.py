"""DuckDB reference queries for each stream's output once all input has been processed."""

from hireloom.sql_parts import (
    APPLICATION_RECORDS,
    FACT_RECORDS,
    LAST_FETCHED_ORDER,
    IS_TRANSIENT,
    attribute,
    qualify_first_row,
    parse_timestamp,
    related_link_url,
    opened,
    records,
    related_id,
    tally,
)

LATEST_ACTIVITIES = f"""
    SELECT source, url, id::BIGINT AS activity_id, {attribute("stage-type")} AS stage_type,
           {related_id("user")} AS user_id, {parse_timestamp(attribute("created-at"))} AS created_at
    FROM {records("activity_pages")} WHERE {attribute("code")} = 'stage'
    {qualify_first_row("source, url", f"id::BIGINT DESC, {LAST_FETCHED_ORDER}")}"""

VERSION_LOG = f"""
    SELECT DISTINCT source, entity, id, updated AS updated_at
    FROM {FACT_RECORDS} WHERE updated IS NOT NULL"""

STAGE_PAIRS = f"""
    SELECT page_id, a.position, response_id, source, job_application_id, id AS stage_id,
           {attribute("name")} AS stage_name, {attribute("stage-type")} AS stage_type
    FROM (SELECT page_id, position, source, id AS job_application_id, {related_link_url("stage")} AS url,
                 fetched_at AS asked
          FROM {APPLICATION_RECORDS}) a
    JOIN {records("link_responses")} USING (source, url)
    WHERE status = 200 AND fetched_at BETWEEN asked AND asked + INTERVAL 15 MINUTE"""

HOURLY_LANDINGS = f"""
    SELECT source, entity,
           timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
           count(*) AS pages, {tally("NOT sound")} AS unsound_pages,
           coalesce(sum(n), 0)::BIGINT AS records, max(newest) AS newest_update
    FROM {opened("fact_pages")}
    LEFT JOIN (SELECT page_id, count(*) AS n, max(updated) AS newest FROM {FACT_RECORDS}
               GROUP BY ALL) USING (page_id)
    GROUP BY ALL"""

FAILURE_BURSTS = f"""
    WITH failures AS (
        SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at)
                               + INTERVAL 5 MINUTE AS opens
        FROM link_responses WHERE {IS_TRANSIENT})
    SELECT source, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
           count(*) AS failures, {tally("status = 429")} AS throttled
    FROM (SELECT *, {tally("opens")} OVER (PARTITION BY source ORDER BY fetched_at) AS burst
          FROM failures)
    GROUP BY source, burst HAVING count(*) >= 3"""
