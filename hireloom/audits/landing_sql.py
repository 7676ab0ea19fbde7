"""DuckDB reference queries for the non-approximate audits in :mod:`hireloom.audits.landing`."""

from hireloom.plans.records_sql import leaves
from hireloom.sql_parts import (
    APPLICATION_RECORDS,
    FACT_RECORDS,
    LISTED_RECORDS,
    IS_TRANSIENT,
    qualify_first_row,
    opened,
    build_scan_summary_sql,
    tally,
    truncate_to_utc_date,
)


def _audit_timestamp_sql(timestamp_expr: str) -> str:
    return (
        f"strftime(timezone('Europe/Paris', {timestamp_expr}), '%Y-%m-%d %H:%M:%S.%g')"
    )


DELIVERY_LOG = f"""
    WITH pages AS (
        SELECT *, NOT bool_or(sound) OVER (PARTITION BY source, entity, scan_id, page) AS lost
        FROM {opened("fact_pages")})
    SELECT run_no, source, {_audit_timestamp_sql("max(fetched_at)")} AS log_dtm,
           if(bool_or(lost), 'ERROR', 'SUCCESS') AS log_type,
           printf('Source ''%s'': %d of %d pages lost', source,
                  count(DISTINCT (entity, scan_id, page)) FILTER (WHERE lost),
                  count(DISTINCT (entity, scan_id, page))) AS log_message,
           {_audit_timestamp_sql("min(fetched_at)")} AS start_dtm, {_audit_timestamp_sql("max(fetched_at)")} AS end_dtm
    FROM pages GROUP BY run_no, source"""

SCAN_COMPLETENESS = f"""
    WITH contents AS (
        SELECT source, entity, scan_id, count(*) AS n, count(DISTINCT id) AS different
        FROM {FACT_RECORDS}
        SEMI JOIN (FROM {opened("fact_pages")} WHERE sound
                   {qualify_first_row("source, entity, scan_id, page", "fetched_at DESC, page_id DESC")})
        USING (page_id) GROUP BY ALL)
    SELECT source, entity, scan_id, expected_pages, missing_pages, complete,
           coalesce(n, 0) AS records, coalesce(different, 0) AS ids
    FROM {build_scan_summary_sql("fact_pages")} LEFT JOIN contents USING (source, entity, scan_id)"""

FIELD_TYPES = f"""
    SELECT source, entity, path,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'ARRAY' THEN 'list' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           count(*) AS records, min(run_no) AS first_run, max(run_no) AS last_run
    FROM {leaves(LISTED_RECORDS)} GROUP BY ALL"""

RELATIONSHIP_STATES = f"""
    WITH members AS (
        SELECT source, relationship,
               json_extract(record, '$.relationships."' || relationship || '"') AS member,
               json_extract_string(member, '$.data.id') AS related
        FROM (SELECT *, unnest(['candidate', 'job', 'stage', 'reject-reason']) AS relationship
              FROM {APPLICATION_RECORDS}))
    SELECT source, relationship, count(*) - count(member) AS absent,
           count(member) - count(related) AS unlinked, count(related) AS linked
    FROM members GROUP BY ALL"""

FETCH_HEALTH = f"""
    SELECT source, {truncate_to_utc_date("day", "fetched_at")} AS fetch_date, count(*) AS requests,
           count(DISTINCT url) AS links, {tally("status = 200")} AS ok,
           {tally("status = 429")} AS throttled,
           {tally("status BETWEEN 500 AND 599")} AS server_errors,
           {tally("status IS NULL")} AS no_reply,
           {tally(f"status <> 200 AND NOT {IS_TRANSIENT}")} AS refused,
           {tally("status = 200 AND NOT sound")} AS unusable,
           {tally("status IS DISTINCT FROM 200")} / count(*) AS failure_rate
    FROM {opened("link_responses")} GROUP BY ALL"""
