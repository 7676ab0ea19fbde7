"""DuckDB reference queries for the audits in :mod:`hireloom.audits.loading`."""

from hireloom.sql_parts import (
    ACTIVE,
    APPLICATION_RECORDS,
    FACT_RECORDS,
    IN_FEED,
    SOURCE_WATERMARKS,
    related_link_url,
    opened,
    build_scan_summary_sql,
)

_ALL_PAGES = "FROM dim_pages UNION ALL FROM fact_pages UNION ALL FROM activity_pages"

ACTIVE_SOURCES = f"""
    SELECT source, country, sort_order, count(page_id) AS pages, max(run_no) AS last_run,
           max(fetched_at) AS last_fetched
    FROM {ACTIVE} LEFT JOIN ({_ALL_PAGES}) USING (source) GROUP BY ALL"""

FILTER_OUTCOMES = f"""
    SELECT source, entity,
           CASE WHEN read_from IS NULL THEN 'inactive_source'
                WHEN {IN_FEED} IS NOT TRUE THEN 'other_feed'
                WHEN updated IS NULL THEN 'undated'
                WHEN updated < read_from THEN 'below_mark' ELSE 'due' END AS verdict,
           count(*) AS records, count(DISTINCT id) AS ids
    FROM {FACT_RECORDS} LEFT JOIN {SOURCE_WATERMARKS} USING (source, entity) GROUP BY ALL"""

OUTSTANDING_REQUESTS = f"""
    WITH all_pages AS ({_ALL_PAGES}),
    unanswered AS (
        FROM (SELECT source, unnest(['stages', 'job', 'candidate']) AS entity,
                     unnest([{related_link_url("stage")}, {related_link_url("job")}, {related_link_url("candidate")}]) AS url
              FROM {APPLICATION_RECORDS})
        ANTI JOIN (FROM {opened("link_responses")} WHERE sound AND status = 200) USING (source, url)
        UNION
        FROM (SELECT source, 'activities', {related_link_url("activities")} AS url FROM {FACT_RECORDS}
              WHERE entity = 'candidate')
        ANTI JOIN activity_pages USING (source, url)),
    missing AS (
        SELECT *, n - row_number() OVER (PARTITION BY source, entity, scan_id ORDER BY n) AS gap
        FROM (SELECT source, entity, scan_id,
                     unnest(if(expected_pages IS NULL, [1], missing_pages)) AS n
              FROM {build_scan_summary_sql("all_pages")}))
    SELECT 'lost_page' AS problem, source, entity, url, scan_id, page, last_page
    FROM (SELECT source, entity, scan_id, gap, min(n) AS page, max(n) AS last_page
          FROM missing GROUP BY ALL)
    JOIN (SELECT source, entity, scan_id, min(url) AS url FROM all_pages GROUP BY ALL)
    USING (source, entity, scan_id)
    UNION ALL
    SELECT 'unanswered_link', source, entity, url, NULL, NULL, NULL
    FROM unanswered WHERE url IS NOT NULL"""
