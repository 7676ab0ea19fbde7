"""DuckDB reference SQL for the output of the job in :mod:`hireloom.plans.journal`."""

from hireloom.sql_parts import (
    ACTIVE,
    FACT_RECORDS,
    IN_FEED,
    SOURCE_WATERMARKS,
    records,
    build_scan_summary_sql,
)


def _gaps(table: str, mode: str, entity_expr: str = "entity") -> str:
    return f"""
        SELECT '{mode}' AS mode, source || '/' || {entity_expr} AS listing, since
        FROM {build_scan_summary_sql(table)} SEMI JOIN {ACTIVE} USING (source)
        JOIN (SELECT DISTINCT source, entity, scan_id, run_no AS since
              FROM {table}) USING (source, entity, scan_id)
        WHERE NOT complete"""


STAGING_LOADS = f"""
    WITH loads AS (
        SELECT 'DIM' AS mode, run_no FROM dim_pages UNION SELECT 'FACT', run_no FROM fact_pages),
    held AS MATERIALIZED (
        SELECT DISTINCT mode, run_no, listing
        FROM loads
        JOIN ({_gaps("dim_pages", "DIM")} UNION {_gaps("fact_pages", "FACT")}
              UNION {_gaps("activity_pages", "FACT", "'candidate'")}) USING (mode)
        WHERE since = run_no OR mode = 'FACT' AND since < run_no),
    offered AS (
        SELECT 'DIM' AS mode, run_no, source || '/' || entity AS listing, id
        FROM {records("dim_pages")} SEMI JOIN {ACTIVE} USING (source)
        UNION SELECT 'FACT', run_no, source || '/' || entity, id
        FROM {FACT_RECORDS} JOIN {SOURCE_WATERMARKS} USING (source, entity)
        WHERE updated >= read_from AND {IN_FEED})
    SELECT mode, run_no, coalesce(listings, []) AS held_back, coalesce(n, 0) AS staged_keys,
           if(listings IS NULL, 'SUCCESS', 'ERROR') AS log_type,
           coalesce('Incomplete and held back: ' || array_to_string(listings, ', ')
                    || '. The rest is staged', 'All changes are staged') AS log_message
    FROM loads
    LEFT JOIN (SELECT mode, run_no, list(listing ORDER BY listing) AS listings
               FROM held GROUP BY ALL) USING (mode, run_no)
    LEFT JOIN (SELECT mode, run_no, count(*) AS n
               FROM offered ANTI JOIN held USING (mode, run_no, listing) GROUP BY ALL)
    USING (mode, run_no)"""
