"""DuckDB reference queries for the audits in :mod:`hireloom.audits.freshness`."""

from hireloom.sql_parts import (
    DIMENSIONS,
    FACT_RECORDS,
    DEFAULT_WATERMARK,
    IN_FEED,
    SOURCE_WATERMARKS,
    STORED_FACTS,
    qualify_first_row,
    null_if_missing,
    records,
    build_scan_summary_sql,
)

HIGH_WATER_MARKS = f"SELECT * FROM {SOURCE_WATERMARKS}"

SOURCE_FRESHNESS = f"""
    WITH marks AS {SOURCE_WATERMARKS},
    fetches AS (
        SELECT source, entity, max(fetched_at) AS last_fetched FROM fact_pages GROUP BY ALL),
    pending AS (
        SELECT source, entity, count(DISTINCT id) AS ids,
               max(epoch_ms(updated) - epoch_ms(read_from)) AS behind
        FROM {FACT_RECORDS} JOIN marks USING (source, entity)
        WHERE updated > read_from GROUP BY ALL)
    SELECT source, entity, read_from AS mark, last_fetched, coalesce(ids, 0) AS pending_ids,
           coalesce(behind, 0) AS lag_ms
    FROM marks LEFT JOIN fetches USING (source, entity) LEFT JOIN pending USING (source, entity)"""

MISSED_UPDATES = f"""
    SELECT entity, source, id, if(n IS NULL, 'absent', 'stale') AS problem, landed_update,
           stored_update, mark
    FROM (SELECT entity, source, id, max(updated) AS landed_update FROM {FACT_RECORDS}
          WHERE updated >= {DEFAULT_WATERMARK} AND {IN_FEED} GROUP BY ALL)
    JOIN {SOURCE_WATERMARKS} USING (source, entity)
    LEFT JOIN (SELECT entity, source, id, count(*) AS n, max(updated) AS stored_update
               FROM {STORED_FACTS} GROUP BY ALL) USING (entity, source, id)
    WHERE landed_update < mark AND coalesce(stored_update < landed_update, true)"""

VANISHED_DIMENSIONS = f"""
    WITH listed AS (SELECT source, entity, scan_id, run_no, id FROM {records("dim_pages")}),
    newest AS (
        SELECT source, entity, scan_id FROM {build_scan_summary_sql("dim_pages")} WHERE complete
        {qualify_first_row("source, entity", "last_fetch DESC")})
    SELECT source, entity, id, {null_if_missing("name")} AS name, last_seen_run
    FROM {DIMENSIONS} JOIN newest USING (source, entity)
    LEFT JOIN (SELECT source, entity, id, max(run_no) AS last_seen_run FROM listed GROUP BY ALL)
    USING (source, entity, id)
    ANTI JOIN listed USING (source, entity, scan_id, id)"""
