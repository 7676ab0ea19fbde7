"""DuckDB SQL equivalents of the job results in :mod:`hireloom.plans.repairs`."""

from hireloom.plans.loads_sql import APPLICATION_ROW, LATEST_VERSION
from hireloom.sql_parts import (
    ACTIVE,
    APPLICATION_RECORDS,
    CANDIDATES,
    DEFAULT_WATERMARK,
    SOURCE_WATERMARKS,
    parse_timestamp,
    null_if_missing,
    tally,
    build_upsert_sql,
)

COUNTS_BY_DELIVERY = f"""
    WITH offered AS MATERIALIZED (
        SELECT run_no, source, id, read_from, max(updated) AS latest
        FROM {APPLICATION_RECORDS} JOIN {SOURCE_WATERMARKS} USING (source, entity) GROUP BY ALL),
    marked AS MATERIALIZED (
        SELECT *, coalesce(latest >= mark, false) AS loaded
        FROM (SELECT *, greatest(read_from, (SELECT max(latest) FROM offered e
                                             WHERE e.source = o.source AND e.run_no < o.run_no))
                        AS mark
              FROM offered o)),
    matched AS (
        SELECT *, EXISTS (FROM wh_applications t WHERE t.source = m.source AND t.id = m.id)
                  OR EXISTS (FROM marked e WHERE e.source = m.source AND e.id = m.id
                                             AND e.run_no < m.run_no AND e.loaded) AS known
        FROM marked m)
    SELECT run_no, source, mark, {tally("loaded AND NOT known")} AS inserted,
           {tally("loaded AND known")} AS updated, {tally("NOT loaded")} AS skipped
    FROM matched GROUP BY ALL"""

RELOADED_APPLICATIONS = f"""
    WITH changes AS (
        SELECT {APPLICATION_ROW}
        FROM (FROM {APPLICATION_RECORDS} JOIN {ACTIVE} USING (source)
              WHERE updated >= {DEFAULT_WATERMARK} {LATEST_VERSION}) w
        WHERE NOT EXISTS (FROM wh_applications t WHERE t.source = w.source AND t.id = w.id
                                                   AND {parse_timestamp("t.updated_at")} >= w.updated))
    {build_upsert_sql("wh_applications", "changes")}"""

TYPED_CANDIDATES = f"""
    SELECT source, id, {parse_timestamp("created_at")} AS created_at, {parse_timestamp("updated_at")} AS updated_at,
           {null_if_missing("first_name")} AS first_name, {null_if_missing("last_name")} AS last_name,
           {null_if_missing("email")} AS email, {null_if_missing("phone")} AS phone,
           if(json_type(try_cast(tags AS JSON)) = 'ARRAY',
              json_extract_string(try_cast(tags AS JSON), '$[*]'), NULL) AS tags,
           {null_if_missing("country")} AS country, former_rows
    FROM {CANDIDATES}
    JOIN (SELECT source, id, count(*) AS former_rows FROM wh_candidates GROUP BY ALL)
    USING (source, id)"""
