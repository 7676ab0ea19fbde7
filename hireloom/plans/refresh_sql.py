"""DuckDB SQL equivalents of the job results in :mod:`hireloom.plans.refresh`."""

from hireloom.sql_parts import (
    APPLICATION_COLUMNS,
    CHILD_TARGETS,
    FACT_TARGETS,
    STORED_KEYS,
    current,
    parse_timestamp,
    staged,
    build_upsert_sql,
)

_ENTITIES = [*FACT_TARGETS, *CHILD_TARGETS]

KEY_MATCHES = f"""
    SELECT entity, source, id, if(n IS NULL, 'insert', 'update') AS action,
           coalesce(n, 0) AS target_rows, coalesce(offered < kept, false) AS goes_back
    FROM (SELECT entity, source, id, max({parse_timestamp("updated_at")}) AS offered
          FROM staged_rows WHERE entity IN {_ENTITIES} GROUP BY ALL)
    LEFT JOIN (SELECT entity, source, id, count(*) AS n, max(updated) AS kept
               FROM {STORED_KEYS} GROUP BY ALL) USING (entity, source, id)"""

REFRESH_COUNTS = f"""
    WITH parts AS (
        SELECT unnest({_ENTITIES}) AS entity, 0 AS added, 0 AS changed, 0 AS held
        UNION ALL SELECT entity, action = 'insert', action = 'update', 0 FROM ({KEY_MATCHES})
        UNION ALL SELECT entity, 0, 0, 1 FROM {STORED_KEYS} WHERE entity IN {_ENTITIES})
    SELECT coalesce(entity, 'total') AS entity, sum(added)::BIGINT AS inserted,
           sum(changed)::BIGINT AS updated, sum(added + held)::BIGINT AS target_rows,
           'Number of rows inserted: ' || sum(added) || ' / Updated: ' || sum(changed) AS message
    FROM parts GROUP BY ROLLUP (parts.entity)"""

MERGED_APPLICATIONS = f"""
    WITH changes AS (SELECT {APPLICATION_COLUMNS} FROM {current(staged("job_application"))})
    {build_upsert_sql("wh_applications", "changes")}"""

MERGED_CONTACTS = f"""
    SELECT source, id, t.created_at, t.first_name, t.last_name, t.tags, t.country,
           if(s.entity IS NULL, t.updated_at, s.updated_at) AS updated_at,
           if(s.entity IS NULL, t.email, s.email) AS email,
           if(s.entity IS NULL, t.phone, s.phone) AS phone,
           if(s.entity IS NULL, t.creation_dtm, s.creation_dtm) AS creation_dtm
    FROM wh_candidates t FULL JOIN {current(staged("candidate"))} s USING (source, id)"""
