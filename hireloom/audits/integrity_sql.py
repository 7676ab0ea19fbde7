"""DuckDB reference queries for the audits in :mod:`hireloom.audits.integrity`."""

from hireloom.sql_parts import (
    ACTIVITIES,
    APPLICATIONS,
    JOBS,
    STORED_KEYS,
    current,
    null_if_missing,
    staged,
    tally,
)

_COMPARED_COLUMNS = """
    created_at, updated_at, rejected_at, changed_stage_at, referring_site, candidate_id, job_id,
    stage_id, reject_reason_id"""


def _unpivot_sql(relation: str, columns: str) -> str:
    return (
        f"(FROM {relation} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({columns})))"
    )


ORPHANED_KEYS = f"""
    WITH held AS (
        SELECT 'wh_applications' AS child_table, source, column_name, cell
        FROM {_unpivot_sql(APPLICATIONS, "candidate_id, job_id, stage_id, reject_reason_id")}
        UNION ALL SELECT 'wh_jobs', source, column_name, cell
        FROM {_unpivot_sql(JOBS, "department_id, location_id, role_id, user_id")}
        UNION ALL SELECT 'wh_activities', source, column_name, cell
        FROM {_unpivot_sql(ACTIVITIES, "candidate_id, user_id")}),
    parents (column_name, entity) AS (VALUES
        ('candidate_id', 'candidate'), ('department_id', 'department'), ('job_id', 'job'),
        ('location_id', 'location'), ('reject_reason_id', 'reject_reasons'), ('role_id', 'roles'),
        ('stage_id', 'stages'), ('user_id', 'users'))
    SELECT child_table, column_name, source, id AS orphan_id, count(*) AS child_rows
    FROM (SELECT *, {null_if_missing("cell")} AS id FROM held JOIN parents USING (column_name))
    ANTI JOIN {STORED_KEYS} USING (entity, source, id)
    WHERE id IS NOT NULL GROUP BY ALL"""

CHANGED_CELLS = f"""
    SELECT source, id, column_name, {null_if_missing("o.cell")} AS old_value,
           {null_if_missing("n.cell")} AS new_value
    FROM {_unpivot_sql(APPLICATIONS, _COMPARED_COLUMNS)} o
    JOIN {_unpivot_sql(current(staged("job_application")), _COMPARED_COLUMNS)} n USING (source, id, column_name)
    WHERE old_value IS DISTINCT FROM new_value"""

COLUMN_PROFILE = f"""
    SELECT source, column_name, {tally("cell IS NULL")} AS null_rows,
           {tally("cell = ''")} AS empty_rows, {tally("cell = 'None'")} AS none_rows,
           {tally("cell = 'nan'")} AS nan_rows, count({null_if_missing("cell")}) AS filled_rows,
           count(DISTINCT {null_if_missing("cell")}) AS distinct_values,
           max(length({null_if_missing("cell")}))::INTEGER AS max_length
    FROM {_unpivot_sql("wh_applications", "COLUMNS(* EXCLUDE (source))")} GROUP BY ALL"""
