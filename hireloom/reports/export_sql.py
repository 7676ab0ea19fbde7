"""DuckDB SQL equivalent of the job in :mod:`hireloom.reports.export`."""

from hireloom.sql_parts import (
    ACTIVITIES,
    APPLICATIONS,
    CANDIDATES,
    JOBS,
    STAGES,
    names,
    null_if_missing,
)


def _struct_fields(*columns: str) -> str:
    return ", ".join(
        f"{column}: {null_if_missing(f'a.{column}')}" for column in columns
    )


_CANDIDATE_COLUMNS = (
    "created_at",
    "updated_at",
    "first_name",
    "last_name",
    "email",
    "phone",
)

CANDIDATE_DOCUMENTS = f"""
    WITH applied AS (
        SELECT a.source, a.candidate_id AS id,
               list({{id: a.id, {_struct_fields("created_at", "updated_at", "rejected_at")},
                     {_struct_fields("changed_stage_at", "referring_site")},
                     job_title: {null_if_missing("j.title")}, stage_name: {null_if_missing("s.name")},
                     reject_reason: r.name}} ORDER BY a.id::BIGINT) AS applications
        FROM {APPLICATIONS} a
        LEFT JOIN {JOBS} j ON j.source = a.source AND j.id = a.job_id
        LEFT JOIN {STAGES} s ON s.source = a.source AND s.id = a.stage_id
        LEFT JOIN {names("reject_reasons")} r ON r.source = a.source AND r.id = a.reject_reason_id
        GROUP BY a.source, a.candidate_id),
    acted AS (
        SELECT a.source, a.candidate_id AS id,
               list({{id: a.id, {_struct_fields("created_at", "code")}, user_name: u.name}}
                    ORDER BY a.id::BIGINT) AS activities
        FROM {ACTIVITIES} a
        LEFT JOIN {names("users")} u ON u.source = a.source AND u.id = a.user_id
        GROUP BY a.source, a.candidate_id)
    SELECT source, id, {", ".join(f"{null_if_missing(column)} AS {column}" for column in _CANDIDATE_COLUMNS)},
           if(json_type(try_cast(tags AS JSON)) = 'ARRAY',
              json_extract_string(try_cast(tags AS JSON), '$[*]'), NULL) AS tags,
           coalesce(applications, []) AS applications, coalesce(activities, []) AS activities
    FROM {CANDIDATES} LEFT JOIN applied USING (source, id) LEFT JOIN acted USING (source, id)"""
