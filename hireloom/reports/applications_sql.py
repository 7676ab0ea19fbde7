"""DuckDB SQL equivalents of the reports in :mod:`hireloom.reports.applications`."""

from hireloom.sql_parts import (
    ACTIVITIES,
    LINK_RESPONSE_RECORDS,
    APPLICATION_RECORDS,
    APPLICATIONS,
    CANDIDATES,
    JOBS,
    LAST_FETCHED_ORDER,
    STAGES,
    attribute,
    qualify_first_row,
    parse_timestamp,
    json_path,
    related_link_url,
    names,
    null_if_missing,
    related_id,
)


def _display_name(first_name: str, last_name: str) -> str:
    """Build a SQL expression for the title-cased display name.

    Exact for every letter whose title case equals its single-character upper case.
    """
    full_name = f"if({first_name} <> '' AND {last_name} <> '', {first_name} || ' ' || {last_name}, coalesce({last_name}, ''))"
    tokens = rf"regexp_extract_all(replace({full_name}, '  ', ' '), '(?s)[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.')"
    return f"array_to_string(list_transform({tokens}, lambda p: upper(p[1]) || lower(p[2:])), '')"


def _blank_if_falsy(name: str) -> str:
    json_type = f"json_type(record, {json_path(f'attributes.{name}')})"
    value = attribute(name)
    is_falsy_literal = (
        f"{value} IN ('false', '[]', '{{}}') OR try_cast({value} AS DOUBLE) = 0"
    )
    is_falsy = f"{json_type} <> 'VARCHAR' AND ({is_falsy_literal})"
    return f"if({is_falsy}, '', coalesce({value}, '')) AS {name.replace('-', '_')}"


def _join_link_response(relationship: str) -> str:
    return f"""
        (SELECT source, id AS job_application_id, {related_link_url(relationship)} AS url,
                {parse_timestamp(attribute("created-at"))} AS created,
                {related_id(relationship)} AS named_id
         FROM {APPLICATION_RECORDS} {qualify_first_row("source, id", LAST_FETCHED_ORDER)})
        LEFT JOIN {LINK_RESPONSE_RECORDS} USING (source, url)"""


RECENT_APPLICATIONS = f"""
    SELECT source, job_application_id, id AS candidate_id,
           {_display_name(attribute("first-name"), attribute("last-name"))} AS candidate_name
    FROM {_join_link_response("candidate")} WHERE created >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""

APPLICATION_JOBS = f"""
    SELECT source, job_application_id, id AS job_id, {attribute("title")} AS job_title,
           {attribute("human-status")} AS job_human_status,
           {attribute("created-at")} AS job_created_at
    FROM {_join_link_response("job")}"""

APPLICATION_CANDIDATES = f"""
    SELECT source, job_application_id, id AS candidate_id, {attribute("first-name")} AS first_name,
           {attribute("last-name")} AS last_name, {attribute("tags")} AS tags,
           (id <> named_id) IS TRUE AS reassigned
    FROM {_join_link_response("candidate")}"""

BLANKED_ATTRIBUTES = f"""
    SELECT page_id, position, source, id, {_blank_if_falsy("created-at")},
           {_blank_if_falsy("updated-at")}, {_blank_if_falsy("rejected-at")},
           {_blank_if_falsy("changed-stage-at")}, {_blank_if_falsy("referring-site")}
    FROM {APPLICATION_RECORDS}"""

CANDIDATE_NAMES = f"""
    SELECT source, id,
           {_display_name(null_if_missing("first_name"), null_if_missing("last_name"))} AS candidate_name
    FROM {CANDIDATES}"""

APPLICATION_PERIODS = f"""
    WITH versions AS (
        SELECT source, id, updated AS valid_from, {related_id("stage")} AS stage_id,
               {parse_timestamp(attribute("rejected-at"))} IS NOT NULL AS rejected
        FROM {APPLICATION_RECORDS} WHERE updated IS NOT NULL
        {qualify_first_row("source, id, updated", LAST_FETCHED_ORDER)}),
    starts AS (
        FROM versions WINDOW life AS (PARTITION BY source, id ORDER BY valid_from)
        QUALIFY lag(rejected) OVER life IS DISTINCT FROM rejected
             OR lag(stage_id) OVER life IS DISTINCT FROM stage_id)
    SELECT source, id, valid_from,
           lead(valid_from) OVER (PARTITION BY source, id ORDER BY valid_from) AS valid_to,
           stage_id, rejected
    FROM starts"""

WIDE_APPLICATIONS = f"""
    WITH moves AS (
        FROM {ACTIVITIES} WHERE code = 'stage' AND {null_if_missing("candidate_id")} IS NOT NULL
        {qualify_first_row("source, candidate_id", "id::BIGINT DESC")})
    SELECT source, id, {null_if_missing("COLUMNS(* EXCLUDE (source, id))")}
    FROM (
        SELECT a.source, a.id, a.country, a.created_at, a.referring_site, a.candidate_id,
               c.first_name, c.last_name, c.tags AS candidate_tags, a.job_id, j.title AS job_title,
               j.human_status AS job_human_status, j.created_at AS job_created_at,
               d.name AS department_name, o.name AS role_name, l.name AS location_name,
               u.name AS user_name, s.name AS stage_name, s.stage_type, r.name AS reject_reason,
               v.name AS stage_change_user
        FROM {APPLICATIONS} a
        LEFT JOIN {CANDIDATES} c ON c.source = a.source AND c.id = a.candidate_id
        LEFT JOIN {JOBS} j ON j.source = a.source AND j.id = a.job_id
        LEFT JOIN {STAGES} s ON s.source = a.source AND s.id = a.stage_id
        LEFT JOIN {names("department")} d ON d.source = a.source AND d.id = j.department_id
        LEFT JOIN {names("roles")} o ON o.source = a.source AND o.id = j.role_id
        LEFT JOIN {names("location")} l ON l.source = a.source AND l.id = j.location_id
        LEFT JOIN {names("users")} u ON u.source = a.source AND u.id = j.user_id
        LEFT JOIN {names("reject_reasons")} r ON r.source = a.source AND r.id = a.reject_reason_id
        LEFT JOIN moves m ON m.source = a.source AND m.candidate_id = a.candidate_id
        LEFT JOIN {names("users")} v ON v.source = a.source AND v.id = m.user_id)"""
