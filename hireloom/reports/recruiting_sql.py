"""DuckDB SQL equivalents of the reports in :mod:`hireloom.reports.recruiting`."""

from hireloom.sql_parts import (
    APPLICATIONS,
    JOBS,
    LAST_FETCHED_ORDER,
    STAGES,
    attribute,
    qualify_first_row,
    parse_timestamp,
    names,
    null_if_missing,
    records,
    tally,
    truncate_to_utc_date,
)

ENRICHED_APPLICATIONS = f"""(
    SELECT a.source, a.job_id, a.reject_reason_id, a.referring_site,
           {parse_timestamp("a.created_at")} AS created, {parse_timestamp("a.changed_stage_at")} AS moved,
           {parse_timestamp("a.rejected_at")} IS NOT NULL AS is_rejected, j.human_status,
           {null_if_missing("j.department_id")} AS department_id, {null_if_missing("j.user_id")} AS user_id,
           {null_if_missing("s.stage_type")} AS stage_type
    FROM {APPLICATIONS} a
    LEFT JOIN {JOBS} j ON j.source = a.source AND j.id = a.job_id
    LEFT JOIN {STAGES} s ON s.source = a.source AND s.id = a.stage_id)"""

FUNNEL = f"""
    SELECT f.source, department_id, stage_type, d.name AS department_name, applications, rejected,
           applications / sum(applications) OVER (PARTITION BY f.source, department_id) AS share
    FROM (SELECT source, department_id, stage_type, count(*) AS applications,
                 {tally("is_rejected")} AS rejected
          FROM {ENRICHED_APPLICATIONS} GROUP BY ALL) f
    LEFT JOIN {names("department")} d ON d.source = f.source AND d.id = f.department_id"""

STAGE_TRANSITIONS = f"""
    WITH entries AS (
        SELECT source, url, id, {attribute("code")} AS code, {attribute("job-id")} AS job,
               {attribute("stage-type")} AS to_stage,
               epoch_ms({parse_timestamp(attribute("created-at"))}) AS entered
        FROM {records("activity_pages")} {qualify_first_row("source, url, id", LAST_FETCHED_ORDER)}),
    moves AS (
        SELECT source, lag(to_stage) OVER path AS from_stage, to_stage,
               entered - lag(entered) OVER path AS took
        FROM entries WHERE code = 'stage' AND job IS NOT NULL AND to_stage IS NOT NULL
        WINDOW path AS (PARTITION BY source, url, job ORDER BY id::BIGINT))
    SELECT source, from_stage, to_stage, count(*) AS moves, {tally("took >= 0")} AS timed_moves,
           avg(took) FILTER (WHERE took >= 0) / 86400000 AS mean_days
    FROM moves WHERE from_stage IS NOT NULL GROUP BY ALL"""

TOP_REJECT_REASONS = f"""
    SELECT c.source, job_id, reject_reason_id, r.name AS reason, rejections,
           rank() OVER (PARTITION BY c.source, job_id ORDER BY rejections DESC)::INTEGER
           AS reason_rank,
           rejections / sum(rejections) OVER (PARTITION BY c.source, job_id) AS share
    FROM (SELECT source, job_id, reject_reason_id, count(*) AS rejections FROM {APPLICATIONS}
          WHERE {parse_timestamp("rejected_at")} IS NOT NULL AND {null_if_missing("job_id")} IS NOT NULL
            AND {null_if_missing("reject_reason_id")} IS NOT NULL
          GROUP BY ALL) c
    LEFT JOIN {names("reject_reasons")} r ON r.source = c.source AND r.id = c.reject_reason_id
    QUALIFY reason_rank <= 3"""

RECRUITER_BACKLOG = f"""
    SELECT a.source, user_id, u.name AS user_name, count(*) AS open_applications,
           count(DISTINCT job_id) AS jobs,
           {tally("coalesce(moved, created) < TIMESTAMPTZ '2024-08-31 00:00:00+00'")} AS overdue,
           min(coalesce(moved, created)) AS waiting_since
    FROM {ENRICHED_APPLICATIONS} a
    LEFT JOIN {names("users")} u ON u.source = a.source AND u.id = a.user_id
    WHERE NOT is_rejected AND human_status = 'published' AND stage_type IS DISTINCT FROM 'hired'
    GROUP BY ALL"""

TIME_TO_HIRE = f"""
    SELECT country, {truncate_to_utc_date("quarter", "moved")} AS quarter_start, count(*) AS hires,
           avg(took) / 86400000 AS mean_days, median(took::DOUBLE) / 86400000 AS median_days
    FROM (SELECT *, epoch_ms(moved) - epoch_ms(created) AS took FROM {ENRICHED_APPLICATIONS})
    LEFT JOIN cfg_sources USING (source)
    WHERE stage_type = 'hired' AND NOT is_rejected AND took >= 0 GROUP BY ALL"""

DAILY_OPEN_APPLICATIONS = f"""
    WITH dated AS (
        SELECT a.source, {truncate_to_utc_date("day", parse_timestamp("a.created_at"))} AS opens,
               {truncate_to_utc_date("day", parse_timestamp("a.rejected_at"))} AS refusal,
               if(s.stage_type = 'hired', {truncate_to_utc_date("day", parse_timestamp("changed_stage_at"))}, NULL)
               AS hire
        FROM {APPLICATIONS} a LEFT JOIN {STAGES} s ON a.source = s.source AND a.stage_id = s.id),
    lives AS (
        SELECT *, if(coalesce(refusal, hire) < opens, opens, coalesce(refusal, hire)) AS closes
        FROM dated WHERE opens IS NOT NULL),
    calendar AS (
        SELECT source, unnest(generate_series(min(opens), max(coalesce(closes, opens)),
                                              INTERVAL 1 DAY))::DATE AS day
        FROM lives GROUP BY source)
    SELECT source, day, {tally("opens = day")} AS opened,
           {tally("closes = day AND refusal IS NOT NULL")} AS rejected,
           {tally("closes = day AND refusal IS NULL")} AS hired,
           {tally("opens <= day AND (closes <= day) IS NOT TRUE")} AS open_applications
    FROM calendar JOIN lives USING (source) GROUP BY ALL"""
