"""DuckDB SQL equivalents of the jobs in :mod:`hireloom.plans.staging`."""

from hireloom.plans.loads_sql import ACTIVITY_ROW, APPLICATION_ROW, JOB_ROW
from hireloom.plans.records_sql import leaves
from hireloom.sql_parts import (
    ACTIVE,
    APPLICATION_RECORDS,
    FACT_RECORDS,
    LAST_FETCHED_ORDER,
    LISTED_RECORDS,
    SOURCE_WATERMARKS,
    attribute,
    qualify_first_row,
    parse_timestamp,
    related_link_url,
    records,
    staged,
    tally,
)

_ACTIVITY_COLUMNS = (
    "id, source, created_at, candidate_id, user_id, code, country, creation_dtm"
)


def _parse_bigint(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]+'), try_cast({expr} AS BIGINT), NULL)"


CHANGED_APPLICATION_VERSIONS = f"""
    SELECT DISTINCT {APPLICATION_ROW}
    FROM {APPLICATION_RECORDS} JOIN {SOURCE_WATERMARKS} USING (source, entity) WHERE updated >= read_from"""

TRUNCATED_STAGING = """
    SELECT entity, source, count(*) AS rows_before, 0::BIGINT AS rows_after
    FROM staged_rows GROUP BY entity, source"""

STAGED_JOBS = f"""
    SELECT id, source, created_at, updated_at, title, human_status, feed, department_id,
           location_id, role_id, user_id, internal_url, country, creation_dtm
    FROM {staged("job")}"""

APPENDED_JOBS = f"""
    {STAGED_JOBS}
    UNION ALL
    SELECT DISTINCT {JOB_ROW}
    FROM {FACT_RECORDS} JOIN {ACTIVE} USING (source) WHERE entity = 'job'"""

OVERWRITTEN_ACTIVITIES = f"""
    WITH batches AS (
        SELECT run_no, {ACTIVITY_ROW}
        FROM (SELECT run_no, source, country, id AS candidate_id, {related_link_url("activities")} AS url
              FROM {FACT_RECORDS} JOIN {ACTIVE} USING (source) WHERE entity = 'candidate')
        JOIN {records("activity_pages")} USING (run_no, source, url)
        WHERE {attribute("code")} = 'stage'
        {qualify_first_row("run_no, source, candidate_id", f"id::BIGINT DESC, {LAST_FETCHED_ORDER}")})
    SELECT {_ACTIVITY_COLUMNS} FROM batches QUALIFY run_no = max(run_no) OVER (PARTITION BY source)
    UNION ALL
    FROM {staged("activities", _ACTIVITY_COLUMNS)} ANTI JOIN batches USING (source)"""

DUPLICATE_COUNTS = f"""
    SELECT entity, source, sum(copies)::BIGINT AS all_rows, sum(versions)::BIGINT AS distinct_rows,
           count(*) AS ids, {tally("versions > 1")} AS conflicting_ids
    FROM (SELECT entity, source, id, sum(n) AS copies, count(*) AS versions
          FROM (SELECT *, count(*) AS n FROM staged_rows GROUP BY ALL) GROUP BY ALL)
    GROUP BY ALL"""

TYPED_APPLICATIONS = f"""
    SELECT id, source, {_parse_bigint("candidate_id")} AS applicant_no, {_parse_bigint("job_id")} AS posting_no,
           {parse_timestamp("created_at")} AS applied_at, {parse_timestamp("updated_at")} AS touched_at
    FROM {staged("job_application")}"""

PATCHED_PATHS = f"""
    WITH listed (entity, path) AS (VALUES
        ('candidate', 'relationships.user.data'),
        ('job', 'links.careersite-job-internal-url'),
        ('job', 'relationships.department.data.id'),
        ('job', 'relationships.location.data.id'),
        ('job', 'relationships.role.data'),
        ('job', 'relationships.role.data.id'),
        ('job', 'relationships.role.data.type'),
        ('job_application', 'relationships.reject-reason.data.id'),
        ('job_application', 'relationships.reject-reason.data.type'),
        ('users', 'relationships.department.data.id')),
    cells AS (
        SELECT *, count(node) OVER (PARTITION BY landed_in, source, entity, scan_id, path) > 0
                  AS in_batch
        FROM {LISTED_RECORDS} JOIN listed USING (entity)
        LEFT JOIN (SELECT landed_in, page_id, position, path, node FROM {leaves(LISTED_RECORDS)})
        USING (landed_in, page_id, position, path))
    SELECT landed_in, page_id, position, path, entity,
           CASE WHEN path = 'relationships.reject-reason.data.type' THEN if(in_batch, '', NULL)
                WHEN in_batch THEN json_extract_string(node, '$') ELSE '' END AS value
    FROM cells"""
