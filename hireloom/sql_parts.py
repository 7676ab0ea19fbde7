"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a single DuckDB query over the input tables.
They are reference implementations for the tests: written for clarity, and sharing no logic with
the Spark code.
"""

from __future__ import annotations

DEFAULT_WATERMARK = "TIMESTAMPTZ '2020-01-01 00:00:00+00'"
RUN_TIMESTAMP = "'2024-11-12 06:00:00.000'"
ACTIVE = "(SELECT source, country, sort_order FROM cfg_sources WHERE isactive = 'Y')"
LAST_FETCHED_ORDER = "fetched_at DESC, page_id DESC, position DESC"
IS_TRANSIENT = "(status IS NULL OR status = 429 OR status BETWEEN 500 AND 599)"

FACT_TARGETS = {
    "job": "wh_jobs",
    "job_application": "wh_applications",
    "candidate": "wh_candidates",
}
CHILD_TARGETS = {"stages": "wh_stages", "activities": "wh_activities"}


def parse_timestamp(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)"
    )
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def null_if_missing(expr: str) -> str:
    return f"if({expr} NOT IN ('', 'None', 'nan'), {expr}, NULL)"


def normalize_text(expr: str) -> str:
    return f"lower(trim({null_if_missing(expr)}, ' '))"


def truncate_to_utc_date(unit: str, timestamp: str) -> str:
    return f"date_trunc('{unit}', timezone('UTC', {timestamp}))::DATE"


def tally(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def json_path(path: str) -> str:
    return "'$." + ".".join(f'"{name}"' for name in path.split(".")) + "'"


def field(path: str) -> str:
    """Build SQL that extracts the string at a dotted path from the ``record`` column."""
    return f"json_extract_string(record, {json_path(path)})"


def attribute(name: str) -> str:
    return field(f"attributes.{name}")


def related_id(name: str) -> str:
    return field(f"relationships.{name}.data.id")


def related_link_url(name: str) -> str:
    return field(f"relationships.{name}.links.related")


def qualify_first_row(partition_by: str, order_by: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def opened(table: str) -> str:
    """Select responses with their parsed ``doc``, validity flag ``sound`` and ``page_count``."""
    return f"""(
        SELECT *, '{table}' AS landed_in,
               coalesce(json_type(doc, '$.data') IN ('ARRAY', 'OBJECT'), false) AS sound,
               try_cast(json_extract_string(doc, '$.meta."page-count"') AS INTEGER) AS page_count
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM {table}))"""


def records(table: str) -> str:
    """Unnest responses into one row per ``record``, with its ``id`` and ``updated`` timestamp."""
    return f"""(
        SELECT *, {field("id")} AS id, {parse_timestamp(attribute("updated-at"))} AS updated
        FROM (SELECT * EXCLUDE (items), unnest(items) AS record,
                     generate_subscripts(items, 1)::INTEGER AS position
              FROM (SELECT * EXCLUDE (body, doc),
                           if(json_type(doc, '$.data') = 'ARRAY', json_extract(doc, '$.data[*]'),
                              [json_extract(doc, '$.data')]) AS items
                    FROM {opened(table)} WHERE sound)))"""


def current(relation: str, key: str = "source, id", dated: bool = True) -> str:
    """Select the latest row per key, breaking ties by greatest column values with nulls lowest."""
    recency_order = (
        f"{parse_timestamp('updated_at')} DESC NULLS LAST, " if dated else ""
    )
    tiebreaker = "list_transform(list_value(*COLUMNS(*)), lambda cell: coalesce('1' || cell, '0'))"
    return f"""(
        SELECT * EXCLUDE (cells) FROM (SELECT *, {tiebreaker} AS cells FROM {relation})
        {qualify_first_row(key, recency_order + "cells DESC")})"""


def build_upsert_sql(target: str, changes: str, key: str = "source, id") -> str:
    """Build an upsert query: each change replaces every target row with its key, or is inserted."""
    return f"""
        SELECT t.* FROM {target} t ANTI JOIN {changes} USING ({key})
        UNION ALL BY NAME
        SELECT c.* FROM {changes} c LEFT JOIN {target} USING ({key})"""


def build_scan_summary_sql(table: str) -> str:
    """Summarize a table of pages as one row per scan, with its expected and missing pages."""
    return f"""(
        SELECT *, expected_pages IS NOT NULL AND len(missing_pages) = 0 AS complete
        FROM (SELECT *, list_filter(generate_series(1, coalesce(expected_pages, 0)),
                                    lambda n: NOT list_contains(pages, n))::INTEGER[]
                        AS missing_pages
              FROM (SELECT source, entity, scan_id, max((fetched_at, page_id)) AS last_fetch,
                           list(page) FILTER (WHERE sound) AS pages,
                           first(coalesce(page_count, 1) ORDER BY fetched_at, page_id)
                               FILTER (WHERE sound) AS expected_pages
                    FROM {opened(table)} GROUP BY ALL)))"""


def _union_targets_sql(targets: dict[str, str], updated_expr: str) -> str:
    selects = (
        f"SELECT '{entity}' AS entity, source, id, {updated_expr} AS updated FROM {table}"
        for entity, table in targets.items()
    )
    return f"({' UNION ALL '.join(selects)})"


STORED_FACTS = _union_targets_sql(FACT_TARGETS, parse_timestamp("updated_at"))
STORED_KEYS = f"""(
    FROM {STORED_FACTS} UNION ALL FROM {_union_targets_sql(CHILD_TARGETS, "NULL::TIMESTAMPTZ")}
    UNION ALL SELECT entity, source, id, NULL FROM wh_dimensions)"""

SOURCE_WATERMARKS = f"""(
    SELECT source, entity, country, sort_order, max(updated) AS mark,
           coalesce(max(updated), {DEFAULT_WATERMARK}) AS read_from,
           count(id) - count(updated) AS undated_rows
    FROM (SELECT *, unnest({list(FACT_TARGETS)}) AS entity FROM {ACTIVE})
    LEFT JOIN {STORED_FACTS} USING (source, entity)
    GROUP BY ALL)"""

FACT_RECORDS = records("fact_pages")
LISTED_RECORDS = f"(FROM {records('dim_pages')} UNION ALL FROM {FACT_RECORDS})"
APPLICATION_RECORDS = f"(FROM {FACT_RECORDS} WHERE entity = 'job_application')"
IN_FEED = f"(entity <> 'job' OR {attribute('feed')} IN ('public', 'internal'))"

LINK_RESPONSE_RECORDS = f"""(
    FROM {records("link_responses")}
    SEMI JOIN (FROM {opened("link_responses")} WHERE sound AND status = 200
               {qualify_first_row("source, url", "fetched_at DESC, response_id DESC")})
    USING (response_id))"""

APPLICATIONS = current("wh_applications")
CANDIDATES = current("wh_candidates")
JOBS = current("wh_jobs")
STAGES = current("wh_stages", dated=False)
ACTIVITIES = current("wh_activities", dated=False)
DIMENSIONS = current("wh_dimensions", "source, entity, id", dated=False)

APPLICATION_COLUMNS = """
    id, source, created_at, updated_at, rejected_at, changed_stage_at, referring_site,
    candidate_id, job_id, stage_id, reject_reason_id, reject_reason_type, country, creation_dtm"""


def names(entity: str) -> str:
    """Select the ``name`` of each current row in the given dimension."""
    return f"""(
        SELECT source, id, {null_if_missing("name")} AS name FROM {DIMENSIONS} WHERE entity = '{entity}')"""


def staged(entity: str, columns: str = "*") -> str:
    return f"(SELECT {columns} FROM staged_rows WHERE entity = '{entity}')"
