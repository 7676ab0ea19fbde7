"""Reports with one row per application, or per validity period in an application's history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    CANDIDATE,
    IS_STAGE_CHANGE,
    JOB,
    MERGE_KEY,
    attributes,
    related_id_fields,
    related_link_fields,
)
from hireloom.functions.json_values import blank_if_falsy
from hireloom.functions.text import clean_name, full_name, number, present
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import lookup
from hireloom.operators.ordering import sort_within_groups
from hireloom.operators.versions import deduplicate_by_order
from hireloom.reports.lookups import read_lookup, enrich, is_rejected
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import join_link_records
from hireloom.sources.pages import (
    FETCH_ORDER,
    parse_replies,
    read_records,
    read_records_with_rejects,
)
from hireloom.storage.scratch import cached
from hireloom.storage.warehouse import Warehouse, open_folders, open_warehouse

# The earliest creation time that the application report covers, and the attributes it reads.
REPORT_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
REPORTED_ATTRIBUTES = (
    "created-at",
    "updated-at",
    "rejected-at",
    "changed-stage-at",
    "referring-site",
)

WIDE_COLUMNS = (
    "source",
    "id",
    "country",
    "created_at",
    "referring_site",
    "candidate_id",
    "first_name",
    "last_name",
    "candidate_tags",
    "job_id",
    "job_title",
    "job_human_status",
    "job_created_at",
    "department_name",
    "role_name",
    "location_name",
    "user_name",
    "stage_name",
    "stage_type",
    "reject_reason",
    "stage_change_user",
)


def application_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = REPORT_START,
) -> DataFrame:
    """Write and return recent applications with their candidate's id and cleaned name.

    The report reads only landed API responses, so it does not require a sync.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    table = warehouse.table("application_report")
    fields = attributes("created_at") | related_link_fields("candidate")
    response_fields = {"candidate_id": "id"} | attributes("first_name", "last_name")
    display_name = clean_name(full_name(col("first_name"), col("last_name"))).alias(
        "candidate-name"
    )
    with cached(read_records_with_rejects(data.pages(APPLICATION), fields)) as scan_df:
        recent_df = _get_last_fetched(scan_df, fields).where(
            parse_timestamp("created_at") >= since
        )
        joined_df = join_link_records(
            recent_df, "candidate_link", data.landed("link_responses"), response_fields
        )
        report_df = joined_df.select(
            "source", "job_application_id", "candidate_id", display_name
        )
        run_concurrently(
            spark,
            [partial(table.replace, report_df), partial(warehouse.reject, scan_df)],
        )
    return table.read().withColumnRenamed("candidate-name", "candidate_name")


def job_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each landed application to the job its link resolves to."""
    data = DataFolder(spark, data_dir)
    fields = related_link_fields("job")
    job_fields = {"id": "id"} | attributes("title", "human_status", "created_at")
    response_fields = {f"job_{column}": path for column, path in job_fields.items()}
    applications_df = _get_last_fetched(
        read_records(data.pages(APPLICATION), fields), fields
    )
    joined_df = join_link_records(
        applications_df, "job_link", data.landed("link_responses"), response_fields
    )
    return joined_df.drop("job_link")


def candidate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each landed application to the candidate its link resolves to.

    ``reassigned`` is true when the linked candidate differs from the candidate id on the
    application, which happens when profiles are merged between the two requests.
    """
    data = DataFolder(spark, data_dir)
    fields = related_link_fields("candidate") | {
        "named_id": "relationships.candidate.data.id"
    }
    response_fields = {"candidate_id": "id"} | attributes(
        "first_name", "last_name", "tags"
    )
    applications_df = _get_last_fetched(
        read_records(data.pages(APPLICATION), fields), fields
    )
    joined_df = join_link_records(
        applications_df,
        "candidate_link",
        data.landed("link_responses"),
        response_fields,
    )
    is_reassigned = expr("coalesce(candidate_id <> named_id, false)")
    return joined_df.withColumn("reassigned", is_reassigned).drop(*fields)


def _get_last_fetched(records_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    versions_df = records_df.where("id IS NOT NULL").select(
        *MERGE_KEY, *fields, *FETCH_ORDER
    )
    latest_df = deduplicate_by_order(versions_df, MERGE_KEY, FETCH_ORDER)
    return latest_df.selectExpr("source", "id AS job_application_id", *fields)


def falsy_to_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed application's reported attributes, replacing falsy values with ``''``."""
    pages_df = DataFolder(spark, data_dir).pages(APPLICATION)
    # Parse the attributes as a standalone response, keeping the raw JSON to check each value's type.
    responses_df = read_records(pages_df, {"attributes": "attributes"}).selectExpr(
        "* EXCEPT (page_count)", """concat('{"data":', attributes, '}') AS body"""
    )
    fields = {name: name for name in REPORTED_ATTRIBUTES}
    parsed_df = parse_replies(responses_df, fields, expect_lists=False)
    first_record = get("records", 0)
    attribute_columns = [
        blank_if_falsy(first_record[name], "attributes", name).alias(
            name.replace("-", "_")
        )
        for name in REPORTED_ATTRIBUTES
    ]
    return parsed_df.select("page_id", "position", *MERGE_KEY, *attribute_columns)


def candidate_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each warehouse candidate's display name, formatted as in :func:`application_report`."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    candidates_df = warehouse.current(CANDIDATE, "first_name", "last_name")
    display_name = clean_name(full_name(present("first_name"), present("last_name")))
    return candidates_df.select(*MERGE_KEY, display_name.alias("candidate_name"))


def application_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each application's stage and rejection status.

    The target holds only the latest version, so validity periods are built from all landed
    versions, ordered by update time regardless of arrival time.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    fields = attributes("updated_at", "rejected_at") | related_id_fields("stage")
    records_df = read_records(data.pages(APPLICATION), fields).select(
        *MERGE_KEY,
        parse_timestamp("updated_at").alias("valid_from"),
        "stage_id",
        is_rejected().alias("rejected"),
        *FETCH_ORDER,
    )
    timestamped_df = records_df.where("valid_from IS NOT NULL")
    versions_df = deduplicate_by_order(
        timestamped_df, [*MERGE_KEY, "valid_from"], FETCH_ORDER
    ).drop(*FETCH_ORDER)
    history_df = (
        sort_within_groups(versions_df, MERGE_KEY, ["valid_from"])
        .with_previous("before", "stage_id", "rejected")
        .where("before IS DISTINCT FROM struct(stage_id, rejected)")
        .with_next("after", "valid_from")
        .rows.selectExpr(
            *MERGE_KEY,
            "valid_from",
            "after.valid_from AS valid_to",
            "stage_id",
            "rejected",
        )
    )
    return warehouse.table("application_history").replace(history_df)


def application_wide_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write denormalized applications with candidate, job and stage details and dimension names.

    Dimensions are joined to jobs and candidates first, so the applications need only four joins.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    foreign_keys = ("candidate_id", "job_id", "stage_id", "reject_reason_id")
    df = read_lookup(
        warehouse, APPLICATION, "country", "created_at", "referring_site", *foreign_keys
    )
    df = enrich(df, warehouse, "reject_reason_id", reject_reason="name")
    df = enrich(df, warehouse, "stage_id", "stage_type", stage_name="name")
    df = lookup(df, _get_candidate_details(warehouse), ["source", "candidate_id"])
    df = lookup(df, _get_job_details(warehouse), ["source", "job_id"])
    return warehouse.table("application_wide_report").replace(
        df.selectExpr(*WIDE_COLUMNS)
    )


def _get_job_details(warehouse: Warehouse) -> DataFrame:
    dimensions = ("department", "role", "location", "user")
    aliases = {
        f"job_{column}": column for column in ("title", "human_status", "created_at")
    }
    jobs_df = read_lookup(
        warehouse, JOB, *(f"{dimension}_id" for dimension in dimensions), **aliases
    )
    for dimension in dimensions:
        jobs_df = enrich(
            jobs_df, warehouse, f"{dimension}_id", **{f"{dimension}_name": "name"}
        )
    return jobs_df.withColumnRenamed("id", "job_id")


def _get_candidate_details(warehouse: Warehouse) -> DataFrame:
    """Return each candidate's name and tags, and the user who last changed their stage.

    Uses a full outer join because activities may reference candidates missing from the target.
    """
    candidate_key = ["source", "candidate_id"]
    stage_changes_df = warehouse.current(
        ACTIVITY, "candidate_id", "user_id", "code"
    ).where(IS_STAGE_CHANGE)
    latest_df = deduplicate_by_order(
        stage_changes_df, candidate_key, [number("id")]
    ).select(*candidate_key, "user_id")
    changed_by_df = enrich(
        latest_df, warehouse, "user_id", stage_change_user="name"
    ).drop("user_id")
    candidates_df = read_lookup(
        warehouse, CANDIDATE, "first_name", "last_name", candidate_tags="tags"
    )
    return candidates_df.withColumnRenamed("id", "candidate_id").join(
        changed_by_df, candidate_key, "full"
    )
