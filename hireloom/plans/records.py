"""Jobs that parse landed API responses into record tables without modifying the targets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    inline,
    lit,
    try_variant_get,
)

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    APPLICATION,
    CANDIDATE,
    attributes,
    related_id_fields,
    related_link_fields,
)
from hireloom.functions.leaves import leaf_values
from hireloom.functions.text import number
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import lookup
from hireloom.operators.marks import LISTING_KEY
from hireloom.operators.ordering import add_row_numbers
from hireloom.operators.versions import deduplicate_by_order
from hireloom.plans.changes import read_active_pages, get_latest_stage_changes
from hireloom.sources.folder import LISTING_TABLES, PAGE_TABLES, DataFolder
from hireloom.sources.links import LINK_KEY, replay_attempts
from hireloom.sources.pages import (
    FETCH_ORDER,
    PAGE_ORDER,
    SCAN_KEY,
    explode_records,
    parse_replies,
    read_leaves,
    read_records,
    read_relationships,
)
from hireloom.storage.scratch import cached, materialize
from hireloom.storage.warehouse import open_folders

# Default number of pages to preview per scan.
PREVIEW_PAGES = 9

_RECORD_MEMBERS = {
    "record_type": "type",
    "links": "links",
    "attributes": "attributes",
    "relationships": "relationships",
}


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record from the valid pages of all nine listings, including duplicates."""
    pages = DataFolder(spark, data_dir).all_landed(LISTING_TABLES)
    records = read_records(pages, {"record_type": "type"} | attributes("updated_at"))
    return records.select(
        "landed_in",
        "page_id",
        "position",
        "source",
        "entity",
        "page",
        "page_count",
        "id",
        "record_type",
        "updated_at",
    )


def tolerant_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the records from valid pages, then quarantine and return the invalid pages.

    A rejected page is ``recovered`` if its scan has a valid page with the same page number.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    pages = data.all_landed(PAGE_TABLES)
    # A separate validation pass is cheaper than materializing all parsed records.
    validated = parse_replies(pages).selectExpr(
        "* EXCEPT (body, records)", "if(reason IS NULL, NULL, body) AS body"
    )
    records = read_records(pages, _RECORD_MEMBERS)
    store_records = partial(warehouse.table("records").replace, records)
    page_results, _ = run_concurrently(
        spark, [partial(materialize, validated), store_records]
    )
    warehouse.reject(page_results)

    page_key = ["landed_in", *SCAN_KEY, "page"]
    valid_pages = (
        page_results.where("reason IS NULL")
        .select(page_key)
        .distinct()
        .withColumn("found", lit(True))
    )
    return lookup(
        page_results.where("reason IS NOT NULL"), valid_pages, page_key
    ).selectExpr(
        "landed_in",
        "page_id",
        "source",
        "entity",
        "page",
        "reason",
        "found IS NOT NULL AS recovered",
    )


def link_fetch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve each distinct link from its recorded responses and store the outcome."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    return warehouse.table("link_outcomes").replace(
        replay_attempts(data.read("link_responses"))
    )


def page_limit(
    spark: SparkSession, data_dir: str, max_pages: int = PREVIEW_PAGES
) -> DataFrame:
    """Preview the first pages of each application scan, using each page's latest valid fetch."""
    fields = attributes("created_at")
    pages = DataFolder(spark, data_dir).pages(APPLICATION)
    first_pages = pages.where(col("page").between(1, max_pages))
    valid_pages = parse_replies(first_pages, fields).where("reason IS NULL")
    page_key = ["source", "scan_id", "page"]
    latest = deduplicate_by_order(
        valid_pages.select(*page_key, *PAGE_ORDER, "records"), page_key, PAGE_ORDER
    )
    return explode_records(latest, fields).select(*page_key, "position", "id", *fields)


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten fact records of any schema into one row per JSON leaf, with its dotted path."""
    records = read_leaves(DataFolder(spark, data_dir).landed("fact_pages"), leaf_values)
    leaves = records.selectExpr(
        "page_id", "position", "entity", "explode(leaves) AS (path, value)"
    )
    return leaves.select("page_id", "position", "path", "entity", "value")


def relationship_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct to-one and to-many foreign keys across all versions of listed records."""
    records = read_relationships(DataFolder(spark, data_dir).all_landed(LISTING_TABLES))
    record_key = (*LISTING_KEY, "id")
    reference_schema = "struct<type: string, id: string>"
    relationships = records.selectExpr(
        *record_key, "explode(members) AS (relationship, member)"
    )
    related = coalesce(
        try_variant_get("member", "$.data", f"array<{reference_schema}>"),
        array(try_variant_get("member", "$.data", reference_schema)),
    )
    foreign_keys = inline(related).alias("related_type", "related_id")
    return (
        relationships.select(*record_key, "relationship", foreign_keys)
        .where("related_id IS NOT NULL")
        .distinct()
    )


def activity_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last fetched version of every activity from each candidate's activities link."""
    data = DataFolder(spark, data_dir)
    candidate_links = (
        read_records(data.pages(CANDIDATE), related_link_fields("activities"))
        .select(
            "source",
            col("activities_link").alias("url"),
            number("id").alias("candidate_id"),
        )
        .distinct()
    )
    fields = attributes("code", "created_at") | related_id_fields("user")
    activities = read_records(data.landed("activity_pages"), fields).select(
        *LINK_KEY, number("id").alias("activity_id"), *fields, *FETCH_ORDER
    )
    key = ["source", "candidate_id", "activity_id"]
    latest = deduplicate_by_order(
        lookup(activities, candidate_links, LINK_KEY, "inner").drop("url"),
        key,
        FETCH_ORDER,
    )
    return latest.select(
        *key, "code", parse_timestamp("created_at").alias("created_at"), "user_id"
    )


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stage change, with its job and user, per candidate of an active source."""
    data = DataFolder(spark, data_dir)
    candidates = read_records(
        read_active_pages(data, CANDIDATE), related_link_fields("activities")
    )
    fields = attributes(
        "code", "job_id", "stage_type", "created_at"
    ) | related_id_fields("user")
    activities = read_records(data.landed("activity_pages"), fields)
    return get_latest_stage_changes(candidates, activities, fields).select(
        "source",
        number("candidate_id").alias("candidate_id"),
        number("id").alias("activity_id"),
        "job_id",
        "stage_type",
        "user_id",
        parse_timestamp("created_at").alias("created_at"),
    )


def updated_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to landed records by ``updated_at``, per source and entity.

    Null timestamps sort last. Ties are broken by numeric id, then by fetch order.
    """
    pages = DataFolder(spark, data_dir).landed("fact_pages")
    records = read_records(pages, attributes("updated_at")).select(
        *FETCH_ORDER,
        *LISTING_KEY,
        "id",
        parse_timestamp("updated_at").alias("updated_at"),
    )
    order = [asc_nulls_last("updated_at"), expr("try_cast(id AS bigint)"), *FETCH_ORDER]
    with cached(records):
        numbered = add_row_numbers(records, LISTING_KEY, order)
    return numbered.selectExpr(
        "page_id", "position", *LISTING_KEY, "id", "updated_at", "row_number AS seq"
    )
