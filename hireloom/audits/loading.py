"""Audits of a load's inputs and their completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from hireloom.entities import ACTIVITY, FACTS, attributes
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import lookup, union_by_name
from hireloom.operators.marks import (
    LISTING_KEY,
    in_feed,
    is_in_load_window,
    compute_watermarks,
)
from hireloom.operators.scans import summarize_scans
from hireloom.operators.sizing import broadcast_if_small
from hireloom.sources.folder import PAGE_TABLES, DataFolder
from hireloom.sources.links import LINK_KEY, extract_links, parse_valid_replies
from hireloom.sources.pages import SCAN_KEY, parse_replies, read_records
from hireloom.storage.warehouse import open_folders


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active sources in configured order, with their page count, last run and last fetch."""
    data = DataFolder(spark, data_dir)
    page_stats_df = (
        union_by_name(map(data.read, PAGE_TABLES))
        .groupBy("source")
        .agg(
            count("*").alias("pages"),
            F.max("run_no").alias("last_run"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    sources_df = (
        data.active_sources().join(page_stats_df, "source", "left").fillna({"pages": 0})
    )
    return sources_df.orderBy(asc_nulls_last("sort_order"), "source")


def incremental_filter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count landed fact records by whether the next sync will load them and, if not, why."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    sources_df = data.active_sources()
    watermarks_df = compute_watermarks(
        sources_df, {fact: warehouse.latest_updates(fact.target) for fact in FACTS}
    )
    records_df = read_records(data.pages(*FACTS), attributes("updated_at", "feed"))
    filter_outcome = (
        when(is_in_load_window(FACTS), "due")
        .when(isnull("read_from"), "inactive_source")
        .when(~coalesce(in_feed(FACTS), lit(False)), "other_feed")
        .when(isnull(parse_timestamp("updated_at")), "undated")
        .otherwise("below_mark")
    )
    return (
        records_df.join(
            broadcast_if_small(watermarks_df, bounded_by=sources_df),
            LISTING_KEY,
            "left",
        )
        .groupBy(*LISTING_KEY, filter_outcome.alias("verdict"))
        .agg(count("*").alias("records"), count_distinct("id").alias("ids"))
    )


def outstanding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests that must be retried to complete the landed data.

    A ``lost_page`` is a range of pages in a scan, from ``page`` to ``last_page``, with no valid
    response. An ``unanswered_link`` is a stage, job, candidate or activities link in a landed
    record with no usable response.
    """
    data = DataFolder(spark, data_dir)
    pages_df = data.all_landed(PAGE_TABLES)
    incomplete_scans_df = summarize_scans(parse_replies(pages_df)).where("NOT complete")
    gaps_sql = "if(expected_pages IS NULL, array(struct(1 AS first, 1 AS last)), gaps)"
    missing_pages_df = incomplete_scans_df.selectExpr(
        *SCAN_KEY, f"inline({gaps_sql}) AS (page, last_page)"
    )
    scan_urls_df = pages_df.groupBy(*SCAN_KEY).agg(F.min("url").alias("url"))

    is_paged = col("entity") == ACTIVITY.name
    links_df = extract_links(data.landed("fact_pages")).withColumn("paged", is_paged)
    valid_responses_df = parse_valid_replies(
        data.landed("link_responses"), {}
    ).selectExpr(*LINK_KEY, "false AS paged")
    fetched_links_df = valid_responses_df.union(
        data.pages(ACTIVITY).selectExpr(*LINK_KEY, "true")
    ).distinct()
    unanswered_links_df = links_df.join(
        fetched_links_df, [*LINK_KEY, "paged"], "left_anti"
    )

    requests_df = union_by_name(
        [
            lookup(missing_pages_df, scan_urls_df, SCAN_KEY, "inner").withColumn(
                "problem", lit("lost_page")
            ),
            unanswered_links_df.withColumn("problem", lit("unanswered_link")),
        ]
    )
    return requests_df.select(
        "problem", *LISTING_KEY, "url", "scan_id", "page", "last_page"
    )
