"""Freshness audits that compare the warehouse with the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, greatest, max_by, zeroifnull

from hireloom.entities import DIMENSION_TARGET, FACTS, attributes
from hireloom.functions.text import present
from hireloom.functions.times import parse_timestamp, millis_between
from hireloom.operators.joins import lookup
from hireloom.operators.marks import (
    DEFAULT_WATERMARK,
    LISTING_KEY,
    is_in_load_window,
    filter_to_listings,
    compute_watermarks,
)
from hireloom.operators.merge import classify_changes
from hireloom.operators.scans import summarize_scans
from hireloom.operators.versions import get_current_rows
from hireloom.sources.folder import DataFolder
from hireloom.sources.pages import (
    PAGE_ORDER,
    SCAN_KEY,
    explode_records,
    parse_replies,
    read_records,
)
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import Warehouse, open_folders


def high_water_mark(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each active source's watermarks for jobs, applications and candidates."""
    watermarks_df = _marks(*open_folders(spark, data_dir, warehouse_dir))
    return watermarks_df.select(
        *LISTING_KEY, "country", "sort_order", "mark", "read_from", "undated_rows"
    )


def source_freshness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each active source's last fetch time and how far its targets lag its landed pages."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    watermarks_df = materialize(
        _marks(data, warehouse).selectExpr(*LISTING_KEY, "read_from AS mark")
    )
    fields = attributes("updated_at")
    parsed_df = parse_replies(
        filter_to_listings(data.pages(*FACTS), watermarks_df, data.active_sources()),
        fields,
    )
    records_df = explode_records(parsed_df, fields, keep_empty=True)
    landed_stats_df = (
        records_df.withColumn("updated", parse_timestamp("updated_at"))
        .groupBy(LISTING_KEY)
        .agg(
            F.max("fetched_at").alias("last_fetched"),
            expr("count(DISTINCT if(updated > mark, id, NULL)) AS pending_ids"),
            F.max("updated").alias("newest"),
        )
    )
    return watermarks_df.join(landed_stats_df, LISTING_KEY, "left").select(
        *LISTING_KEY,
        "mark",
        "last_fetched",
        zeroifnull("pending_ids").alias("pending_ids"),
        millis_between("mark", greatest("mark", "newest")).alias("lag_ms"),
    )


def missed_updates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find unmerged landed changes that no sync will load because they predate the watermark."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    key = ["entity", "source", "id"]
    watermarks_df = (
        _marks(data, warehouse).select(*LISTING_KEY, "mark").where("mark IS NOT NULL")
    )
    pages_df = filter_to_listings(
        data.pages(*FACTS), watermarks_df, data.active_sources()
    )
    max_updated_at = F.max(parse_timestamp("updated_at"))
    below_watermark_df = (
        read_records(pages_df, attributes("updated_at", "feed"))
        .where(is_in_load_window(FACTS, DEFAULT_WATERMARK))
        .groupBy(key)
        .agg(max_updated_at.alias("landed_update"), F.max("mark").alias("mark"))
        .where("landed_update < mark")
    )
    stored_df = warehouse.stacked(*FACTS)
    return (
        classify_changes(
            below_watermark_df,
            stored_df,
            key,
            key,
            max_updated_at.alias("stored_update"),
        )
        .where("stored_update IS NULL OR stored_update < landed_update")
        .selectExpr(
            *key,
            "if(target_rows = 0, 'absent', 'stale') AS problem",
            "landed_update",
            "stored_update",
            "mark",
        )
    )


def vanished_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find stored dimension rows that are missing from the latest complete scan of their listing.

    Merges never delete, so these rows remain in the warehouse until they are removed manually.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    key = [*LISTING_KEY, "id"]
    pages_df = materialize(
        parse_replies(data.landed("dim_pages")).selectExpr(
            *SCAN_KEY,
            "run_no",
            "page",
            *PAGE_ORDER,
            "reason",
            "page_count",
            "records.id AS ids",
        )
    )
    complete_scans_df = summarize_scans(pages_df).where("complete")
    latest_scans_df = complete_scans_df.groupBy(LISTING_KEY).agg(
        max_by("scan_id", "last_fetch").alias("newest")
    )
    last_seen_df = (
        lookup(pages_df, latest_scans_df, LISTING_KEY, "inner")
        .selectExpr(
            *LISTING_KEY, "explode(ids) AS id", "run_no", "scan_id = newest AS listed"
        )
        .groupBy(key)
        .agg(F.max("run_no").alias("last_seen_run"), bool_or("listed").alias("listed"))
    )
    stored_df = get_current_rows(warehouse.read(DIMENSION_TARGET), key, ["name"])
    unlisted_df = stored_df.join(last_seen_df, key, "left").where("listed IS NOT TRUE")
    confirmed_missing_df = lookup(unlisted_df, latest_scans_df, LISTING_KEY, "inner")
    return confirmed_missing_df.select(
        *key, present("name").alias("name"), "last_seen_run"
    )


def _marks(data: DataFolder, warehouse: Warehouse) -> DataFrame:
    latest_updates = {
        entity: warehouse.latest_updates(entity.target) for entity in FACTS
    }
    return compute_watermarks(data.active_sources(), latest_updates)
