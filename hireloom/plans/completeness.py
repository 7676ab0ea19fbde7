"""Detect listings with missing pages, whose watermarks must not advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from hireloom.concurrency import run_concurrently
from hireloom.entities import ACTIVITY, STAGE, Entity, related_link_fields
from hireloom.operators.joins import lookup, union_by_name
from hireloom.operators.marks import DEFAULT_WATERMARK, LISTING_KEY
from hireloom.operators.scans import summarize_scans
from hireloom.operators.sizing import collect_to_local
from hireloom.plans.deliveries import DELIVERY_KEY
from hireloom.plans.page_index import PageIndex
from hireloom.sources.folder import DataFolder
from hireloom.sources.links import LINK_KEY, lost_links
from hireloom.sources.pages import read_records
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import Warehouse


def judge_deliveries(
    data: DataFolder, warehouse: Warehouse, listed: Sequence[Entity]
) -> DataFrame:
    """Check whether each delivery of a listing is ``complete`` and ``has_pages`` of its own.

    Completeness is evaluated over all pages of a scan. If a scan is incomplete, so is every delivery
    that contained any of its pages. A gap in a source's activities is attributed to its candidates.
    """
    entity_groups = [listed, [ACTIVITY]] if ACTIVITY.parent in listed else [listed]
    index_dfs = run_concurrently(
        data.spark, [PageIndex(data, warehouse, g).entries for g in entity_groups]
    )
    is_not_activity = col("entity") != ACTIVITY.name
    scans_df = summarize_scans(union_by_name(index_dfs)).select(
        "source",
        when(is_not_activity, col("entity"))
        .otherwise(ACTIVITY.parent.name)
        .alias("entity"),
        explode("runs").alias("run_no"),
        "complete",
        is_not_activity.alias("has_pages"),
    )
    return _aggregate_findings(scans_df, DELIVERY_KEY)


def check_extraction(
    data: DataFolder,
    findings_df: DataFrame,
    listed: Sequence[Entity],
    listings_df: DataFrame,
    merged_df: DataFrame | None = None,
    needs_stages: bool = False,
    run_no: int | None = None,
) -> DataFrame:
    """Return the ``complete`` and ``has_pages`` flags for each listing with at least one delivery.

    With ``needs_stages``, a failed stage link counts as a gap in its source's applications.

    A gap persists until a later complete delivery covers the same records. For dimensions, any
    complete listing does. For facts, ``scan_bounds`` must show that it was requested from no later
    than the start of the incomplete delivery or the load's ``read_from``, whichever is later.

    Args:
        findings_df: The result of :func:`judge_deliveries` for ``data`` and ``listed``.
        listed: Entities that share a landing table.
        listings_df: The listings to check, with ``read_from`` if they are incremental.
        merged_df: Already merged deliveries to skip, by source, entity and ``run_no``.
        run_no: The only delivery to check or, for facts, the last one to check.
    """
    if run_no is not None:
        first_run = data.from_run if listed[0].incremental else run_no
        data = replace(data, from_run=first_run, to_run=run_no)
        findings_df = data.in_runs(findings_df)
    if needs_stages:
        findings_df = findings_df.union(
            _find_failed_stage_links(data).selectExpr(*DELIVERY_KEY, "false", "true")
        )
    if merged_df is not None:
        findings_df = findings_df.join(merged_df, DELIVERY_KEY, "left_anti")
    deliveries_df = _aggregate_findings(findings_df, DELIVERY_KEY).join(
        listings_df, LISTING_KEY
    )

    if listed[0].incremental:
        deliveries_df = deliveries_df.join(data.scan_bounds(), DELIVERY_KEY, "left")
    else:
        full_load_bounds = dict.fromkeys(
            ["asked_from", "read_from"], lit(DEFAULT_WATERMARK)
        )
        deliveries_df = deliveries_df.withColumns(full_load_bounds)
    preceding_rows = Window.unboundedPreceding, -1
    later_runs_window = (
        Window.partitionBy(LISTING_KEY)
        .orderBy(desc("run_no"))
        .rowsBetween(*preceding_rows)
    )
    refetched_from = F.min(expr("if(complete AND has_pages, asked_from, NULL)")).over(
        later_runs_window
    )
    is_covered = coalesce(
        refetched_from <= greatest("asked_from", "read_from"), lit(False)
    )
    checked_df = deliveries_df.withColumn("complete", col("complete") | is_covered)
    return _aggregate_findings(checked_df, LISTING_KEY)


def _aggregate_findings(findings_df: DataFrame, keys: list[str]) -> DataFrame:
    agg_exprs = bool_and("complete").alias("complete"), bool_or("has_pages").alias(
        "has_pages"
    )
    return findings_df.groupBy(keys).agg(*agg_exprs)


def _find_failed_stage_links(data: DataFolder) -> DataFrame:
    """Find deliveries with a failed stage link, parsing only the pages of affected sources."""
    failed_links_df = materialize(lost_links(data.landed(STAGE.landed_in)))
    sources_df = collect_to_local(failed_links_df.select("source").distinct())
    affected_pages_df = data.pages(STAGE.parent).join(sources_df, "source", "left_semi")
    records_df = read_records(
        affected_pages_df, related_link_fields(STAGE.relationship)
    )
    links_df = records_df.selectExpr(*DELIVERY_KEY, f"{STAGE.relationship}_link AS url")
    return lookup(links_df, failed_links_df, LINK_KEY, "left_semi")
