"""Sourcing reports: referring sites and applicant counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from hireloom.entities import APPLICATION
from hireloom.functions.text import normalize_text, present
from hireloom.functions.times import parse_timestamp, utc_date
from hireloom.reports.lookups import HIRED, enrich, is_rejected
from hireloom.storage.warehouse import open_warehouse

FREQUENT_SITE_MIN_SHARE = 0.01

# 2**14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def referring_site_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count applications, rejections and hires per source, month and referring site."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    group_columns = ["source", "month_start", "site"]
    applications = (
        warehouse.current(
            APPLICATION, "created_at", "rejected_at", "referring_site", "stage_id"
        )
        .select(
            "source",
            "stage_id",
            utc_date(parse_timestamp("created_at"), "month").alias("month_start"),
            normalize_text("referring_site").alias("site"),
            is_rejected().alias("rejected"),
        )
        .where("month_start IS NOT NULL")
    )
    enriched_df = enrich(applications, warehouse, "stage_id", "stage_type")
    return enriched_df.groupBy(group_columns).agg(
        count("*").alias("applications"),
        count_if("rejected").alias("rejected"),
        count_if(~col("rejected") & (col("stage_type") == HIRED)).alias("hired"),
    )


def frequent_referring_sites(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    share: float = FREQUENT_SITE_MIN_SHARE,
) -> DataFrame:
    """Return the sites that account for at least ``share`` of all referred applications.

    Partial aggregation by site reduces the data before the shuffle, so exact counts cost no more
    than a sketch would.
    """
    site_counts = (
        open_warehouse(spark, data_dir, warehouse_dir)
        .current(APPLICATION, "referring_site")
        .groupBy(normalize_text("referring_site").alias("site"))
        .agg(count("*").alias("applications"))
        .where("site IS NOT NULL")
    )
    total_referred = site_counts.agg(F.sum("applications")).scalar()
    return site_counts.where(col("applications") / total_referred >= share)


def approx_distinct_applicants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct applicants per source and month, per source, and overall.

    Totals merge the monthly HyperLogLog sketches, so someone who applies in two months counts once.
    """
    applications = (
        open_warehouse(spark, data_dir, warehouse_dir)
        .read(APPLICATION.target)
        .select(
            "source",
            utc_date(parse_timestamp("created_at"), "month").alias("month_start"),
            present("candidate_id").alias("candidate_id"),
        )
        .dropna()
    )
    sketch = hll_sketch_agg(xxhash64("source", "candidate_id"), _SKETCH_BITS)
    monthly_sketches = applications.groupBy("source", "month_start").agg(
        sketch.alias("sketch")
    )
    applicant_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return monthly_sketches.rollup("source", "month_start").agg(
        applicant_estimate.alias("applicants")
    )
