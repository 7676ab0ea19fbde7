"""Streams that monitor extraction. Their state grows with elapsed time, not data volume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, unix_micros

from hireloom.entities import attributes
from hireloom.functions.times import parse_timestamp, period_start
from hireloom.sources.client import THROTTLED
from hireloom.sources.links import is_transient
from hireloom.sources.pages import explode_records, parse_replies
from hireloom.storage.warehouse import open_folders
from hireloom.streaming.runner import FILES_PER_BATCH, upsert_aggregates

BURST_GAP = timedelta(minutes=5)
MIN_BURST_FAILURES = 3


def stream_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track page, invalid page and record counts and latest update per source, entity and hour."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    fields = attributes("updated_at")
    keys = ["source", "entity", "hour_start"]
    parsed_pages = parse_replies(data.stream("fact_pages", files_per_batch), fields)
    hourly_metrics = (
        explode_records(parsed_pages, fields, keep_empty=True)
        .withColumn("hour_start", period_start("fetched_at", timedelta(hours=1)))
        .groupBy(keys)
        .agg(
            expr("count_if(coalesce(position, 1) = 1) AS pages"),
            count("reason").alias("unsound_pages"),
            count("position").alias("records"),
            F.max(parse_timestamp("updated_at")).alias("newest_update"),
        )
    )
    return upsert_aggregates(hourly_metrics, warehouse, "landing_monitor", keys)


def merge_slots_into_bursts(buckets: DataFrame) -> DataFrame:
    """Sessionize each source's failure buckets into bursts, split at gaps over :data:`BURST_GAP`.

    The window runs over time buckets (at most 288 per source per day), not individual failures.
    """
    window = Window.partitionBy("source").orderBy("first_failure")
    gap_micros = unix_micros("first_failure") - unix_micros(
        lag("last_failure").over(window)
    )
    with_start_flags = buckets.withColumn(
        "opens", gap_micros > BURST_GAP // timedelta(microseconds=1)
    )
    with_burst_ids = with_start_flags.withColumn(
        "burst", count_if("opens").over(window)
    )
    bursts = with_burst_ids.groupBy("source", "burst").agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failures").alias("failures"),
        F.sum("throttled").alias("throttled"),
    )
    return bursts.drop("burst")


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect throttling or outages as bursts of transient failures at most five minutes apart.

    The stream counts failures in five-minute buckets. All failures in a bucket belong to the same
    burst, so bursts can be derived from the buckets and a late failure can still merge two bursts.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    status = col("status")
    buckets = (
        data.stream("link_responses", files_per_batch)
        .where(is_transient(status))
        .groupBy("source", period_start("fetched_at", BURST_GAP).alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failures"),
            count_if(status == THROTTLED).alias("throttled"),
        )
    )
    stored_buckets = upsert_aggregates(
        buckets, warehouse, "failure_slots", ["source", "slot"]
    )
    bursts = merge_slots_into_bursts(stored_buckets).where(
        col("failures") >= MIN_BURST_FAILURES
    )
    return warehouse.table("failure_bursts").replace(bursts)
