"""Compact and bucket the target tables for reports, which all start by selecting each key's current row."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from hireloom.concurrency import run_concurrently
from hireloom.entities import Entity, get_entities_for_mode, group_entities
from hireloom.functions.text import quoted
from hireloom.functions.times import utc_now
from hireloom.storage.warehouse import Warehouse, open_warehouse, union_targets


def compact_targets(
    warehouse: Warehouse, mode: str = "FULL", buckets: int | None = None
) -> str:
    """Rewrite a mode's targets bucketed by id; log and return a summary of their bucket counts.

    Row contents are unchanged, and missing targets are not created. Unless ``buckets`` is given,
    each target's bucket count is derived from its size.
    """
    start_time = utc_now()
    with warehouse.failures_logged(start_time):
        entities = _entities_with_targets(warehouse, mode)
        tasks = [
            partial(warehouse.target(entity).compact, buckets) for entity in entities
        ]
        bucket_counts = run_concurrently(warehouse.spark, tasks)
    summary = ", ".join(
        f"{e.target.name} {count}" for e, count in zip(entities, bucket_counts)
    )
    warehouse.log_run(
        "SUCCESS",
        message := f"Buckets after compaction: {summary or 'none'}",
        start_time,
    )
    return message


def target_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rewrite all targets bucketed by id and audit key uniqueness, which is not enforced.

    Returns one row per entity and source with ``stored_rows``, distinct ``keys``, ``repeated_keys``
    (several rows), ``conflicting_keys`` (differing rows) and ``most_rows`` (maximum rows per key).
    All rows of a key are in the same bucket, so only these aggregates are shuffled.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    compact_targets(warehouse, "FULL", buckets)
    entities = _entities_with_targets(warehouse, "FULL")
    key_stats_df = union_targets(
        {entity: _keys(warehouse, entity) for entity in entities}
    )
    return key_stats_df.groupBy("entity", "source").agg(
        F.sum("rows").alias("stored_rows"),
        F.count("*").alias("keys"),
        count_if(col("rows") > 1).alias("repeated_keys"),
        count_if("conflicting").alias("conflicting_keys"),
        F.max("rows").alias("most_rows"),
    )


def _entities_with_targets(warehouse: Warehouse, mode: str) -> list[Entity]:
    """Return one entity for each of a mode's existing target tables."""
    first_per_target = (
        group[0]
        for group in group_entities(
            get_entities_for_mode(mode), lambda entity: entity.target
        )
    )
    return [entity for entity in first_per_target if warehouse.target(entity).exists()]


def _keys(warehouse: Warehouse, entity: Entity) -> DataFrame:
    target_df = warehouse.read(entity.target)
    row_struct = struct(*map(quoted, target_df.columns))
    return target_df.groupBy(*entity.target.key).agg(
        F.count("*").alias("rows"),
        (F.min(row_struct) != F.max(row_struct)).alias("conflicting"),
    )
