"""Predefined sync jobs. Each returns the data it stored, or a summary of it."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    posexplode,
    when,
)

from hireloom.entities import (
    ACTIVITY,
    ALL_FIELDS,
    APPLICATION,
    CANDIDATE,
    COMPANY,
    FACTS,
    JOB,
    MERGE_KEY,
    ENTITIES_BY_MODE,
    NEW_FIELDS,
    STAGE,
    Entity,
    get_entity_names,
)
from hireloom.functions.text import number, quoted
from hireloom.functions.times import parse_timestamp
from hireloom.operators.evolution import get_added_columns
from hireloom.operators.joins import union_by_name
from hireloom.operators.marks import LISTING_KEY, build_listings
from hireloom.operators.merge import classify_changes
from hireloom.plans.changes import DEFAULT_RUN_TIME
from hireloom.plans.refresh import LoadCancelledError
from hireloom.plans.sync import Sync, SyncResult, create_fixed_schema_sync
from hireloom.sources.folder import DataFolder
from hireloom.storage.warehouse import (
    Warehouse,
    open_folders,
    open_warehouse,
    union_targets,
)


def sync_full(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync all eleven entities and count inserted, updated and total keys per source and entity."""
    sync = create_fixed_schema_sync(
        *open_folders(spark, data_dir, warehouse_dir), run_time
    )
    result = sync.run("FULL")
    target_df = sync.warehouse.stacked(*result.merges)
    id_counts = target_df.groupBy(LISTING_KEY).agg(
        count_distinct("id").alias("target_ids")
    )
    return result.counts.join(id_counts, LISTING_KEY)


def sync_dimensions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Read all six dimensions in full, upsert the last fetched record per id, and return the target."""
    sync = create_fixed_schema_sync(
        *open_folders(spark, data_dir, warehouse_dir), run_time
    )
    sync.run("DIM")
    return sync.warehouse.target(COMPANY).read()


def sync_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync jobs, applications, candidates and their child entities, and return the upserted keys."""
    sync = create_fixed_schema_sync(
        *open_folders(spark, data_dir, warehouse_dir), run_time
    )
    merges = sync.run("FACT").merges
    changes = union_targets({entity: merge.changes for entity, merge in merges.items()})
    pre_merge_df = union_targets(
        {entity: merge.before for entity, merge in merges.items()}
    )
    key_columns = ["entity", *MERGE_KEY]
    classified_df = classify_changes(
        changes.select(*key_columns, "updated_at"),
        pre_merge_df,
        key_columns,
        key_columns,
    )
    return classified_df.select(*key_columns, "action", "updated_at")


def sync_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the applications changed since each source's watermark, and return the target."""
    return _sync_entity(
        *open_folders(spark, data_dir, warehouse_dir), run_time, APPLICATION
    )


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync applications and return upsert counts and old and new watermarks per active source."""
    sync = create_fixed_schema_sync(
        *open_folders(spark, data_dir, warehouse_dir), run_time
    )
    result = sync.run_entities(APPLICATION)
    return _summarize_progress(result).select(
        "source", "mark_before", "mark_after", "inserted", "updated"
    )


def sync_jobs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the changed jobs from the public and internal feeds, and return the target."""
    return _sync_entity(*open_folders(spark, data_dir, warehouse_dir), run_time, JOB)


def sync_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the changed candidates with their raw source values, and return the target."""
    return _sync_entity(
        *open_folders(spark, data_dir, warehouse_dir), run_time, CANDIDATE
    )


def sync_stages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the stages that changed applications link to, and return the target."""
    return _sync_entity(*open_folders(spark, data_dir, warehouse_dir), run_time, STAGE)


def sync_activities(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the latest stage change of each changed candidate, and return the target."""
    return _sync_entity(
        *open_folders(spark, data_dir, warehouse_dir), run_time, ACTIVITY
    )


def first_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load facts since the default watermark into a new warehouse; summarize by source and entity."""
    warehouse = Warehouse(spark, warehouse_dir)
    create_fixed_schema_sync(
        DataFolder(spark, data_dir), warehouse, run_time
    ).run_entities(*FACTS)
    facts_df = warehouse.stacked(*FACTS).withColumn(
        "updated", parse_timestamp("updated_at")
    )
    return facts_df.groupBy(LISTING_KEY).agg(
        count("*").alias("target_rows"),
        F.min("updated").alias("oldest_update"),
        F.max("updated").alias("mark"),
    )


def partial_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync only the fully extracted facts and return the outcome per source and entity.

    Advancing a watermark past a missing page would skip its records permanently, so an incomplete
    source/entity pair is held back with status ``ERROR`` while all others are merged.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    result = create_fixed_schema_sync(
        data, warehouse, run_time, hold_back_incomplete=True
    ).run_entities(*FACTS)
    status_expr = "if(complete, 'SUCCESS', 'ERROR') AS status"
    outcomes = result.extraction.where("has_pages").join(
        _summarize_progress(result), LISTING_KEY
    )
    return outcomes.selectExpr(
        *LISTING_KEY, status_expr, "inserted", "updated", "mark_after"
    )


def sync_all_fields(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all fields, including unmapped ones, into a new warehouse and return non-null values."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    result = create_fixed_schema_sync(data, warehouse, run_time, all_fields=True).run(
        "FULL"
    )
    field_values = warehouse.stacked(*result.merges).select(
        "entity", *MERGE_KEY, inline(ALL_FIELDS)
    )
    return field_values.where("value IS NOT NULL")


def target_evolution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    first_until_run: int = 3,
) -> DataFrame:
    """Sync the facts in two batches and profile the columns added by schema evolution after each.

    The first batch covers the deliveries up to and including ``first_until_run``. The result has
    ``filled_rows``, ``distinct_values`` and ``total_length`` per ``sync_no``, entity, source and
    ``path``.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    batches = replace(data, to_run=first_until_run), replace(
        data, from_run=first_until_run + 1
    )
    unpivoted_dfs = []
    for sync_no, batch in enumerate(batches, 1):
        Sync(batch, warehouse, run_time).run_entities(*FACTS)
        for entity in FACTS:
            label_columns = lit(sync_no).alias("sync_no"), lit(entity.name).alias(
                "entity"
            )
            unpivoted_dfs.append(
                _unpivot_added_columns(warehouse, entity).select(*label_columns, "*")
            )
    return _profile_values(
        union_by_name(unpivoted_dfs), "sync_no", "entity", "source", "path"
    )


def sync_after_exception(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync the facts with a simulated link response read failure and return each listing's outcome.

    Stages get status ``failed``, their parent applications ``held_back``, and the rest ``merged``.
    """
    data = _FolderWithoutLinks(spark, data_dir)
    entities = ENTITIES_BY_MODE["FACT"]
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    result = create_fixed_schema_sync(
        data, warehouse, run_time, raise_failures=False
    ).run("FACT")
    status = (
        when(col("entity").isin(get_entity_names(result.failures)), "failed")
        .when(col("entity").isin(get_entity_names(result.merges)), "merged")
        .otherwise("held_back")
    )
    by_listing = warehouse.stacked(*entities).groupBy(LISTING_KEY)
    target_stats = by_listing.agg(
        count("*").alias("target_rows"),
        F.max(parse_timestamp("updated_at")).alias("mark_after"),
    )
    return (
        build_listings(data.active_sources(), entities)
        .select(*LISTING_KEY, status.alias("status"))
        .join(result.counts, LISTING_KEY, "left")
        .join(target_stats, LISTING_KEY, "left")
        .fillna(0, ["inserted", "updated", "target_rows"])
    )


def sync_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate recovery by cancelling a candidate sync after its first merge and restarting it.

    The second run relies only on persisted state. The result summarizes each candidate's rows and
    activities, and matches that of an uninterrupted run.
    """
    initial_sync = create_fixed_schema_sync(
        *open_folders(spark, data_dir, warehouse_dir), run_time
    )
    with suppress(LoadCancelledError):
        replace(initial_sync, should_stop=lambda merges: len(merges) > 0).run_entities(
            CANDIDATE, ACTIVITY
        )

    data, warehouse = open_folders(spark, data_dir, initial_sync.warehouse.root)
    create_fixed_schema_sync(data, warehouse, run_time).run_entities(
        CANDIDATE, ACTIVITY
    )

    grouped_candidates = warehouse.target(CANDIDATE).read().groupBy(*MERGE_KEY)
    grouped_activities = (
        warehouse.target(ACTIVITY).read().groupBy("source", "candidate_id")
    )
    candidate_stats = grouped_candidates.agg(
        count("*").alias("candidate_rows"),
        F.max(parse_timestamp("updated_at")).alias("last_update"),
    )
    activity_stats = grouped_activities.agg(
        count("*").alias("activity_rows"), F.max(number("id")).alias("last_activity_id")
    )
    activity_stats_by_id = activity_stats.withColumnRenamed("candidate_id", "id")
    return candidate_stats.join(activity_stats_by_id, list(MERGE_KEY), "left").fillna(
        {"activity_rows": 0}
    )


class _FolderWithoutLinks(DataFolder):
    """A data folder that raises ``OSError`` on reading link responses, for fault injection."""

    def read(self, table: str) -> DataFrame:
        if table == STAGE.landed_in:
            raise OSError(f"{self.path(table)} is cut off for a drill")
        return super().read(table)


def _summarize_progress(result: SyncResult) -> DataFrame:
    """Return each listing's counts and old and new watermarks, without re-reading the targets."""
    changes = union_targets(
        {entity: merge.changes for entity, merge in result.merges.items()}
    )
    latest_updates = changes.groupBy(LISTING_KEY).agg(
        F.max(parse_timestamp("updated_at")).alias("newest")
    )
    return (
        result.marks.join(latest_updates, LISTING_KEY, "left")
        .selectExpr(
            *LISTING_KEY, "mark AS mark_before", "greatest(mark, newest) AS mark_after"
        )
        .join(result.counts, LISTING_KEY, "left")
        .fillna(0, ["inserted", "updated"])
    )


def _unpivot_added_columns(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Unpivot the fields added to a target into ``source``, ``path`` and ``value`` rows.

    Rows that are null in all added columns are filtered out, so Parquet predicate pushdown can
    skip them.
    """
    table = warehouse.target(entity)
    target_df = table.read()
    paths_by_column = get_added_columns(table.version().schema)
    values = array(*map(quoted, paths_by_column)).cast("array<string>")
    path = lit(list(paths_by_column.values())).cast("array<string>")[col("place")]
    any_not_null = (
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in paths_by_column)
        or "false"
    )
    unpivoted_df = target_df.where(any_not_null).select(
        "source", posexplode(values).alias("place", "value")
    )
    unpivoted_df = unpivoted_df.select("source", path.alias("path"), "value")
    if NEW_FIELDS in target_df.columns:
        return unpivoted_df.unionByName(target_df.select("source", inline(NEW_FIELDS)))
    return unpivoted_df


def _profile_values(df: DataFrame, *group_columns: str) -> DataFrame:
    """Profile non-empty values by ``group_columns``, computing length once per distinct value."""
    value_counts = df.where("value <> ''").groupBy(*group_columns, "value").count()
    return value_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("filled_rows"),
        count("*").alias("distinct_values"),
        F.sum(col("count") * length("value")).alias("total_length"),
    )


def _sync_entity(
    data: DataFolder, warehouse: Warehouse, run_time: datetime, entity: Entity
) -> DataFrame:
    create_fixed_schema_sync(data, warehouse, run_time).run_entities(entity)
    return warehouse.target(entity).read()
