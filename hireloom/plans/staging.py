"""Jobs that load, transform and truncate staging tables, separately from the merge step."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    CANDIDATE,
    JOB,
    MERGE_KEY,
    ENTITIES_BY_MODE,
    Entity,
    get_entity_names,
    related_link_fields,
)
from hireloom.functions.text import quoted
from hireloom.functions.times import parse_timestamp
from hireloom.operators.conform import (
    align_to_schema,
    get_container_path,
    explode_patch_paths,
    map_columns_by_sorted_position,
    patch_by_batch,
    target_rows,
)
from hireloom.operators.joins import lookup, union_by_name
from hireloom.operators.merge import classify_changes
from hireloom.plans.changes import (
    DEFAULT_RUN_TIME,
    read_active_pages,
    get_latest_stage_changes,
    staging_rows,
)
from hireloom.plans.refresh import refresh_from_staging
from hireloom.plans.sync import create_fixed_schema_sync
from hireloom.sources.folder import LISTING_TABLES, DataFolder
from hireloom.sources.pages import SCAN_KEY, read_records
from hireloom.storage.scratch import materialize
from hireloom.storage.table import TableVersion, create_empty_df
from hireloom.storage.warehouse import (
    STAGING_BY_SOURCE,
    STAGING_PARTITIONS,
    Warehouse,
    open_folders,
    open_warehouse,
    union_targets,
)

JOB_VIEW = "staged_jobs"

_APPLICATION_VIEW_COLUMNS = (
    "id",
    "source",
    "updated_at",
    "created_at",
    "job_id",
    "candidate_id",
)
_TYPED_APPLICATION_SCHEMA = (
    "id string, source string, applicant_no bigint, posting_no bigint, "
    "applied_at timestamp_ltz, touched_at timestamp_ltz"
)


def staged(staging_df: DataFrame, entity: Entity) -> DataFrame:
    """Filter the combined staging table to one entity and select its target columns."""
    return staging_df.where(col("entity") == entity.name).selectExpr(
        *entity.target.columns
    )


def truncate_staging(warehouse: Warehouse) -> DataFrame:
    """Truncate staging and return before/after row counts for each partition that had rows."""
    before_df = warehouse.staging.read()
    warehouse.reset_staging()
    combined_df = union_by_name(
        [before_df.withColumn("old", lit(True)), warehouse.staging.read()]
    )
    return combined_df.groupBy(*STAGING_PARTITIONS).agg(
        count("old").alias("rows_before"), count_if(isnull("old")).alias("rows_after")
    )


def write_staging_per_source(
    df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataFrame:
    """Write one staging table per source, dropping its all-null columns, and return their union.

    Use ``Warehouse.staging_of`` to open the tables. Sources that share a schema are written in a
    single job and read in a single scan in the returned union.
    """
    non_null_flags = ", ".join(
        f"if(count({quoted(column)}) > 0, '1', '0')" for column in df.columns
    )
    layouts_df = materialize(
        df.groupBy("source").agg(expr(f"concat({non_null_flags}) AS layout"))
    )
    partitioned_table = warehouse.table(
        f"{STAGING_BY_SOURCE}/{entity.name}", {"of": "source"}
    )

    def write_layout(layout: str) -> DataFrame:
        columns = [
            quoted(column) for column, flag in zip(df.columns, layout) if flag == "1"
        ]
        matching_df = lookup(
            df, layouts_df.where(col("layout") == layout), ["source"], "left_semi"
        )
        version = partitioned_table.write(matching_df.selectExpr(*columns))
        for path in version.paths:
            (source,) = version.partition_of(path)
            warehouse.staging_of(entity, source).adopt(
                TableVersion(version.schema, paths=[path])
            )
        return partitioned_table.read(version)

    distinct_layouts = [
        row.layout for row in layouts_df.select("layout").distinct().collect()
    ]
    written_dfs = run_concurrently(
        warehouse.spark, [partial(write_layout, layout) for layout in distinct_layouts]
    )
    return union_by_name([create_empty_df(warehouse.spark, df.schema), *written_dfs])


def stage_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage changed applications with all their fields and return the distinct staged versions."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    create_fixed_schema_sync(data, warehouse, run_time, all_fields=True).stage(
        APPLICATION
    )
    return staged(warehouse.staging.read(), APPLICATION).distinct()


def stage_then_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append changed facts to staging, merge staging in a separate run and return the merged keys."""
    data, load_warehouse = open_folders(spark, data_dir, warehouse_dir)
    start_staging(data, load_warehouse)
    create_fixed_schema_sync(data, load_warehouse, run_time).stage(
        *ENTITIES_BY_MODE["FACT"]
    )

    warehouse = open_warehouse(spark, data_dir, load_warehouse.root)
    merges = refresh_from_staging(warehouse, "FACT", by_fetch=False)
    join_key = ["entity", *MERGE_KEY]
    changes_df = union_targets(
        {entity: merge.changes for entity, merge in merges.items()}
    )
    before_df = union_targets(
        {entity: merge.before for entity, merge in merges.items()}
    )
    targets_by_key = warehouse.stacked(*merges).groupBy(join_key)
    target_stats_df = targets_by_key.agg(
        count("*").alias("target_rows"),
        F.max(parse_timestamp("updated_at")).alias("updated_at"),
    )
    return (
        classify_changes(changes_df.select(join_key), before_df, join_key, join_key)
        .drop("target_rows")
        .join(target_stats_df, join_key)
    )


def staging_reset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Truncate staging and return row counts for each entity and source that had staged rows."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    start_staging(data, warehouse)
    return truncate_staging(warehouse)


def staging_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append every landed job version from the active sources to the staged jobs."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    start_staging(data, warehouse, JOB)
    records_df = read_records(read_active_pages(data, JOB), JOB.target.fields)
    warehouse.stage(staging_rows(records_df, JOB, run_time))
    return staged(warehouse.staging.read(), JOB)


def staging_overwrite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite each source's staged activities with the stage changes from its latest delivery.

    Each delivery would overwrite the previous one, so only the latest non-empty delivery per
    source is written. Sources with no incoming rows keep their existing staged activities.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    candidates_df = read_records(
        read_active_pages(data, CANDIDATE), related_link_fields("activities")
    )
    activities_df = read_records(
        data.landed(ACTIVITY.landed_in), ACTIVITY.target.fields
    )
    changes_df = get_latest_stage_changes(
        candidates_df, activities_df, within=["run_no"]
    )
    batches_df, _ = run_concurrently(
        spark,
        [
            partial(materialize, target_rows(changes_df, ACTIVITY, run_time, "run_no")),
            partial(start_staging, data, warehouse, ACTIVITY),
        ],
    )
    latest_runs_df = batches_df.groupBy("source").agg(F.max("run_no").alias("run_no"))
    latest_df = lookup(
        batches_df, latest_runs_df, ["source", "run_no"], "left_semi"
    ).drop("run_no")
    warehouse.restage(union_targets({ACTIVITY: latest_df}))
    return staged(warehouse.staging.read(), ACTIVITY)


def staging_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write staged jobs to per-source tables with differing schemas and expose one temp view."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    jobs_df = staged(data.read("staged_rows"), JOB)
    write_staging_per_source(jobs_df, warehouse, JOB).createOrReplaceTempView(JOB_VIEW)
    return spark.table(JOB_VIEW)


def distinct_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write deduplicated rows to staging and count the ids that still have multiple versions."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    staging_df = data.read("staged_rows")
    deduplicated_df = warehouse.staging.replace(staging_df.distinct())
    version_counts_df = deduplicated_df.groupBy(*STAGING_PARTITIONS, "id").count()
    after_df = version_counts_df.groupBy(*STAGING_PARTITIONS).agg(
        F.sum("count").alias("distinct_rows"),
        count("*").alias("ids"),
        count_if(col("count") > 1).alias("conflicting_ids"),
    )
    before_df = staging_df.groupBy(*STAGING_PARTITIONS).agg(
        count("*").alias("all_rows")
    )
    return before_df.join(after_df, list(STAGING_PARTITIONS))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast staged applications to a typed schema, mapping columns by sorted position."""
    applications_df = staged(
        DataFolder(spark, data_dir).read("staged_rows"), APPLICATION
    )
    view_df = applications_df.select(*_APPLICATION_VIEW_COLUMNS)
    target_schema = StructType.fromDDL(_TYPED_APPLICATION_SCHEMA)
    return align_to_schema(
        view_df,
        target_schema,
        map_columns_by_sorted_position(view_df.columns, target_schema.names),
    )


def default_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's values for defaulted or blanked paths, treating each scan as a batch."""
    entities = [
        entity
        for entity in ENTITIES_BY_MODE["FULL"]
        if entity.defaulted or entity.blanked
    ]
    pages_df = DataFolder(spark, data_dir).all_landed(LISTING_TABLES)
    container_fields = {
        get_container_path(p): get_container_path(p)
        for e in entities
        for p in e.defaulted + e.blanked
    }
    records_df = read_records(
        pages_df.where(col("entity").isin(get_entity_names(entities))), container_fields
    )
    batch_key = ["landed_in", *SCAN_KEY]
    values_df = explode_patch_paths(
        records_df, entities, *batch_key, "page_id", "position"
    )
    patched_df = patch_by_batch(materialize(values_df), batch_key)
    return patched_df.select(
        "landed_in", "page_id", "position", "path", "entity", "value"
    )


def start_staging(
    data: DataFolder, warehouse: Warehouse, only: Entity | None = None
) -> None:
    """Seed staging from the data folder's ``staged_rows`` if the staging table does not exist."""
    if warehouse.staging.exists():
        return
    seed_df = data.read("staged_rows")
    warehouse.stage(union_targets({only: staged(seed_df, only)}) if only else seed_df)
