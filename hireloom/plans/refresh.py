"""The merge phase of a load: upsert staged rows into the target tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, lit, zeroifnull

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    APPLICATION,
    CANDIDATE,
    MERGE_KEY,
    ENTITIES_BY_MODE,
    NEW_FIELDS,
    Entity,
    get_entities_for_mode,
    merge_entity_fields,
    group_entities,
    get_entity_names,
)
from hireloom.functions.text import present, quoted
from hireloom.functions.times import parse_timestamp, utc_now
from hireloom.operators.joins import union_by_name
from hireloom.operators.merge import PreparedMerge, classify_changes, prepare_merge
from hireloom.operators.versions import deduplicate_by_order
from hireloom.storage.catalog import (
    Catalog,
    CatalogMismatchError,
    entity_named,
    get_entity_table_name,
)
from hireloom.storage.table import MissingTableError
from hireloom.storage.warehouse import TARGET_PREFIX, Warehouse, open_folders

COUNTS_MESSAGE = "Number of rows inserted: %d / Updated: %d"
CONTACT_COLUMNS = ("id", "source", "updated_at", "email", "phone", "creation_dtm")

_COUNTS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "entity": pa.string(),
        "inserted": pa.int64(),
        "updated": pa.int64(),
    }
)

Merges = Mapping[Entity, PreparedMerge]


class LoadCancelledError(RuntimeError):
    """Raised when a load is cancelled before all of its merges are committed."""


def build_staging_view(
    staged: DataFrame, *entities: Entity, stored: Sequence[str] | None = None
) -> DataFrame:
    """Filter the combined staging table to entities sharing a target and select its columns.

    Args:
        stored: The target's actual columns, if they differ from the defaults. Columns that are
            missing from staging or belong only to other entities are skipped.
    """
    (target,) = {entity.target for entity in entities}
    other_entity_fields = (
        merge_entity_fields(ENTITIES_BY_MODE["FULL"]).keys() - target.fields.keys()
        if target.fields
        else set()
    )
    requested_columns = dict.fromkeys(
        [*(stored or target.columns), NEW_FIELDS, "fetch_order"]
    )
    columns = [
        quoted(name)
        for name in requested_columns
        if name in staged.columns and name not in other_entity_fields
    ]
    return staged.where(col("entity").isin(get_entity_names(entities))).selectExpr(
        *columns
    )


def deduplicate_changes(view: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a staging view to one row per merge key.

    Keeps the most recently updated row. Ties are broken by the latest fetch order, if available,
    then by the greatest row value.
    """
    order = [parse_timestamp("updated_at")] if "updated_at" in view.columns else []
    order += ["fetch_order"] if "fetch_order" in view.columns else []
    return deduplicate_by_order(view, key, order).drop("fetch_order")


def get_staged_changes(staged: DataFrame, entity: Entity) -> DataFrame:
    """Apply :func:`deduplicate_changes` to one entity's rows in the combined staging table."""
    return deduplicate_changes(build_staging_view(staged, entity), entity.target.key)


def prepare_entity_merge(
    warehouse: Warehouse,
    entity: Entity,
    changes: DataFrame,
    *,
    only_newer: bool = False,
) -> PreparedMerge:
    """Prepare an upsert into an entity's target.

    With ``only_newer``, existing rows are overwritten only by newer versions. If ``changes`` has a
    ``NEW_FIELDS`` column, any listed fields missing from the target are added to its schema.
    """
    table = warehouse.target(entity)
    key = entity.target.key
    evolve_schema = NEW_FIELDS in changes.columns
    order = [parse_timestamp("updated_at")] if only_newer else ()
    return prepare_merge(
        table,
        changes,
        key,
        if_ahead_by=order,
        count_by=key[:-1],
        add_columns=evolve_schema,
    )


def merge_views(
    warehouse: Warehouse,
    views: Mapping[Entity, DataFrame],
    *,
    keep_newer: bool = False,
    should_stop: Callable[[Merges], bool] | None = None,
) -> Merges:
    """Merge the staging view of each entity into its target.

    Merges are written concurrently, and no target changes unless every write succeeds. They are
    then committed sequentially, children before parents: committing a parent advances the
    watermark, after which its child records would never be read again.

    Args:
        keep_newer: Whether to overwrite a stored fact only with a newer version.
        should_stop: Cancellation check, called before each commit with the merges committed so far.
    """

    def prepare(entity: Entity) -> PreparedMerge:
        changes = deduplicate_changes(views[entity], entity.target.key)
        only_newer = keep_newer and entity.incremental
        return prepare_entity_merge(warehouse, entity, changes, only_newer=only_newer)

    commit_order = sorted(views, key=lambda entity: entity.parent is None)
    prepared = run_concurrently(
        warehouse.spark, [partial(prepare, e) for e in commit_order]
    )
    merges: dict[Entity, PreparedMerge] = {}
    for entity, merge in zip(commit_order, prepared):
        if should_stop and should_stop(merges):
            raise LoadCancelledError(
                f"Stopped before the merge into {entity.target.name}"
            )
        merges[entity] = merge.commit()
    return merges


def refresh(
    warehouse: Warehouse, staged: DataFrame, entities: Sequence[Entity], **options
) -> Merges:
    """Run :func:`merge_views` on the staged rows of the given entities.

    Returns:
        One merge per target, keyed by the first entity that uses that target.

    Raises:
        MissingTableError: If any target is missing. Nothing is merged in that case.
    """
    target_groups = {
        group[0]: group
        for group in group_entities(entities, lambda entity: entity.target)
    }
    target_columns = _get_target_columns(warehouse, list(target_groups))
    if missing_targets := [
        entity.target.name for entity in target_groups if entity not in target_columns
    ]:
        raise MissingTableError(
            f"Nothing was merged, for lack of {', '.join(missing_targets)}"
        )
    views = {
        entity: build_staging_view(
            staged, *target_groups[entity], stored=target_columns[entity]
        )
        for entity in target_groups
    }
    return merge_views(warehouse, views, **options)


def register_staging_views(
    catalog: Catalog, staged: DataFrame, mode: str = "FULL"
) -> None:
    """Register one staging view per target in the catalog, along with the existing targets.

    Covers the entities of ``mode``, plus any entities unknown to the sync that have staged rows
    or a target table.
    """
    warehouse = catalog.warehouse
    known_entities = ENTITIES_BY_MODE["FULL"]
    unknown_entities = (
        staged.where(~col("entity").isin(get_entity_names(known_entities)))
        .select("entity")
        .distinct()
    )
    unknown_tables = warehouse.target_names() - {
        entity.target.name for entity in known_entities
    }
    unknown_names = {row.entity for row in unknown_entities.collect()}
    unknown_names |= {table.removeprefix(TARGET_PREFIX) for table in unknown_tables}
    entities = [*get_entities_for_mode(mode), *map(entity_named, sorted(unknown_names))]
    target_groups = {
        group[0]: group
        for group in group_entities(entities, lambda entity: entity.target)
    }
    target_columns = _get_target_columns(warehouse, list(target_groups))
    for entity, group in target_groups.items():
        catalog.add_view(
            get_entity_table_name(entity),
            build_staging_view(staged, *group, stored=target_columns.get(entity)),
        )
        if entity in target_columns:
            catalog.add_target(get_entity_table_name(entity))


def refresh_catalog(catalog: Catalog) -> Merges:
    """Merge every staging view in the catalog into its target, and log success or failure.

    Nothing is written if a view has no target, a target has no view, or a view has a column that
    is missing from its target.
    """
    start, warehouse = utc_now(), catalog.warehouse
    with warehouse.failures_logged(start):
        merges = merge_views(warehouse, catalog.pairs())
        for entity in merges:
            catalog.add_target(get_entity_table_name(entity))
    warehouse.log_run("SUCCESS", format_counts_message(merges), start)
    return merges


def try_refresh_catalog(catalog: Catalog) -> DataFrame:
    """Try :func:`refresh_catalog` and summarize the resulting state per entity and source.

    ``status`` is ``merged``, or ``refused`` on a catalog mismatch. Each row reports the keys
    ``inserted`` and ``updated``, and the resulting ``target_rows`` and ``filled_cells`` counts.
    """
    try:
        status, merges = "merged", refresh_catalog(catalog)
    except CatalogMismatchError:
        status, merges = "refused", {}
    metric_dfs = [counts_by_source(catalog.warehouse.spark, merges)]
    for name, view in catalog.views().items():
        metrics = lit(0).alias("target_rows"), lit(0).alias("filled_cells")
        metric_dfs.append(view.select(lit(name).alias("entity"), "source", *metrics))
    for name, target in catalog.targets().items():
        populated_count = sum(
            isnotnull(present(column)).cast("long") for column in target.columns
        )
        metrics = lit(1).alias("target_rows"), populated_count.alias("filled_cells")
        metric_dfs.append(target.select(lit(name).alias("entity"), "source", *metrics))
    totals = [
        zeroifnull(F.sum(column)).alias(column)
        for column in ("inserted", "updated", "target_rows", "filled_cells")
    ]
    grouped = union_by_name(metric_dfs).groupBy("entity", "source")
    return grouped.agg(lit(status).alias("status"), *totals)


def refresh_from_dataframe(
    warehouse: Warehouse, staged: DataFrame, mode: str = "FULL"
) -> Merges:
    """Run :func:`register_staging_views` on the staged rows, then :func:`refresh_catalog`."""
    with Catalog(warehouse) as catalog:
        with warehouse.failures_logged(utc_now()):
            register_staging_views(catalog, staged, mode)
        return refresh_catalog(catalog)


def refresh_from_staging(
    warehouse: Warehouse, mode: str = "FULL", by_fetch: bool = True
) -> Merges:
    """Merge the persisted staging table into the targets without truncating it.

    Args:
        by_fetch: Whether to break ``updated_at`` ties by the latest fetch, as a sync does.
            Otherwise the greatest row value is kept, regardless of which load staged it.
    """
    staged = warehouse.staging.read()
    return refresh_from_dataframe(
        warehouse, staged if by_fetch else staged.drop("fetch_order"), mode
    )


def format_counts_message(merges: Merges) -> str:
    results = merges.values()
    return COUNTS_MESSAGE % (
        sum(m.inserted for m in results),
        sum(m.updated for m in results),
    )


def counts_by_source(spark: SparkSession, merges: Merges) -> DataFrame:
    """Return ``inserted`` and ``updated`` key counts for each source and entity with changes."""
    rows = [
        {"entity": entity.name} | row.asDict()
        for entity, merge in merges.items()
        for row in merge.counts
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _COUNTS_SCHEMA))


def refresh_all(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all staged facts and child entities, and return per-entity and total counts."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    merges = refresh_from_dataframe(warehouse, data.read("staged_rows"), "FACT")
    entity_counts = union_by_name(
        warehouse.target(entity)
        .read()
        .selectExpr(
            f"'{entity.name}' AS entity",
            f"{merge.inserted}L AS inserted",
            f"{merge.updated}L AS updated",
            "count(*) AS target_rows",
        )
        for entity, merge in merges.items()
    )
    totals = [
        F.sum(column).alias(column) for column in ("inserted", "updated", "target_rows")
    ]
    message = format_string(COUNTS_MESSAGE, "inserted", "updated")
    return (
        entity_counts.rollup("entity")
        .agg(*totals)
        .fillna("total")
        .withColumn("message", message)
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert staged applications, even if older than the stored rows, and return the full target."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    refresh(warehouse, data.read("staged_rows"), [APPLICATION])
    return warehouse.target(APPLICATION).read()


def merge_narrow_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge only the contact columns of staged candidates, leaving other columns unchanged."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    contacts = get_staged_changes(data.read("staged_rows"), CANDIDATE).select(
        *CONTACT_COLUMNS
    )
    prepare_entity_merge(warehouse, CANDIDATE, contacts).commit()
    return warehouse.target(CANDIDATE).read()


def key_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the merge action for each staged key, as a dry run of :func:`refresh_all`.

    ``goes_back`` flags keys where the merge would overwrite a row with an older version.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    entities = ENTITIES_BY_MODE["FACT"]
    key = ["entity", *MERGE_KEY]
    max_updated_at = F.max(parse_timestamp("updated_at"))
    staged = data.read("staged_rows").where(
        col("entity").isin(get_entity_names(entities))
    )
    changes = staged.groupBy(key).agg(max_updated_at.alias("staged"))
    targets = warehouse.stacked(*entities)
    return classify_changes(
        changes, targets, key, key, max_updated_at.alias("stored")
    ).selectExpr(
        *key, "action", "target_rows", "coalesce(staged < stored, false) AS goes_back"
    )


def _get_target_columns(
    warehouse: Warehouse, entities: Sequence[Entity]
) -> dict[Entity, list[str]]:
    """Return the target column names for each entity whose target exists."""
    tables = {entity: warehouse.target(entity) for entity in entities}
    exists_flags = run_concurrently(
        warehouse.spark, [table.exists for table in tables.values()]
    )
    return {
        e: tables[e].version().schema.names
        for e, exists in zip(tables, exists_flags)
        if exists
    }
