"""Data retention: erase candidates whose last contact is before the retention cutoff."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    CANDIDATE,
    MERGE_KEY,
    LEAF_LIST_COLUMNS,
    Entity,
)
from hireloom.functions.text import quoted
from hireloom.functions.times import parse_timestamp
from hireloom.operators.evolution import get_added_columns
from hireloom.operators.joins import lookup, union_by_name
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table, TableVersion
from hireloom.storage.warehouse import open_warehouse

RETENTION_CUTOFF = datetime(2022, 11, 12, tzinfo=timezone.utc)

# Maps each entity to its candidate id column and the name of its row count in the output.
# Candidates are deleted last so that an interrupted run leaves no orphaned rows.
_CANDIDATE_REFERENCES = {
    ACTIVITY: ("candidate_id", "activity_rows"),
    APPLICATION: ("candidate_id", "application_rows"),
    CANDIDATE: ("id", "candidate_rows"),
}
_CANDIDATE_PATH_PREFIX = "relationships.candidate."


def candidate_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase and return the candidates whose last contact is before ``cutoff``.

    The last contact is the latest creation or update timestamp across a candidate's own rows,
    applications and activities. Candidates with no timestamp are retained. Candidate and activity
    rows are deleted. Applications are kept for reporting, with the candidate's id and link cleared
    from every column. The same rules apply to staged rows.

    Landed pages, rejects, stored reports, streaming state and the directories of earlier table
    versions retain their data until you remove them.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    targets = {entity: warehouse.target(entity) for entity in _CANDIDATE_REFERENCES}
    references = union_by_name(
        _select_candidate_references(entity, table.read())
        for entity, table in targets.items()
    )
    counts = [count(name).alias(name) for _, name in _CANDIDATE_REFERENCES.values()]
    candidates = references.groupBy(*MERGE_KEY).agg(
        F.max("contact").alias("last_contact"), *counts
    )
    is_expired = (col("candidate_rows") > 0) & (col("last_contact") < cutoff)
    erased = materialize(candidates.where(is_expired))

    tables_to_purge = (
        [(warehouse.staging, col("entity"))] if warehouse.staging.exists() else []
    )
    for entity, target in targets.items():
        tables = [*warehouse.staging_tables_of(entity.name), target]
        tables_to_purge += [(table, lit(entity.name)) for table in tables]
    rewrites = [
        partial(_write_without_erased, erased, *table_and_entity)
        for table_and_entity in tables_to_purge
    ]
    for (table, _), version in zip(tables_to_purge, run_concurrently(spark, rewrites)):
        table.publish(version)
    return erased.select(
        *MERGE_KEY,
        "last_contact",
        "candidate_rows",
        "activity_rows",
        "application_rows",
    )


def _select_candidate_references(entity: Entity, df: DataFrame) -> DataFrame:
    id_column, count_column = _CANDIDATE_REFERENCES[entity]
    timestamps = [
        parse_timestamp(name)
        for name in ("created_at", "updated_at")
        if name in df.columns
    ]
    last_contact = array_max(array(*timestamps)).alias("contact")
    return df.select(
        "source", col(id_column).alias("id"), last_contact, lit(1).alias(count_column)
    )


def _write_without_erased(
    erased: DataFrame, table: Table, entity: Column
) -> TableVersion:
    """Return the table's next version, rewriting only partitions that contain erased candidates."""
    version = table.version()
    join_key = ["source", "_owner"]
    candidate_id_exprs = [
        when(entity == referencing_entity.name, col(id_column))
        for referencing_entity, (id_column, _) in _CANDIDATE_REFERENCES.items()
        if id_column in version.schema.names
    ]

    def read_with_candidate_id(table_version: TableVersion) -> DataFrame:
        return table.read(table_version).withColumn(
            "_owner", coalesce(*candidate_id_exprs)
        )

    erased_keys = erased.selectExpr("source", "id AS _owner", "true AS _gone")
    affected_partitions = version.partitions_for(
        lookup(read_with_candidate_id(version), erased_keys, join_key, "left_semi")
    )
    flagged = lookup(
        read_with_candidate_id(version.only(affected_partitions)), erased_keys, join_key
    )
    retained = flagged.where(isnull("_gone") | (entity == APPLICATION.name))
    redacted = retained.withColumns(_clear_candidate_references(version.schema)).drop(
        "_owner", "_gone"
    )
    return version.followed_by(table.write(redacted), replacing=affected_partitions)


def _clear_candidate_references(schema: StructType) -> dict[str, Column]:
    """Build column expressions that clear an application's references to an erased candidate."""
    paths = APPLICATION.stored_as(schema.names).target.fields | get_added_columns(
        schema
    )
    replacements = {}
    for name in schema.names:
        null_if_erased = when(isnull("_gone"), col(quoted(name)))
        if name in LEAF_LIST_COLUMNS:
            non_candidate_leaves = F.filter(
                name, lambda leaf: ~leaf.path.startswith(_CANDIDATE_PATH_PREFIX)
            )
            replacements[name] = null_if_erased.otherwise(non_candidate_leaves)
        elif f"{paths.get(name)}.".startswith(_CANDIDATE_PATH_PREFIX):
            replacements[name] = null_if_erased
    return replacements
