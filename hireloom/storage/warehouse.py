"""Warehouse tables maintained by the jobs: targets, staging, rejects, logs and reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from threading import RLock
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hireloom.entities import (
    ENTITIES_BY_MODE,
    NEW_FIELDS,
    Entity,
    Target,
    merge_entity_fields,
)
from hireloom.functions.times import format_audit_datetime, utc_now
from hireloom.operators.evolution import get_added_columns
from hireloom.operators.joins import union_by_name, filter_new_keys
from hireloom.operators.marks import latest_updates
from hireloom.operators.versions import get_current_rows
from hireloom.sources.folder import DataFolder, build_string_schema
from hireloom.storage.files import Location
from hireloom.storage.scratch import new_scratch_path
from hireloom.storage.table import Table, TableVersion
from hireloom.storage.target import TargetTable

TARGET_PREFIX = "wh_"
STAGING_PARTITIONS = ("entity", "source")
STAGING_BY_SOURCE = "staging_by_source"

# IDs increase over time and most updates hit recent records, so each source is partitioned into
# ranges of ten million IDs. Above a billion the ranges widen, so sparse IDs create few partitions.
ID_RANGE = "if(length({0}) > 7, rpad(left({0}, least(length({0}) - 7, 2)), length({0}), 'x'), 'x')"
KEY_PARTITIONS = {"source": "source", "id_range": ID_RANGE.format("id")}

_STAGING_COLUMNS = (
    "id",
    "source",
    "entity",
    *merge_entity_fields(ENTITIES_BY_MODE["FULL"]),
    "country",
    "creation_dtm",
    "fetch_order",
)
REJECT_COLUMNS = (
    "landed_in",
    "page_id",
    "run_no",
    "scan_id",
    "source",
    "entity",
    "url",
    "page",
    "fetched_at",
    "reason",
    "body",
)


class Warehouse:
    """A directory of persisted tables.

    Args:
        root: The warehouse directory. Defaults to a lazily allocated path in shared scratch storage.
        exported: Read-only exports of the target tables from earlier loads. Each export provides
            the initial contents of its target table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        exported: DataFolder | None = None,
    ):
        self.spark = spark
        self._root = root
        self._exported = exported
        self._tables: dict[str, Table] = {}
        self._targets: dict[str, TargetTable] = {}
        self._lock = RLock()

    @property
    def root(self) -> str:
        with self._lock:
            self._root = self._root or new_scratch_path(self.spark, "warehouse")
            return self._root

    def table(self, name: str, partition_by: Mapping[str, str] | None = None) -> Table:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = Table(
                    self.spark, f"{self.root}/{name}", partition_by
                )
            return self._tables[name]

    def target(self, entity: Entity) -> TargetTable:
        return self._target_table(entity.target)

    def target_names(self) -> set[str]:
        """Return the names of all stored or exported targets, including unknown entities'."""
        stored_paths = Location(self.spark, self.root).matches(
            f"{TARGET_PREFIX}*/versions"
        )
        exported_names = self._exported.tables(TARGET_PREFIX) if self._exported else ()
        return {*(path.split("/")[-2] for path in stored_paths), *exported_names}

    def as_stored(self, entity: Entity, *extra_columns: str) -> Entity:
        """Return the entity with fields for its stored target schema and ``extra_columns``."""
        schema = self.target_or_empty(entity).version().schema
        added_columns = get_added_columns(schema)
        return entity.stored_as(
            [
                NEW_FIELDS if c in added_columns else c
                for c in [*schema.names, *extra_columns]
            ]
        )

    def target_or_empty(self, entity: Entity) -> TargetTable:
        """Return an entity's target table, treated as empty if missing. Raises if unreadable."""
        return self.target(entity).or_empty(build_string_schema(entity.target.columns))

    def read(self, target: Target) -> DataFrame:
        """Read all rows currently in a target table, including duplicate keys."""
        if self._is_as_exported(target):
            return self._exported.read(target.name)
        return self._target_table(target).read_by_key()

    def latest_updates(self, target: Target) -> DataFrame:
        """Return each source's current watermark (``mark``) and ``undated`` rows in a target."""
        if self._is_as_exported(target):
            return latest_updates(self.read(target))
        return self._target_table(target).latest_updates()

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return an entity's current rows with the key and ``columns`` (all by default)."""
        df = self.read(entity.target)
        if entity.target.shared:
            df = df.where(col("entity") == entity.name)
        return get_current_rows(df, entity.target.key, columns)

    def stacked(self, *entities: Entity) -> DataFrame:
        """Union the target tables of the given entities; see :func:`union_targets`."""
        entity_by_target = {entity.target: entity for entity in entities}
        return union_targets(
            {entity: self.read(target) for target, entity in entity_by_target.items()}
        )

    @property
    def staging(self) -> Table:
        """The table of rows pending merge, partitioned by entity and source."""
        return self.table("staging", {column: column for column in STAGING_PARTITIONS})

    def staging_of(self, entity: Entity, source: str) -> Table:
        """Return the dedicated staging table used by jobs that stage each source separately."""
        return self.table(
            f"{STAGING_BY_SOURCE}/{entity.name}/source={quote(source, safe='')}"
        )

    def staging_tables_of(self, entity_name: str = "*") -> list[Table]:
        """List the existing :meth:`staging_of` tables for one entity, or for all by default."""
        folder = Location(self.spark, f"{self.root}/{STAGING_BY_SOURCE}")
        return [
            Table(self.spark, path)
            for path in folder.matches(f"{entity_name}/source=*")
        ]

    def stage(self, df: DataFrame) -> TableVersion:
        """Append rows to the staging table."""
        return self.staging.append(df)

    def restage(self, df: DataFrame) -> TableVersion:
        """Overwrite the staging partitions for the entities and sources in ``df``."""
        return self.staging.replace_partitions(df)

    def reset_staging(self) -> None:
        """Truncate all staging tables, preserving their schemas."""
        self.staging.or_empty(build_string_schema(_STAGING_COLUMNS)).truncate()
        for table in self.staging_tables_of():
            table.truncate()

    @property
    def rejects(self) -> Table:
        """The table of invalid pages, with their raw bodies and rejection reasons."""
        return self.table("rejects")

    def reject(self, parsed_pages: DataFrame) -> None:
        """Append invalid pages to the rejects table, skipping any that were already rejected."""
        invalid_pages = parsed_pages.where("reason IS NOT NULL").selectExpr(
            *REJECT_COLUMNS
        )
        if self.rejects.exists():
            invalid_pages = filter_new_keys(
                invalid_pages, self.rejects.read(), ["landed_in", "page_id"]
            )
        self.rejects.append(invalid_pages.hint("rebalance"))

    @property
    def run_log(self) -> Table:
        return self.table("run_log")

    def log_runs(self, outcomes: DataFrame, start: datetime) -> TableVersion:
        """Log one run per ``log_type`` and ``log_message`` row, ending at the current time."""
        start_dtm = format_audit_datetime(start)
        end_dtm = format_audit_datetime(utc_now())
        time_exprs = f"'{start_dtm}' AS start_dtm", f"'{end_dtm}' AS end_dtm"
        return self.run_log.append(
            outcomes.selectExpr(f"'{end_dtm}' AS log_dtm", "*", *time_exprs)
        )

    def log_run(self, log_type: str, message: str, start: datetime) -> TableVersion:
        outcome_columns = lit(log_type).alias("log_type"), lit(message).alias(
            "log_message"
        )
        return self.log_runs(
            self.spark.range(1, numPartitions=1).select(*outcome_columns), start
        )

    def log_counts(self, counts: DataFrame, start: datetime) -> None:
        """Log a run's counts per source and entity; ``start_dtm`` is the run log join key."""
        log_df = counts.withColumn("start_dtm", lit(format_audit_datetime(start)))
        self.table("merge_log").append(log_df.coalesce(1))

    @contextmanager
    def failures_logged(self, start: datetime) -> Iterator[None]:
        """Log any exception raised in the block as a failed run, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.log_run("ERROR", f"{type(error).__name__}: {error}", start)
            raise

    def _is_as_exported(self, target: Target) -> bool:
        was_changed = self._root and self._target_table(target).was_changed()
        return self._exported is not None and not was_changed

    def _target_table(self, target: Target) -> TargetTable:
        name = target.name
        export_path = self._exported and self._exported.path(target.name)
        with self._lock:
            if name not in self._targets:
                path = f"{self.root}/{name}"
                self._targets[name] = TargetTable(
                    self.spark, path, KEY_PARTITIONS, export_path
                )
            return self._targets[name]


def union_targets(dfs_by_entity: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the rows of several target tables, tagging each row with its ``entity``."""
    return union_by_name(
        df if entity.target.shared else df.withColumn("entity", lit(entity.name))
        for entity, df in dfs_by_entity.items()
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, seeding targets from the exports in ``data_dir``."""
    return Warehouse(spark, warehouse_dir, exported=DataFolder(spark, data_dir))


def open_folders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[DataFolder, Warehouse]:
    """Return the input tables in ``data_dir`` and the warehouse from :func:`open_warehouse`."""
    return DataFolder(spark, data_dir), open_warehouse(spark, data_dir, warehouse_dir)
