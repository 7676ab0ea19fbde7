"""Sync pipeline: load landed pages through staging into the target tables for all active sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    ACTIVITY,
    ALL_FIELDS,
    ALL_FIELDS_TYPE,
    IS_STAGE_CHANGE,
    NEW_FIELDS,
    STAGE,
    Entity,
    get_entities_for_mode,
    merge_entity_fields,
    group_entities,
)
from hireloom.functions.text import quoted
from hireloom.functions.times import utc_now
from hireloom.operators.joins import union_by_name
from hireloom.operators.marks import LISTING_KEY, build_listings, compute_watermarks
from hireloom.operators.sizing import collect_to_local
from hireloom.plans.changes import (
    get_latest_stage_changes,
    get_linked_records,
    scan_changes,
    staging_rows,
)
from hireloom.plans.completeness import check_extraction, judge_deliveries
from hireloom.plans.deliveries import DELIVERY_KEY, DeliveryBacklog
from hireloom.plans.page_index import PageIndex
from hireloom.plans.refresh import (
    Merges,
    counts_by_source,
    format_counts_message,
    refresh,
)
from hireloom.session import create_isolated_session
from hireloom.sources.folder import DataFolder, build_string_schema
from hireloom.storage.scratch import FAST_WRITE_OPTIONS, spooled
from hireloom.storage.table import TableVersion
from hireloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PARSE_SETTINGS = {
    # Use small splits: parsing expands pages over 10x, and a delivery occupies only some files.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Keep one writer open per output partition so tasks can skip sorting their records.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
_PARSED_PARTITION_COLUMNS = ["entity", "noted"]


@dataclass(frozen=True)
class LoadOutcome:
    """The status of a load.

    Attributes:
        held_back: Listings skipped as incomplete, formatted as ``source/entity``.
        failures: Staging errors by entity. The parents of failed entities were also skipped.
    """

    held_back: list[str]
    failures: Mapping[Entity, Exception]

    @property
    def log_type(self) -> str:
        return "ERROR" if self.held_back or self.failures else "SUCCESS"

    @property
    def problems(self) -> list[str]:
        messages = [
            f"Staging {entity.name} failed with {type(error).__name__}: {error}"
            for entity, error in self.failures.items()
        ]
        if self.held_back:
            messages.append(f"Incomplete and held back: {', '.join(self.held_back)}")
        return messages


@dataclass(frozen=True)
class SyncResult(LoadOutcome):
    """The result of a sync.

    Attributes:
        counts: Counts of ``inserted`` and ``updated`` keys per source and entity.
        marks: The watermarks used to read the facts, or ``None`` if no facts were read.
        extraction: The ``complete`` flag per source and entity, or ``None`` if not checked.
    """

    merges: Merges
    counts: DataFrame
    marks: DataFrame | None
    extraction: DataFrame | None

    @property
    def message(self) -> str:
        return ". ".join([*self.problems, format_counts_message(self.merges)])


@dataclass(frozen=True)
class StageResult(LoadOutcome):
    """The result of a staging-only load, including the rows it ``staged`` and ``logged``."""

    message: str
    staged: DataFrame
    logged: DataFrame


class IncompleteListingsError(RuntimeError):
    """Raised when a load skipped incomplete listings, after staging everything else."""

    def __init__(self, result: StageResult):
        super().__init__(result.message)
        self.result = result


class StagingLoadSeries:
    """A cache shared by sequential staging-only loads that differ only in their ``delivery``.

    The first load reads the watermarks, checks scan completeness and selects the pages to parse
    for the whole series. Start a new series whenever pages land or a target changes.
    """

    def __init__(self) -> None:
        self._results: dict[Hashable, DataFrame] = {}

    def once(self, key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._results:
            self._results[key] = compute()
        return self._results[key]


@dataclass(frozen=True)
class Sync:
    """Synchronizes a warehouse with the landed data. Safe to rerun at any point.

    Attributes:
        run_time: The load timestamp set on written rows.
        look_back: How far before its watermark to read each source, to catch late-arriving changes.
        hold_back_incomplete: Whether to skip a source's entity, leaving its watermark unchanged,
            when any of its pages or activity pages are missing; see :func:`check_extraction`.
        wait_for_stages: Whether an unresolved stage link also marks its source's applications
            as incomplete.
        skip_merged: Whether to skip parsing deliveries already merged by a sync with this option.
        delivery: The only delivery to load. Gaps in earlier deliveries still block its facts.
        add_columns: Whether to evolve target schemas by adding a column for each new field. Once a
            target's schema has evolved, schema evolution stays enabled for it.
        all_fields: Whether to store every leaf field of each record in the ``ALL_FIELDS`` column.
            The column is always populated for targets that already have it.
        raise_failures: Whether to raise a staging error after the remaining data is merged and
            the run is logged. For :meth:`stage`, a skipped incomplete listing is also an error.
        should_stop: A callback checked between merges; see :func:`hireloom.plans.refresh.refresh`.
    """

    data: DataFolder
    warehouse: Warehouse
    run_time: datetime = field(default_factory=utc_now)
    look_back: timedelta = timedelta()
    hold_back_incomplete: bool = False
    wait_for_stages: bool = False
    skip_merged: bool = False
    delivery: int | None = None
    add_columns: bool = True
    all_fields: bool = False
    raise_failures: bool = True
    should_stop: Callable[[Merges], bool] | None = None

    def run(self, mode: str = "FULL") -> SyncResult:
        """Sync the dimensions (``DIM``), the facts with their children (``FACT``), or both."""
        return self.run_entities(*get_entities_for_mode(mode))

    def run_entities(self, *entities: Entity) -> SyncResult:
        """Sync the given entities, appending one row to the run log regardless of the outcome.

        A staging failure blocks only the failed entity and its parent.

        Syncing a parent without its child advances the watermark past the child's records, so
        sync the child first or in the same run.
        """
        start_time, warehouse = utc_now(), self.warehouse
        with warehouse.failures_logged(start_time):
            warehouse.reset_staging()
            result = _LoadContext(self, entities).stage_and_merge()
        log_run = partial(
            warehouse.log_run, result.log_type, result.message, start_time
        )
        log_counts = partial(warehouse.log_counts, result.counts, start_time)
        run_concurrently(warehouse.spark, [log_run, log_counts])
        logger.info("%s: %s", result.log_type, result.message)
        if self.raise_failures and result.failures:
            raise next(iter(result.failures.values()))
        return result

    def stage(
        self, *entities: Entity, series: StagingLoadSeries | None = None
    ) -> StageResult:
        """Append the entities' changes to staging for a later refresh, leaving targets unchanged.

        One row is appended to the run log regardless of the outcome.
        """
        start_time, warehouse = utc_now(), self.warehouse
        with warehouse.failures_logged(start_time):
            context = _LoadContext(self, entities, series)
            # A refresh merges everything in staging, so stage children before their parents.
            stage_group = partial(context.stage, children_first=True)
            run_concurrently(
                warehouse.spark,
                [partial(stage_group, group) for group in context.groups],
            )
            outcome = LoadOutcome(context.held_back(), context.failures)
        summary = "The rest is staged" if outcome.problems else "All changes are staged"
        message = ". ".join([*outcome.problems, summary])
        log_df = warehouse.run_log.read(
            warehouse.log_run(outcome.log_type, message, start_time)
        )
        logger.info("%s: %s", outcome.log_type, message)
        staged_version = reduce(
            TableVersion.followed_by,
            context.written,
            TableVersion(build_string_schema([*LISTING_KEY, "id"])),
        )
        staged_df = warehouse.staging.read(staged_version)
        result = StageResult(
            outcome.held_back, outcome.failures, message, staged_df, log_df
        )
        if self.raise_failures and outcome.problems:
            raise next(iter(outcome.failures.values()), IncompleteListingsError(result))
        return result


def create_fixed_schema_sync(
    data: DataFolder, warehouse: Warehouse, run_time: datetime, **options
) -> Sync:
    """Create a sync for fixed-schema jobs. Without schema evolution, it needs no Python workers."""
    return Sync(data, warehouse, run_time, add_columns=False, **options)


class _LoadContext:
    """The state of a single run, with its entities split into ``groups`` by landing table."""

    def __init__(
        self,
        sync: Sync,
        entities: Sequence[Entity],
        series: StagingLoadSeries | None = None,
    ):
        self.sync = sync
        self.data = sync.data
        self.warehouse = sync.warehouse
        self.series = series
        warehouse = sync.warehouse
        listing_entities = _get_listing_entities(entities)
        target_groups = group_entities(
            [*entities, *listing_entities], lambda entity: entity.target
        )
        run_concurrently(
            warehouse.spark,
            [partial(warehouse.target_or_empty, g[0]) for g in target_groups],
        )
        column_flags = {NEW_FIELDS: sync.add_columns, ALL_FIELDS: sync.all_fields}
        stored_entities = [
            warehouse.as_stored(entity, *filter(column_flags.get, column_flags))
            for entity in entities
        ]
        self.groups = group_entities(
            stored_entities, lambda entity: (entity.parent or entity).landed_in
        )

        self.backlog = self.marks = None
        self.failures: dict[Entity, Exception] = {}
        self.checks: list[DataFrame] = []
        self.written: list[TableVersion] = []
        if sync.delivery is not None:
            self.data = replace(self.data, from_run=sync.delivery, to_run=sync.delivery)
        if sync.skip_merged:
            self.backlog = DeliveryBacklog.of(self.data, warehouse, listing_entities)
            self.data = self.backlog.narrowed(self.data)

    def stage_and_merge(self) -> SyncResult:
        spark = self.warehouse.spark
        group_results = run_concurrently(
            spark, [partial(self._load, group) for group in self.groups]
        )
        merges = {
            entity: merge
            for result in group_results
            for entity, merge in result.items()
        }
        completeness_df = union_by_name(self.checks) if self.checks else None
        if self.backlog:
            merged_entities = [
                entity for group in self.groups for entity in self._sound(group)
            ]
            self.backlog.record(merged_entities, completeness_df)
        counts_df = counts_by_source(spark, merges)
        return SyncResult(
            self.held_back(),
            self.failures,
            merges,
            counts_df,
            self.marks,
            completeness_df,
        )

    def held_back(self) -> list[str]:
        incomplete_rows = (
            row
            for check_df in self.checks
            for row in check_df.where("NOT complete").collect()
        )
        return sorted(f"{row.source}/{row.entity}" for row in incomplete_rows)

    def stage(self, entities: Sequence[Entity], children_first: bool = False) -> None:
        """Parse the pages of a group and its children once, then stage each entity.

        Parsed records are written to temporary Parquet so each step can prune partitions and
        columns and read default-sized splits. A cached partition cannot be split or partially
        read. Rows for the page index and the rejects are written to separate partitions.
        """
        scans: dict[str, DataFrame] = {}

        def parse_pages(
            dependent_entities: Sequence[Entity],
            scanned_entities: Sequence[Entity],
            build_scan: Callable,
        ) -> None:
            with self._failing(dependent_entities):
                parsed_df = self._with_page_rows(
                    scanned_entities, build_scan(dependent_entities)
                )
                spool = spooled(
                    parsed_df,
                    self.warehouse.spark,
                    partitionBy=_PARSED_PARTITION_COLUMNS,
                    **FAST_WRITE_OPTIONS,
                )
                scan_df = stack.enter_context(spool)
                scans[scanned_entities[0].landed_in] = scan_df.where("NOT noted")
                self._note_pages(scanned_entities, scan_df.where("noted"))

        def stage_entity(entity: Entity) -> None:
            with self._failing([entity]):
                self._write(entity, scans)

        parse_tasks = [
            partial(
                parse_pages,
                entities,
                _get_listing_entities(entities),
                self._scan_listings,
            )
        ]
        if activities := [entity for entity in entities if entity == ACTIVITY]:
            parse_tasks.append(
                partial(parse_pages, activities, activities, self._scan_activities)
            )
        sorted_entities = sorted(entities, key=lambda entity: entity.parent is None)
        with ExitStack() as stack:
            run_concurrently(self.warehouse.spark, parse_tasks)
            for batch in group_entities(
                sorted_entities, lambda entity: children_first and entity.parent is None
            ):
                run_concurrently(
                    self.warehouse.spark,
                    [partial(stage_entity, e) for e in self._sound(batch)],
                )

    def _load(self, entities: Sequence[Entity]) -> Merges:
        self.stage(entities)
        sync = self.sync
        warehouse = self.warehouse
        mergeable_entities = self._sound(entities)
        for target in map(
            warehouse.target, mergeable_entities if sync.all_fields else ()
        ):
            target.add_columns(StructType.fromDDL(f"{ALL_FIELDS} {ALL_FIELDS_TYPE}"))
        options = {"keep_newer": bool(sync.look_back), "should_stop": sync.should_stop}
        return refresh(
            warehouse, warehouse.staging.read(), mergeable_entities, **options
        )

    @contextmanager
    def _failing(self, entities: Sequence[Entity]) -> Iterator[None]:
        """Catch any exception and record it against these entities so the others can continue."""
        try:
            yield
        except Exception as error:
            self.failures.update(dict.fromkeys(entities, error))

    def _sound(self, entities: Sequence[Entity]) -> list[Entity]:
        """Return the given entities, excluding failed entities and their parents."""
        blocked_entities = {
            *self.failures,
            *(entity.parent for entity in list(self.failures)),
        }
        return [entity for entity in entities if entity not in blocked_entities]

    def _for_parsing(self) -> DataFolder:
        return replace(
            self.data, spark=create_isolated_session(self.data.spark, _PARSE_SETTINGS)
        )

    def _scan_listings(self, entities: Sequence[Entity]) -> DataFrame:
        data = self.data
        listing_entities = _get_listing_entities(entities)
        sources_df = data.active_sources().drop("sort_order")
        is_incremental = listing_entities[0].incremental
        if is_incremental:
            self.marks = self._marks(listing_entities, sources_df)
            listings_df = self.marks.drop("mark", "undated_rows")
        else:
            listings_df = build_listings(sources_df, listing_entities)
        if self.sync.hold_back_incomplete:
            listings_df = listings_df.join(
                self._complete_listings(entities, listings_df), LISTING_KEY, "left_semi"
            )
        if is_incremental:
            pages_df = self._worth_parsing(listing_entities, listings_df)
        else:
            pages_df = self._for_parsing().pages(*listing_entities)
        if self.backlog:
            pages_df = pages_df.join(self.backlog.waiting, DELIVERY_KEY, "left_semi")
        relationships = [entity.relationship for entity in entities if entity.parent]
        return scan_changes(
            data, pages_df, listing_entities, listings_df, relationships
        )

    def _marks(
        self, listing_entities: Sequence[Entity], sources_df: DataFrame
    ) -> DataFrame:
        def read_watermarks() -> DataFrame:
            tasks = [
                self.warehouse.target(entity).latest_updates
                for entity in listing_entities
            ]
            latest_updates = dict(
                zip(listing_entities, run_concurrently(self.data.spark, tasks))
            )
            return collect_to_local(
                compute_watermarks(sources_df, latest_updates, self.sync.look_back)
            )

        return (
            self.series.once(("marks", *listing_entities), read_watermarks)
            if self.series
            else read_watermarks()
        )

    def _worth_parsing(
        self, listing_entities: Sequence[Entity], listings_df: DataFrame
    ) -> DataFrame:
        data = self._for_parsing()
        unfiltered_data = self.sync.data
        if not self.series:
            return PageIndex(data, self.warehouse, listing_entities).worth_parsing(
                listings_df
            )
        # Each load in a series may skip different listings, so select pages for all of them.
        index = PageIndex(
            replace(unfiltered_data, spark=data.spark), self.warehouse, listing_entities
        )
        select_pages = partial(index.worth_parsing, self.marks)
        return data.in_runs(
            self.series.once(("pages", *listing_entities), select_pages)
        )

    def _findings(
        self, data: DataFolder, listing_entities: Sequence[Entity]
    ) -> DataFrame:
        check_deliveries = partial(
            judge_deliveries, data, self.warehouse, listing_entities
        )
        if not self.series:
            return check_deliveries()
        return self.series.once(
            ("findings", *listing_entities),
            lambda: collect_to_local(check_deliveries()),
        )

    def _complete_listings(
        self, entities: Sequence[Entity], listings_df: DataFrame
    ) -> DataFrame:
        sync = self.sync
        listing_entities = _get_listing_entities(entities)
        data_to_check = self.data if sync.delivery is None else sync.data
        merged_deliveries_df = self.backlog and self.backlog.merged
        needs_stages = sync.wait_for_stages and STAGE in entities
        findings_df = self._findings(data_to_check, listing_entities)
        check_df = check_extraction(
            data_to_check,
            findings_df,
            listing_entities,
            listings_df,
            merged_deliveries_df,
            needs_stages,
            sync.delivery,
        )
        self.checks.append(check_df := collect_to_local(check_df))
        return check_df.where("complete")

    def _scan_activities(self, activities: Sequence[Entity]) -> DataFrame:
        listings_df = build_listings(
            self.data.active_sources().drop("sort_order"), activities
        )
        scan_df = scan_changes(
            self.data, self._for_parsing().pages(*activities), activities, listings_df
        )
        return scan_df.where(f"reason IS NOT NULL OR {IS_STAGE_CHANGE}")

    def _with_page_rows(
        self, entities: Sequence[Entity], scan_df: DataFrame
    ) -> DataFrame:
        """Return ``due`` records plus a metadata-only ``noted`` row per page to index or reject."""
        if self.sync.hold_back_incomplete:
            return scan_df.where("due").withColumn("noted", lit(False))
        needs_page_row = col("head") if entities[0].incremental else isnotnull("reason")
        page_row_flags = array(when(col("due"), False), when(needs_page_row, True))
        exploded_df = scan_df.withColumn("noted", explode(page_row_flags)).where(
            "noted IS NOT NULL"
        )
        field_exprs = {
            name: expr(f"if(noted, NULL, {quoted(name)})")
            for name in merge_entity_fields(entities)
        }
        return exploded_df.withColumns(field_exprs)

    def _note_pages(
        self, entities: Sequence[Entity], page_metadata_df: DataFrame
    ) -> None:
        """Index parsed pages and record rejects, unless the completeness check handles both."""
        if self.sync.hold_back_incomplete:
            return
        if entities[0].incremental:
            PageIndex(self.data, self.warehouse, entities).add(page_metadata_df)
        else:
            self.warehouse.reject(page_metadata_df)

    def _write(self, entity: Entity, scans: Mapping[str, DataFrame]) -> None:
        listing_entity = entity.parent or entity
        records_df = scans[listing_entity.landed_in].where(
            col("due") & (col("entity") == listing_entity.name)
        )
        if entity == ACTIVITY:
            activities_df = scans[entity.landed_in].where("due")
            records_df = get_latest_stage_changes(
                records_df, activities_df, entity.target.fields
            )
        elif entity.parent:
            records_df = get_linked_records(
                records_df, self.data.landed(entity.landed_in), entity
            )
        # Append when loading a single delivery: it lacks activities for previously staged candidates.
        should_overwrite = entity == ACTIVITY and self.sync.delivery is None
        write = self.warehouse.restage if should_overwrite else self.warehouse.stage
        self.written.append(write(staging_rows(records_df, entity, self.sync.run_time)))


def _get_listing_entities(entities: Sequence[Entity]) -> list[Entity]:
    """Return the top-level entities whose listings must be read to load the given entities."""
    top_level_entities = [entity for entity in entities if not entity.parent]
    return list(
        dict.fromkeys(
            [
                *top_level_entities,
                *(entity.parent for entity in entities if entity.parent),
            ]
        )
    )
