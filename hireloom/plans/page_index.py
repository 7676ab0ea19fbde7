"""Per-page metadata, recorded on first parse so later loads can skip pages they do not need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.entities import Entity, attributes, get_entity_names
from hireloom.operators.joins import filter_new_keys
from hireloom.operators.marks import build_listings, filter_to_listings
from hireloom.operators.sizing import MAX_BROADCAST_ROWS, collect_to_local
from hireloom.plans.deliveries import DELIVERY_KEY
from hireloom.sources.folder import DataFolder
from hireloom.sources.pages import latest_update, parse_replies
from hireloom.storage.scratch import cached
from hireloom.storage.warehouse import REJECT_COLUMNS, Warehouse

_PAGE_COLUMNS = [*DELIVERY_KEY, "scan_id", "page_id", "page", "fetched_at"]
_INDEX_SCHEMA = (
    "source string, entity string, run_no int, scan_id bigint, page_id bigint, page int, "
    "fetched_at timestamp_ltz, reason string, page_count int, latest_update timestamp_ltz"
)


class PageIndex:
    """Page index for a group of entities that share a landing table.

    Landed pages are immutable, so each entry is written once. It holds the rejection ``reason``
    if the page is invalid, its ``page_count`` and the ``latest_update`` of its records.
    """

    def __init__(
        self, data: DataFolder, warehouse: Warehouse, entities: Sequence[Entity]
    ):
        self._data = data
        self._warehouse = warehouse
        self._entities = entities
        (self._landed_in,) = {entity.landed_in for entity in entities}
        self.table = warehouse.table(f"page_index/{self._landed_in}")
        self.table.or_empty(StructType.fromDDL(_INDEX_SCHEMA))

    def worth_parsing(self, listings: DataFrame) -> DataFrame:
        """Return unindexed pages and those updated at or after their listing's ``read_from``."""
        return self._pages_where(
            listings, "indexed IS NULL OR latest_update >= read_from"
        )

    def entries(self) -> DataFrame:
        """Return the index entries of all active sources, parsing any unindexed pages first."""
        sources = self._data.active_sources()
        listings = build_listings(sources.select("source"), self._entities)
        unindexed_pages = self._pages_where(listings, "indexed IS NULL")
        if not unindexed_pages.isEmpty():
            self._parse(filter_to_listings(unindexed_pages, listings, sources))
        return self._stored().join(listings, listings.columns, "left_semi")

    def add(self, parsed_pages: DataFrame) -> None:
        """Index parsed pages, one row each. Invalid pages are quarantined before the commit."""
        entries = parsed_pages.select(self.table.version().schema.names)
        if self.table.version().paths:
            entries = filter_new_keys(entries, self._stored(), _PAGE_COLUMNS)
        write_entries = partial(self.table.write, entries.hint("rebalance"))
        write_rejects = partial(self._warehouse.reject, parsed_pages)
        self.table.extend(
            run_concurrently(self._data.spark, [write_entries, write_rejects])[0]
        )

    def _parse(self, pages: DataFrame) -> None:
        parsed_pages = parse_replies(pages, attributes("updated_at")).withColumns(
            {"latest_update": latest_update(), "body": expr("nvl2(reason, body, NULL)")}
        )
        with cached(
            parsed_pages.select(*REJECT_COLUMNS, "page_count", "latest_update")
        ) as cached_pages:
            self.add(cached_pages)

    def _stored(self) -> DataFrame:
        return self._data.in_runs(self.table.read())

    def _pages_where(self, listings: DataFrame, condition: str) -> DataFrame:
        """Return a superset of the pages of ``listings`` whose index entries match ``condition``.

        Page bodies are never shuffled. Listings are sorted by update time, so each delivery is
        read from its first matching page onward. Later pages that do not match are excluded with
        a broadcast anti join, up to ``MAX_BROADCAST_ROWS`` of them.
        """
        data, entities = self._data, self._entities
        if not self.table.version().paths:
            return data.pages(*entities)
        landed_pages = data.replies(self._landed_in).where(
            col("entity").isin(get_entity_names(entities))
        )
        flagged_pages = (
            filter_to_listings(
                landed_pages.select(_PAGE_COLUMNS), listings, data.active_sources()
            )
            .join(
                self._stored().withColumn("indexed", lit(True)), _PAGE_COLUMNS, "left"
            )
            .selectExpr(
                *DELIVERY_KEY, "page_id", "page", f"({condition}) IS TRUE AS needed"
            )
        )
        with cached(flagged_pages):
            start_pages = (
                flagged_pages.where("needed")
                .groupBy(DELIVERY_KEY)
                .agg(F.min("page").alias("first_page"))
            )
            start_pages = collect_to_local(start_pages)
            excluded_pages = flagged_pages.join(start_pages, DELIVERY_KEY).where(
                "NOT needed AND page >= first_page"
            )
            excluded_pages = collect_to_local(
                excluded_pages.select("page_id").limit(MAX_BROADCAST_ROWS)
            )
        min_run_no = min((row.run_no for row in start_pages.collect()), default=None)
        if min_run_no is None:
            return data.pages(*entities).limit(0)
        pages = replace(data, from_run=min_run_no).pages(*entities)
        pages = pages.join(broadcast(start_pages), DELIVERY_KEY).where(
            "page >= first_page"
        )
        return pages.drop("first_page").join(
            broadcast(excluded_pages), "page_id", "left_anti"
        )
