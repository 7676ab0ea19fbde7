"""Track which deliveries a warehouse has merged, so a scheduled sync parses only pending ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hireloom.entities import Entity, get_entity_names
from hireloom.operators.joins import union_by_name
from hireloom.operators.marks import LISTING_KEY
from hireloom.operators.sizing import collect_to_local
from hireloom.sources.folder import DataFolder
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse

DELIVERY_KEY = [*LISTING_KEY, "run_no"]

_NO_RUN_SENTINEL = 2**31 - 1


@dataclass(frozen=True)
class DeliveryBacklog:
    """Pending (``waiting``) and ``merged`` deliveries for each active source and listed entity.

    The ``ledger`` table records each merged delivery with its page count, so late-arriving pages
    make it pending again. A new warehouse has no ledger, so all deliveries are pending.
    """

    ledger: Table
    waiting: DataFrame
    merged: DataFrame

    @classmethod
    def of(
        cls, data: DataFolder, warehouse: Warehouse, entities: Sequence[Entity]
    ) -> DeliveryBacklog:
        """Build the backlog from page counts, without reading page bodies."""
        pages_df = union_by_name(
            map(data.replies, sorted({entity.landed_in for entity in entities}))
        )
        page_counts_df = (
            pages_df.where(col("entity").isin(get_entity_names(entities)))
            .groupBy(DELIVERY_KEY)
            .count()
        )
        ledger = warehouse.table("merged_deliveries").or_empty(page_counts_df.schema)
        active_df = page_counts_df.join(data.active_sources(), "source", "left_semi")
        recorded_df = ledger.read().distinct().withColumn("done", lit(True))
        status_df = collect_to_local(
            active_df.join(recorded_df, page_counts_df.columns, "left")
        )
        return cls(
            ledger,
            status_df.where("done IS NULL").drop("done"),
            status_df.where("done"),
        )

    def narrowed(self, data: DataFolder) -> DataFolder:
        """Return the data folder restricted to runs from the earliest pending delivery onward."""
        first_run = self.waiting.agg(F.min("run_no")).first()[0]
        return replace(
            data, from_run=_NO_RUN_SENTINEL if first_run is None else first_run
        )

    def record(
        self, merged_entities: Sequence[Entity], extraction_df: DataFrame | None
    ) -> None:
        """Record these entities' pending deliveries as merged, excluding incomplete listings."""
        merged_df = self.waiting.where(
            col("entity").isin(get_entity_names(merged_entities))
        )
        if extraction_df is not None:
            merged_df = merged_df.join(
                extraction_df.where("complete"), LISTING_KEY, "left_semi"
            )
        self.ledger.append(merged_df.coalesce(1))
