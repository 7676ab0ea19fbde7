"""Streams that upsert the latest version of each key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, struct, to_json

from hireloom.concurrency import run_concurrently
from hireloom.entities import (
    APPLICATION,
    IS_STAGE_CHANGE,
    MERGE_KEY,
    attributes,
    related_id_fields,
)
from hireloom.functions.text import number, quoted
from hireloom.functions.times import parse_timestamp
from hireloom.operators.conform import target_rows
from hireloom.operators.marks import compute_watermarks
from hireloom.operators.merge import prepare_merge
from hireloom.plans.changes import DEFAULT_RUN_TIME, scan_changes, version_order
from hireloom.plans.refresh import prepare_entity_merge
from hireloom.sources.links import LINK_KEY
from hireloom.sources.pages import FETCH_ORDER, read_records
from hireloom.storage.warehouse import ID_RANGE, REJECT_COLUMNS, open_folders
from hireloom.streaming.runner import (
    FILES_PER_BATCH,
    catch_up,
    get_keyed_state_conf,
    get_latest_updates,
)

# The last number in an activities URL is the candidate ID.
_LINK_PARTITIONS = {
    "source": "source",
    "id_range": ID_RANGE.format("regexp_extract(url, '([0-9]+)[^0-9]*$')"),
}


def stream_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge application pages into the target table as they land, and return its contents.

    The result matches a single batch sync over the same pages. To ensure this, watermarks are fixed
    on the first run and each key's latest version is kept in state, so stale late arrivals never
    reach the target. Columns added to the target between runs are populated as well.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    pages = data.stream("fact_pages", files_per_batch).where(
        col("entity") == APPLICATION.name
    )
    target = warehouse.target_or_empty(APPLICATION)
    initial_watermarks = warehouse.table("stream_sync/marks")
    if not initial_watermarks.exists():
        initial_watermarks.replace(target.latest_updates())

    watermarks = compute_watermarks(
        data.active_sources(), {APPLICATION: initial_watermarks.read()}
    )
    entity = warehouse.as_stored(APPLICATION)
    scan_df = scan_changes(data, pages, [entity], watermarks).where(
        "due OR reason IS NOT NULL"
    )
    # Keep invalid pages in the record stream, each under its own key, to avoid parsing pages twice.
    reject_exprs = (
        expr("nvl2(reason, page_id, NULL) AS unsound_id"),
        expr(f"nvl2(reason, struct({', '.join(REJECT_COLUMNS)}), NULL) AS unsound"),
    )
    conformed_df = target_rows(scan_df, entity, run_time, *FETCH_ORDER, *reject_exprs)
    added_columns = [
        name for name in entity.target.columns if name not in APPLICATION.target.columns
    ]
    latest_df = _get_latest_versions(conformed_df, packed=["country", *added_columns])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changes = batch_df.where("unsound_id IS NULL").drop("unsound_id", "unsound")
        prepare_upsert = partial(prepare_entity_merge, warehouse, entity, changes)
        write_rejects = partial(warehouse.reject, batch_df.select("unsound.*"))
        run_concurrently(spark, [prepare_upsert, write_rejects])[0].commit()

    catch_up(
        latest_df,
        warehouse,
        "stream_sync",
        upsert_batch,
        "update",
        get_keyed_state_conf(spark),
    )
    return target.read()


def stream_latest_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest stage change for each activities link as its pages land."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    fields = attributes("code", "created_at", "stage_type") | related_id_fields("user")
    stage_changes = (
        read_records(data.stream("activity_pages", files_per_batch), fields)
        .where(IS_STAGE_CHANGE)
        .select(
            *LINK_KEY,
            number("id").alias("activity_id"),
            "stage_type",
            "user_id",
            parse_timestamp("created_at").alias("created_at"),
            *FETCH_ORDER,
        )
    )
    latest_df = get_latest_updates(
        stage_changes, LINK_KEY, ["activity_id", *FETCH_ORDER]
    ).drop(*FETCH_ORDER)
    table = warehouse.table("latest_activity", _LINK_PARTITIONS).or_empty(
        latest_df.schema
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        prepare_merge(table, batch_df, LINK_KEY).commit()

    catch_up(
        latest_df,
        warehouse,
        "latest_activity",
        upsert_batch,
        "update",
        get_keyed_state_conf(spark),
    )
    return table.read()


def _get_latest_versions(df: DataFrame, packed: Sequence[str]) -> DataFrame:
    """Emit each key's latest version, storing the ``packed`` columns in state as one JSON string.

    Spark cannot restart a stream whose state schema has changed.
    """
    quoted_columns = [*map(quoted, packed)]
    serialized_df = df.withColumn("_packed", to_json(struct(*quoted_columns))).drop(
        *packed
    )
    latest_df = get_latest_updates(
        serialized_df, ["unsound_id", *MERGE_KEY], version_order()
    )
    deserialized_df = latest_df.withColumn(
        "_packed", from_json("_packed", df.select(quoted_columns).schema)
    )
    return deserialized_df.select("*", "_packed.*").drop("_packed", *FETCH_ORDER)
