"""Jobs that backfill a warehouse or repair data issues left by incremental loads."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, format_string, greatest, lit, zeroifnull

from hireloom.concurrency import run_concurrently
from hireloom.entities import APPLICATION, CANDIDATE, MERGE_KEY
from hireloom.functions.json_values import parse_string_array
from hireloom.functions.text import present, quoted
from hireloom.functions.times import parse_timestamp, utc_now
from hireloom.operators.conform import target_rows
from hireloom.operators.joins import lookup, union_by_name
from hireloom.operators.marks import (
    DEFAULT_WATERMARK,
    is_in_load_window,
    filter_to_listings,
    compute_watermarks,
)
from hireloom.operators.merge import classify_changes
from hireloom.operators.sizing import broadcast_if_small
from hireloom.operators.versions import get_current_rows, deduplicate_by_order
from hireloom.plans.changes import DEFAULT_RUN_TIME, read_active_pages, version_order
from hireloom.plans.refresh import COUNTS_MESSAGE, prepare_entity_merge
from hireloom.sources.pages import FETCH_ORDER, read_records
from hireloom.storage.scratch import materialize, spooled
from hireloom.storage.warehouse import open_folders, open_warehouse


def sync_run_by_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill application deliveries as if each had been synced on arrival.

    A delivery can only advance a source's watermark, and only to its own latest timestamp. The
    watermark for each delivery is therefore a running maximum, so the whole backlog needs just one
    parse and one merge, regardless of the number of deliveries.

    Returns:
        One row per delivery and source, with the starting watermark (``mark``) and the number of
        ids ``inserted``, ``updated`` and ``skipped``.
    """
    start = utc_now()
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    with warehouse.failures_logged(start):
        sources = data.active_sources()
        target = warehouse.target_or_empty(APPLICATION)
        initial_watermarks = compute_watermarks(
            sources, {APPLICATION: target.latest_updates()}
        )
        pages = filter_to_listings(data.pages(APPLICATION), initial_watermarks, sources)
        entity = warehouse.as_stored(APPLICATION)
        existing = target.read()
        records = read_records(pages, entity.target.fields)
        rows = target_rows(
            records, entity, run_time, "run_no", "read_from", *FETCH_ORDER
        )
        incoming = deduplicate_by_order(
            rows, [*MERGE_KEY, "run_no"], version_order()
        ).drop(*FETCH_ORDER)
        incoming = _add_watermarks(
            materialize(incoming.withColumn("updated", parse_timestamp("updated_at")))
        )

        latest = deduplicate_by_order(incoming.where("loaded"), MERGE_KEY, ["run_no"])
        changes = latest.select(*map(quoted, entity.target.columns))
        compute_counts = partial(materialize, _count_by_run(incoming, existing))
        prepare = partial(prepare_entity_merge, warehouse, APPLICATION, changes)
        counts, merge = run_concurrently(spark, [compute_counts, prepare])
        merge.commit()
    warehouse.log_runs(
        _build_delivery_log(data.read(APPLICATION.landed_in), counts), start
    )
    return counts


def _build_delivery_log(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Build one log entry per delivery, including deliveries with no applications."""
    totals = [zeroifnull(F.sum(column)) for column in ("inserted", "updated")]
    message = format_string(f"Delivery %d. {COUNTS_MESSAGE}", "run_no", *totals)
    deliveries = union_by_name([pages.select("run_no"), counts]).groupBy("run_no")
    return deliveries.agg(
        lit("SUCCESS").alias("log_type"), message.alias("log_message")
    )


def _add_watermarks(incoming: DataFrame) -> DataFrame:
    """Add the delivery's starting watermark (``mark``) and flag rows at or after it as ``loaded``."""
    deliveries = incoming.groupBy("source", "run_no", "read_from").agg(
        F.max("updated").alias("top")
    )
    run_window = Window.partitionBy("source").orderBy("run_no")
    prior_runs_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    watermark = greatest("read_from", F.max("top").over(prior_runs_window))
    watermarks = materialize(
        deliveries.select("source", "run_no", watermark.alias("mark"))
    )
    with_watermarks = lookup(
        incoming, broadcast_if_small(watermarks), ["source", "run_no"], "inner"
    )
    return with_watermarks.withColumn(
        "loaded", expr("coalesce(updated >= mark, false)")
    )


def _count_by_run(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    # Each key has at most one row per delivery, so the window partitions stay small.
    first_load = F.min(expr("if(loaded, run_no, NULL)")).over(
        Window.partitionBy(*MERGE_KEY)
    )
    classified = classify_changes(incoming, existing, MERGE_KEY, MERGE_KEY).withColumn(
        "first_load", first_load
    )
    flagged = classified.withColumn(
        "new", expr("action = 'insert' AND run_no = first_load")
    )
    return flagged.groupBy("run_no", "source", "mark").agg(
        expr("count_if(loaded AND new) AS inserted"),
        expr("count_if(loaded AND NOT new) AS updated"),
        expr("count_if(NOT loaded) AS skipped"),
    )


def full_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Reload all landed applications, ignoring source watermarks, and return the repaired target.

    Unlike the sync, this overwrites a key only with a strictly newer version.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    target = warehouse.target(APPLICATION)
    entity = warehouse.as_stored(APPLICATION)
    records = read_records(read_active_pages(data, entity), entity.target.fields)
    rows = target_rows(
        records.where(is_in_load_window([entity], DEFAULT_WATERMARK)),
        entity,
        run_time,
        *FETCH_ORDER,
    )
    with spooled(
        deduplicate_by_order(rows, MERGE_KEY, version_order()).drop(*FETCH_ORDER)
    ) as latest:
        prepare_entity_merge(warehouse, APPLICATION, latest, only_newer=True).commit()
    return target.read()


def target_cleanup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a typed, deduplicated candidates table with missing values normalized to null."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    candidates = warehouse.read(CANDIDATE.target)
    current = get_current_rows(
        candidates, MERGE_KEY, (), count("*").alias("former_rows")
    )
    typed = current.select(
        *MERGE_KEY,
        *(parse_timestamp(name).alias(name) for name in ("created_at", "updated_at")),
        *(
            present(name).alias(name)
            for name in ("first_name", "last_name", "email", "phone")
        ),
        parse_string_array("tags").alias("tags"),
        present("country").alias("country"),
        "former_rows",
    )
    return warehouse.table("candidates_typed").replace(typed)
