"""Audit report of staging-only loads, with one load per delivery."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hireloom.concurrency import run_concurrently
from hireloom.entities import CHILD_ENTITIES, ENTITIES_BY_MODE, get_entity_names
from hireloom.operators.joins import union_by_name
from hireloom.plans.changes import DEFAULT_RUN_TIME
from hireloom.plans.sync import (
    IncompleteListingsError,
    StagingLoadSeries,
    StageResult,
    create_fixed_schema_sync,
)
from hireloom.storage.warehouse import open_folders

_JOURNAL_SCHEMA = (
    "mode string, run_no int, held_back array<string>, staged_keys bigint, "
    "log_type string, log_message string"
)


def load_journal(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stage each dimension and fact delivery as a separate load and return one row per load.

    Each row contains the listings ``held_back`` because of missing pages, the number of
    ``staged_keys`` (excluding stages and activities), and the load's run log entry.
    """
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)

    def stage_run(mode: str, run_no: int, series: StagingLoadSeries) -> StageResult:
        sync = create_fixed_schema_sync(
            data, warehouse, run_time, hold_back_incomplete=True, delivery=run_no
        )
        try:
            return sync.stage(*ENTITIES_BY_MODE[mode], series=series)
        except IncompleteListingsError as error:
            return error.result

    def stage_runs_in_order(mode: str) -> list[DataFrame]:
        runs = (
            data.read(ENTITIES_BY_MODE[mode][0].landed_in)
            .select("run_no")
            .distinct()
            .collect()
        )
        series = StagingLoadSeries()
        return [
            _build_journal_rows(mode, run_no, stage_run(mode, run_no, series))
            for (run_no,) in sorted(runs)
        ]

    dim_dfs, fact_dfs = run_concurrently(
        spark, [partial(stage_runs_in_order, m) for m in ("DIM", "FACT")]
    )
    return union_by_name(
        [spark.createDataFrame([], _JOURNAL_SCHEMA).limit(0), *dim_dfs, *fact_dfs]
    )


def _build_journal_rows(mode: str, run_no: int, result: StageResult) -> DataFrame:
    top_level_df = result.staged.where(
        ~col("entity").isin(get_entity_names(CHILD_ENTITIES))
    )
    staged_keys = top_level_df.select("source", "entity", "id").distinct()
    return union_by_name([staged_keys, result.logged]).select(
        lit(mode).alias("mode"),
        lit(run_no).alias("run_no"),
        lit(result.held_back).cast("array<string>").alias("held_back"),
        count("id").alias("staged_keys"),
        *(F.max(column).alias(column) for column in ("log_type", "log_message")),
    )
