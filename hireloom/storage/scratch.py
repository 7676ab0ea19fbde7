"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hireloom.storage.files import TemporaryFolder

# Dictionary encoding and statistics take a third of write time, not worth it for files read once.
FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all machines share, as ``spark.checkpoint.dir`` names it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hireloom/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows to the checkpoint directory and read them back, using ``spark`` if given.

    This truncates lineage, freezes any partitioning-dependent values, and gives the optimizer
    accurate size statistics. The files are kept until the application exits.
    """
    return _write_and_read(rows, spark or rows.sparkSession)[1]


@contextmanager
def spooled(
    rows: DataFrame, spark: SparkSession | None = None, **options
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on block exit. ``options`` go to the writer."""
    temp_dir, materialized_df = _write_and_read(
        rows, spark or rows.sparkSession, **options
    )
    try:
        yield materialized_df
    finally:
        temp_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    rows: DataFrame, spark: SparkSession, **options
) -> tuple[TemporaryFolder, DataFrame]:
    temp_dir = TemporaryFolder(spark, f"{get_checkpoint_dir(spark)}/hireloom")
    path = f"{temp_dir.qualified()}/rows"
    rows.write.save(path, "parquet", **options)
    return temp_dir, spark.read.schema(rows.schema).parquet(path)
