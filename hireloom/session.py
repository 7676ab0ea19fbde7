"""Spark session helpers and tuned defaults. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes partitions and files, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even small updates span many partition directories: write on all cores and avoid a listing job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A single sync generates more code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "hireloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources are left to ``spark-submit``."""
    settings = SETTINGS | dict(overrides or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default of 64 MB costs each task several times that in off-heap buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit.

    The overrides are visible to other threads using the session, so keep the block short.
    """
    with _SETTINGS_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def create_isolated_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Create a session with the settings of ``spark`` plus overrides that affect no other session."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in (dict(inherited) | dict(values)).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def with_session_settings(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` via :func:`create_isolated_session` so it is planned with the given settings."""
    spark = df.sparkSession
    view_name = f"hireloom_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return create_isolated_session(spark, values).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
