"""Size-dependent helpers for broadcasting, collecting and repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(
    df: DataFrame,
    bounded_by: DataFrame | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is at most ``max_rows``.

    Spark estimates an aggregate of a large table to be large, and would shuffle the other side of
    a join before it has runtime statistics. ``bounded_by`` is counted instead of ``df``; pass it
    when it is cheaper to count and ``df`` has at most a few rows for each of its rows.
    """
    df_to_count = df if bounded_by is None else bounded_by
    return broadcast(df) if df_to_count.offset(max_rows).isEmpty() else df


def collect_to_local(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Collect a small summary (a few rows per source) into a local DataFrame to compute it only once."""
    return (spark or df.sparkSession).createDataFrame(df.toArrow(), df.schema)


def repartition_if_few_splits(scan_df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits; otherwise return it as is."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() * 2 > num_cores:
        return scan_df
    return scan_df.repartition(num_cores, unique_column)
