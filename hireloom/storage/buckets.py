"""Parquet files bucketed and sorted by ``id``, so that per-key operations avoid a shuffle.

Spark only reads bucketing metadata from its catalog. The tables registered for this purpose are
external, so dropping one does not delete its files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from hireloom.storage.files import NULL_PARTITION, Location, parse_partition_values

_MAX_FILE_BYTES = 256 << 20
_MIN_BUCKET_BYTES = 16 << 20


def estimate_bucket_count(spark: SparkSession, paths: Sequence[str]) -> int:
    """Estimate a bucket count that uses every core and limits file size in the largest directory."""
    sizes = [Location(spark, path).size() for path in paths]
    parallelism = min(
        spark.sparkContext.defaultParallelism, sum(sizes) // _MIN_BUCKET_BYTES
    )
    return max(1, parallelism, ceil(max(sizes, default=0) / _MAX_FILE_BYTES))


def write_bucketed(
    df: DataFrame, path: str, partition_cols: Sequence[str], num_buckets: int
) -> None:
    """Write to a new directory, with one file per partition and bucket unless it is very large."""
    bucketed_df = df.withColumn("_bucket", pmod(F.hash("id"), lit(num_buckets)))
    writer = (
        bucketed_df.hint("rebalance", *partition_cols, "_bucket").drop("_bucket").write
    )
    table_name = f"hireloom_{uuid4().hex}"
    try:
        bucketed_writer = (
            writer.partitionBy(*partition_cols).bucketBy(num_buckets, "id").sortBy("id")
        )
        bucketed_writer.saveAsTable(table_name, "parquet", path=path)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    partition_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read partitions written by :func:`write_bucketed` as one table, with the partition columns.

    The table name is a hash of its definition, so all readers of the same directories share it.
    """
    partition_fields = [StructField(column, StringType()) for column in partition_cols]
    table_schema = StructType(
        [
            *(field for field in schema if field.name not in partition_cols),
            *partition_fields,
        ]
    )
    root = paths[0].rsplit("/", len(partition_cols))[0]
    table_ddl = f"""({table_schema.toDDL()}) USING parquet PARTITIONED BY ({", ".join(partition_cols)})
        CLUSTERED BY (id) SORTED BY (id) INTO {num_buckets} BUCKETS LOCATION {_sql_string_literal(root)}"""
    partition_clauses = " ".join(
        _partition_clause(path, partition_cols) for path in paths
    )
    table_name = (
        f"hireloom_{sha256((table_ddl + partition_clauses).encode()).hexdigest()[:32]}"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")
    return spark.table(table_name)


def _partition_clause(path: str, partition_cols: Sequence[str]) -> str:
    values = zip(partition_cols, parse_partition_values(path, len(partition_cols)))
    spec = ", ".join(
        f"{column} = {_sql_string_literal(value or NULL_PARTITION)}"
        for column, value in values
    )
    return f"PARTITION ({spec}) LOCATION {_sql_string_literal(path)}"


def _sql_string_literal(value: str) -> str:
    """Quote a string as a SQL literal. Also escapes ``$`` to prevent variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
