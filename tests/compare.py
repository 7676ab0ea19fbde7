"""Helpers for comparing Spark results with rows from DuckDB or plain Python."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = DataFrame | Iterable[Mapping]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def df_from_columns(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def df_from_rows(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def to_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    values = [
        tuple(row.values()) for row in to_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match, including duplicates, ignoring row and column order."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} of {actual_counts.total()} rows are unexpected: {list(unexpected)[:3]}\n"
            f"{missing.total()} of {expected_counts.total()} rows are lacking: {list(missing)[:3]}"
        )


def _to_multiset(rows: Rows) -> Counter:
    rows = to_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, _to_hashable(row[name])) for name in sorted(row)) for row in rows
    )


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.11g}"
    if isinstance(value, dict):
        return tuple(value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
