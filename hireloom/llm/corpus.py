"""Helpers for reading a corpus, assigning unique row ids and adding columns."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.functions.text import quoted
from hireloom.llm.arrays import chunk_texts
from hireloom.operators.ordering import add_row_numbers
from hireloom.operators.sizing import repartition_if_few_splits
from hireloom.session import use_small_arrow_batches

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, repartitioning across all cores if small.

    Also calls :func:`use_small_arrow_batches` on the session, since text rows are large.
    """
    use_small_arrow_batches(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return repartition_if_few_splits(df, quoted(df.columns[0]))


def add_row_ids(docs_df: DataFrame) -> DataFrame:
    """Pack each document into a ``doc`` struct and add a unique ``row`` id ordered by ``doc_id``.

    If ``doc_id`` is unique and non-null, it is used directly. Otherwise the rows are numbered (null
    ids last) and materialized. The row ids do not depend on how the input is partitioned.
    """
    packed_df = docs_df.select(struct("*").alias("doc"))
    if docs_df.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return packed_df.selectExpr("bigint(doc.doc_id) AS row", "doc")
    order_by = [asc_nulls_last("doc.doc_id"), xxhash64(to_json("doc"))]
    numbered_df = add_row_numbers(
        packed_df.withColumn("corpus", lit(0)), ["corpus"], order_by
    )
    return numbered_df.selectExpr("row_number AS row", "doc")


def unpack_docs(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Expand the ``doc`` struct and append ``new_cols``, which replace fields of the same name."""
    passthrough_cols = [
        name
        for name in packed_df.schema["doc"].dataType.names
        if name.lower() not in new_cols
    ]
    # Name the columns after the select, or a new column could resolve to a doc field instead of
    # a column of packed_df.
    return packed_df.select(
        *(col("doc")[n] for n in passthrough_cols), *new_cols.values()
    ).toDF(*passthrough_cols, *new_cols)


def with_struct_fields(docs_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once."""
    packed_df = docs_df.select(struct("*").alias("doc"), struct_col.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_docs(packed_df, **{name: col("result")[name] for name in field_names})


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = 1 << 19,
) -> Column:
    """Apply ``func`` to Arrow chunks of UTF-8 texts. It must return one result per text."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        return pa.chunked_array(results, return_type).combine_chunks()

    # Mark the UDF nondeterministic, or Spark evaluates it a second time to filter on its result.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        to_utf8_bytes(text)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def compute_num_tasks(
    spark: SparkSession, total_size: float, max_per_task: float
) -> int:
    """Return a task count that uses all cores and keeps each task's share within ``max_per_task``."""
    return max(spark.sparkContext.defaultParallelism, ceil(total_size / max_per_task))
