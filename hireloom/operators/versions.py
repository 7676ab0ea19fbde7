"""Deduplicate record versions and copies to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from hireloom.functions.text import quoted
from hireloom.functions.times import parse_timestamp


def deduplicate_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *agg_exprs: Column,
) -> DataFrame:
    """Keep each key's greatest row by ``order_by``, breaking ties by columns from left to right.

    Nulls rank lowest. This uses an aggregate rather than a window, so each task reduces a key to
    one row before the shuffle, however many duplicates it has. ``agg_exprs`` are additional
    aggregates over all rows of the key.
    """
    value_list = ", ".join(
        quoted(column) for column in df.columns if column not in keys
    )
    sort_struct = struct(*order_by, expr(f"struct({value_list}) AS row"))
    # Keys are listed coarse to fine. Reverse them, as Spark sorts faster if the leading key varies.
    deduped_df = df.groupBy(*map(quoted, reversed(keys))).agg(
        F.max(sort_struct).alias("_best"), *agg_exprs
    )
    key_list = ", ".join(map(quoted, keys))
    return deduped_df.selectExpr(
        *map(quoted, keys), "_best.row.*", f"* EXCEPT ({key_list}, _best)"
    )


def get_current_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = (), *agg_exprs: Column
) -> DataFrame:
    """Return the most recently updated row for each key, breaking ties by greatest column values.

    If ``columns`` is given, columns to the right of the required ones are pruned, since they can
    only break ties between rows that give the same output.
    """
    input_columns = df.columns
    timestamp_columns = ["updated_at"] if "updated_at" in input_columns else []
    if columns:
        input_columns = input_columns[
            : 1 + max(map(input_columns.index, [*keys, *columns, *timestamp_columns]))
        ]
        df = df.selectExpr(*map(quoted, input_columns))
    current_df = deduplicate_by_order(
        df, keys, [parse_timestamp(column) for column in timestamp_columns], *agg_exprs
    )
    return (
        current_df.drop(*set(input_columns) - {*keys, *columns})
        if columns
        else current_df
    )
