"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hireloom.functions.text import quoted


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` on same-named keys, allowing Spark's skew join optimization.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A table that was just aggregated to one row per key does not, so a plain join would
    send the hot key to a single task. Packing the join keys into a struct gives each side its own
    shuffle, and lets Spark broadcast the table if its runtime size allows.
    """
    key_list = ", ".join(map(quoted, keys))
    if not match_nulls:
        table = table.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
    join_key_expr = f"struct({key_list}) AS _key"
    lookup_df = table.selectExpr(join_key_expr, f"* EXCEPT ({key_list})")
    return rows.selectExpr("*", join_key_expr).join(lookup_df, "_key", how).drop("_key")


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    ``existing_df`` is first semi-joined to the incoming keys to avoid shuffling it for a few rows.
    """
    matched_keys_df = existing_df.select(*keys).join(
        rows.select(*keys), list(keys), "left_semi"
    )
    return rows.join(matched_keys_df, list(keys), "left_anti").select(
        *map(quoted, rows.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
