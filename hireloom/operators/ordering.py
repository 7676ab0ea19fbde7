"""Skew-tolerant row numbering and lag/lead within groups of any size.

A window function sends each group to one task. These operators range-partition the rows instead,
splitting a large group into consecutive *slices* of normal size. Each slice is processed on its
own, and only a per-slice summary is used to resolve values across slice boundaries.

``order_by`` must have no ties within a group. Null is treated as a regular group key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lead, struct

from hireloom.operators.sizing import broadcast_if_small
from hireloom.storage.scratch import materialize

_SLICE_GROUP_KEY = ["_slice", "_group"]


@dataclass(frozen=True)
class SortedGroups:
    """Range-partitioned rows, sorted within each group."""

    sliced: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(*_SLICE_GROUP_KEY, "_place")

    def where(self, condition: Column | str) -> SortedGroups:
        return SortedGroups(self.sliced.where(condition))

    def with_previous(self, name: str, *columns: str) -> SortedGroups:
        """Add a struct of the preceding row's ``columns``, null in a group's first row."""
        return self._with_neighbour(name, struct(*columns), -1)

    def with_next(self, name: str, *columns: str) -> SortedGroups:
        """Add a struct of the following row's ``columns``, null in a group's last row."""
        return self._with_neighbour(name, struct(*columns), 1)

    def _with_neighbour(self, name: str, value: Column, offset: int) -> SortedGroups:
        boundary_agg = F.min if offset > 0 else F.max
        boundaries_df = self.sliced.groupBy("_slice").agg(
            boundary_agg(struct("_place", "_group", value.alias("_across"))).alias(
                "edge"
            )
        )
        # This global window is cheap: it holds only one row per slice (Spark partition).
        global_window = Window.partitionBy(isnull("_slice")).orderBy("_slice")
        adjacent_slice = lag("_slice", offset).over(global_window).alias("_slice")
        carryover_df = boundaries_df.select(
            adjacent_slice, "edge._group", "edge._across"
        )

        in_slice_value = lead(value, offset).over(
            Window.partitionBy(_SLICE_GROUP_KEY).orderBy("_place")
        )
        joined_df = self.sliced.withColumn(name, in_slice_value).join(
            carryover_df, _SLICE_GROUP_KEY, "left"
        )
        return SortedGroups(
            joined_df.withColumn(name, coalesce(name, "_across")).drop("_across")
        )


def sort_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> SortedGroups:
    """Sort rows within groups.

    Range partition bounds are sampled, which recomputes ``df`` from its last shuffle onward.
    The bounds are nondeterministic, so the result is materialized.
    """
    sorted_df = df.orderBy(*group_by, *order_by).selectExpr(
        "*", "spark_partition_id() AS _slice", "monotonically_increasing_id() AS _place"
    )
    return SortedGroups(materialize(sorted_df).withColumn("_group", struct(*group_by)))


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_number`` within each group, and the group size as ``group_rows``."""
    sliced_df = sort_within_groups(df, group_by, order_by).sliced
    slice_stats_df = sliced_df.groupBy(_SLICE_GROUP_KEY).agg(
        F.max("_place").alias("last"), count("*").alias("rows")
    )
    group_window = Window.partitionBy("_group")
    offsets_df = slice_stats_df.select(
        *_SLICE_GROUP_KEY,
        (F.sum("rows").over(group_window.orderBy("_slice")) - col("last")).alias(
            "_offset"
        ),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    return sliced_df.join(broadcast_if_small(offsets_df), _SLICE_GROUP_KEY).selectExpr(
        "* EXCEPT (_slice, _group, _place, _offset)", "_place + _offset AS row_number"
    )
