"""Upsert changes into a target table by key.

Targets do not enforce key uniqueness, so a key may have several rows. An update overwrites all of
them, and rows are never deleted. A key containing a null never matches.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from hireloom.entities import NEW_FIELDS
from hireloom.functions.text import quoted
from hireloom.operators.conform import align_to_schema, map_columns_by_name
from hireloom.operators.evolution import expand_new_fields
from hireloom.operators.joins import lookup, union_by_name
from hireloom.operators.key_filter import aggregate_for_keys, exclude_keys
from hireloom.storage.scratch import FAST_WRITE_OPTIONS, materialize, spooled
from hireloom.storage.table import Partitions, Table, TableVersion

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedMerge:
    """A merge whose rows are written but not visible to readers until :meth:`commit`.

    Attributes:
        changes: The incoming rows, one per key.
        before: Pre-merge snapshot of the target partitions that the changes map to.
        counts: ``inserted`` and ``updated`` key counts, one row per ``count_by`` group.
        result: The table's next version, or ``None`` if nothing changes.
    """

    table: Table
    changes: DataFrame
    before: DataFrame
    counts: Sequence[Row]
    result: TableVersion | None

    def commit(self) -> PreparedMerge:
        if self.result:
            self.table.publish(self.result)
        logger.info(
            "%s: %d inserted, %d updated", self.table.path, self.inserted, self.updated
        )
        return self

    @property
    def inserted(self) -> int:
        return sum(row.inserted for row in self.counts)

    @property
    def updated(self) -> int:
        return sum(row.updated for row in self.counts)


def classify_changes(
    changes_df: DataFrame,
    target_df: DataFrame,
    change_keys: Sequence[str],
    target_keys: Sequence[str],
    *agg_exprs: Column,
) -> DataFrame:
    """Add each change's ``target_rows`` count and the ``action`` that a merge would take.

    The key lists are matched by position. ``agg_exprs`` are aggregates over each key's target rows.
    The changes are materialized and counted, and the target is filtered to their keys before shuffling.
    """
    if not change_keys or len(change_keys) != len(target_keys):
        raise ValueError(
            f"Cannot match the keys {list(change_keys)} with {list(target_keys)}"
        )
    changes_df = materialize(changes_df)
    keys_df = changes_df.select(*map(quoted, change_keys)).toDF(*target_keys)
    stats_df = aggregate_for_keys(
        target_df,
        keys_df,
        changes_df.count(),
        [F.count("*").alias("_rows"), *agg_exprs],
    )
    stats_df = stats_df.toDF(*change_keys, *stats_df.columns[len(change_keys) :])
    return changes_df.join(stats_df, list(change_keys), "left").selectExpr(
        "* EXCEPT (_rows)",
        "if(_rows IS NULL, 'insert', 'update') AS action",
        "coalesce(_rows, 0) AS target_rows",
    )


def update_matched_rows(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all target rows, updating those whose key matches a change.

    Columns are matched by name. Those missing from the changes keep their existing values.
    """
    update_columns = [
        quoted(column) for column in changes_df.columns if column not in keys
    ]
    updates_df = changes_df.selectExpr(
        *map(quoted, keys), f"struct({', '.join(update_columns)}) AS _new"
    )
    return lookup(target_df, updates_df, keys).selectExpr(
        *(
            (
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in map(quoted, target_df.columns)
        )
    )


def prepare_merge(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    *,
    if_ahead_by: Sequence[Column | str] = (),
    count_by: Sequence[str] = (),
    add_columns: bool = False,
) -> PreparedMerge:
    """Prepare an upsert that reads and rewrites only the affected partitions.

    The table's partitioning must be derived from ``keys``.

    Args:
        changes_df: At most one row per key, with some or all of the table's columns. It is
            evaluated more than once, so materialize it first if it is expensive.
        if_ahead_by: Optional ordering. A change is merged only if it ranks above all rows of its key.
        count_by: Low-cardinality string key columns, such as ``source``, to group the counts by.
        add_columns: Whether to evolve the schema. The changes must include ``NEW_FIELDS``, and on
            commit the table gains a column for each listed field that it lacks.
    """
    version = table.version()
    input_schema = version.schema
    if add_columns and NEW_FIELDS not in input_schema.names:
        input_schema = StructType([*input_schema, changes_df.schema[NEW_FIELDS]])
    changes_df = align_to_schema(
        changes_df,
        input_schema,
        map_columns_by_name(changes_df.columns, input_schema.names),
    )
    group_key = struct(version.partition_to_search().alias("partition"), *count_by)
    group_counts = changes_df.groupBy(group_key.alias("group")).count().collect()
    pruned_version = version.only({tuple(row.group.partition) for row in group_counts})
    before_df = table.read(pruned_version)
    key_count = sum(row["count"] for row in group_counts) if pruned_version.paths else 0

    metrics = _MergeMetrics(count_by)
    compared_df = _compare_with_target(
        changes_df, before_df, keys, if_ahead_by, key_count
    )
    with spooled(
        metrics.watching(compared_df, group_key, len(group_counts)),
        **FAST_WRITE_OPTIONS,
    ) as upserts_df:
        if add_columns:
            # Reuse the spooled changes to avoid recomputation, unless if_ahead_by may have dropped some.
            upserts_df, evolved_schema = expand_new_fields(
                upserts_df, version.schema, changes_df if if_ahead_by else upserts_df
            )
            version = replace(version, schema=evolved_schema)
        counts, affected_partitions = metrics.result()
        update_count = sum(row.updated for row in counts)
        merged_df = _apply_changes(
            table.read(version.only(affected_partitions)),
            upserts_df,
            keys,
            update_count,
        )
        should_write = counts or not (version.number or version.paths)
        next_version = (
            version.followed_by(table.write(merged_df), replacing=affected_partitions)
            if should_write
            else None
        )
    return PreparedMerge(table, changes_df, before_df, counts, next_version)


def _apply_changes(
    target_df: DataFrame, upserts_df: DataFrame, keys: Sequence[str], update_count: int
) -> DataFrame:
    """Apply upserts to the target. ``update_count`` is how many have a non-null ``_rows``.

    Full-row updates need no values from the rows they replace, so only their keys are joined.
    """
    updates_df, inserts_df = (
        upserts_df.where(f"_rows IS {null_check}").drop("_rows")
        for null_check in ("NOT NULL", "NULL")
    )
    if set(updates_df.columns) != set(target_df.columns):
        return union_by_name(
            [update_matched_rows(target_df, updates_df, keys), inserts_df]
        )
    unchanged_df = (
        exclude_keys(target_df, updates_df.select(*map(quoted, keys)), update_count)
        if update_count
        else target_df
    )
    replicated_df = upserts_df.withColumn(
        "_rows", explode(expr("sequence(1, ifnull(_rows, 1))"))
    )
    return unchanged_df.unionByName(replicated_df.drop("_rows")).select(
        *map(quoted, target_df.columns)
    )


def _compare_with_target(
    changes_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    key_count: int,
) -> DataFrame:
    """Add each key's target row count as ``_rows``; drop changes that are not newer by ``order_by``."""
    rank = struct(*order_by)
    agg_exprs = [
        F.count("*").alias("_rows"),
        *([F.max(rank).alias("_rank")] if order_by else []),
    ]
    stats_df = aggregate_for_keys(
        target_df, changes_df.select(*map(quoted, keys)), key_count, agg_exprs
    )
    joined_df = changes_df.join(stats_df, list(keys), "left")
    if not order_by:
        return joined_df
    return joined_df.where(isnull("_rank") | (rank > col("_rank"))).drop("_rank")


class _MergeMetrics:
    """Collects a merge's insert and update counts and affected partitions during the write."""

    def __init__(self, count_by: Sequence[str]):
        self._count_by = count_by
        self._observation = Observation()

    def watching(
        self, compared_df: DataFrame, group_key: Column, num_groups: int
    ) -> DataFrame:
        """Attach an observation that counts inserts and updates per group.

        Observations do not support grouping, but a top-k sketch sized to hold all items is exact.
        """
        item = to_json(group_key.withField("known", isnotnull("_rows")))
        capacity = 2 * num_groups + 8
        item_counts = call_function("approx_top_k", item, lit(capacity), lit(capacity))
        return compared_df.observe(self._observation, item_counts.alias("tally"))

    def result(self) -> tuple[list[Row], Partitions]:
        counts_by_group: dict[tuple, Counter] = {}
        affected_partitions = set()
        for item, count in self._observation.get["tally"]:
            parsed_item = json.loads(item)
            affected_partitions.add(tuple(parsed_item["partition"]))
            counter = counts_by_group.setdefault(
                tuple(map(parsed_item.get, self._count_by)), Counter()
            )
            counter[parsed_item["known"]] += count
        make_row = Row(*self._count_by, "inserted", "updated")
        return [
            make_row(*group, n[False], n[True]) for group, n in counts_by_group.items()
        ], affected_partitions
