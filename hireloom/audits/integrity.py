"""Integrity audits for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, isnotnull, length, lit

from hireloom.entities import (
    ACTIVITY,
    APPLICATION,
    FOREIGN_KEYS,
    JOB,
    MERGE_KEY,
    Entity,
)
from hireloom.functions.text import present
from hireloom.operators.joins import union_by_name
from hireloom.plans.refresh import get_staged_changes
from hireloom.storage.warehouse import Warehouse, open_folders, open_warehouse


def orphan_references(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count child rows for each foreign key value that has no parent row in the same source."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    key = ["entity", *MERGE_KEY]
    references_df = union_by_name(
        _get_foreign_key_values(warehouse, child)
        for child in (APPLICATION, JOB, ACTIVITY)
    )
    reference_counts_df = references_df.groupBy(references_df.columns).agg(
        count("*").alias("child_rows")
    )
    parent_keys_df = warehouse.stacked(*FOREIGN_KEYS.values()).select(key).distinct()
    return reference_counts_df.join(parent_keys_df, key, "left_anti").selectExpr(
        "child_table", "column_name", "source", "id AS orphan_id", "child_rows"
    )


def _get_foreign_key_values(warehouse: Warehouse, child: Entity) -> DataFrame:
    """Unpivot the current rows of ``child`` into one row per populated foreign key."""
    fk_columns = [column for column in child.target.fields if column in FOREIGN_KEYS]
    stack_args = ", ".join(
        f"'{column}', '{FOREIGN_KEYS[column].name}', {column}" for column in fk_columns
    )
    references_df = warehouse.current(child, *fk_columns).selectExpr(
        f"'{child.target.name}' AS child_table",
        "source",
        f"stack({len(fk_columns)}, {stack_args}) AS (column_name, entity, id)",
    )
    return references_df.where(isnotnull(present("id")))


def merge_change_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return old and new values for each cell that merging the staged applications would change."""
    data, warehouse = open_folders(spark, data_dir, warehouse_dir)
    fields = APPLICATION.target.fields
    columns = [
        column for column, path in fields.items() if path not in APPLICATION.blanked
    ]
    values_array = array(*map(present, columns))
    current_df = warehouse.current(APPLICATION, *columns).select(
        *MERGE_KEY, values_array.alias("old_value")
    )
    staged_df = get_staged_changes(data.read("staged_rows"), APPLICATION)
    return (
        current_df.join(
            staged_df.select(*MERGE_KEY, values_array.alias("new_value")),
            list(MERGE_KEY),
        )
        .withColumn("column_name", lit(columns))
        .selectExpr(*MERGE_KEY, "inline(arrays_zip(column_name, old_value, new_value))")
        .where("old_value IS DISTINCT FROM new_value")
    )


def profile_columns(df: DataFrame, group_column: str) -> DataFrame:
    """Profile missing and populated values in every other string column, per ``group_column``."""
    columns = [column for column in df.columns if column != group_column]
    value_counts_df = (
        df.unpivot(group_column, columns, "column_name", "value")
        .groupBy(group_column, "column_name", "value")
        .count()
        .withColumn("filled", present("value"))
    )
    metric_conditions = {
        "null_rows": "value IS NULL",
        "empty_rows": "value = ''",
        "none_rows": "value = 'None'",
        "nan_rows": "value = 'nan'",
        "filled_rows": "filled IS NOT NULL",
    }
    return value_counts_df.groupBy(group_column, "column_name").agg(
        *(
            expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        ),
        count("filled").alias("distinct_values"),
        F.max(length("filled")).alias("max_length"),
    )


def column_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the missing-value representations and cardinality of applications, per source."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return profile_columns(warehouse.read(APPLICATION.target), "source")
