"""Conform records to the schemas of their target tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from hireloom.entities import ALL_FIELDS, NEW_FIELDS, Entity
from hireloom.functions.json_values import get_json_text_sql, parse_string_array
from hireloom.functions.text import number, present, quoted
from hireloom.functions.times import format_audit_datetime, parse_timestamp
from hireloom.operators.joins import lookup
from hireloom.operators.sizing import broadcast_if_small, collect_to_local


def target_rows(
    records: DataFrame, entity: Entity, run_time: datetime, *extra_columns: Column | str
) -> DataFrame:
    """Project records onto the entity's target columns, with ``run_time`` as the audit timestamp.

    The records must include their source's ``country``. ``extra_columns`` are appended at the end.
    """
    fields = entity.target.fields
    overrides = {
        column: lit("") for column, path in fields.items() if path in entity.blanked
    }
    overrides["creation_dtm"] = lit(format_audit_datetime(run_time))
    overrides[NEW_FIELDS] = F.filter(
        NEW_FIELDS,
        lambda leaf: isnotnull(leaf.value) & ~leaf.path.isin("id", *fields.values()),
    )
    columns = [
        overrides[c].alias(c) if c in overrides else quoted(c)
        for c in entity.target.columns
    ]
    return records.select(*columns, *extra_columns)


def cast_from_string(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for values that cannot be parsed."""
    if isinstance(data_type, StringType):
        return col(quoted(column))
    if isinstance(data_type, TimestampType):
        return parse_timestamp(column)
    if isinstance(data_type, LongType):
        return number(column)
    if isinstance(data_type, ArrayType):
        return parse_string_array(column).try_cast(data_type)
    return present(column).try_cast(data_type)


def map_columns_by_name(
    view_columns: Sequence[str], target_columns: Sequence[str]
) -> dict[str, str]:
    """Map target columns to view columns of the same name. Raise if the view has extra columns."""
    if unknown_columns := [
        column for column in view_columns if column not in target_columns
    ]:
        raise ValueError(f"The target has no column {', '.join(unknown_columns)}")
    return {column: column for column in target_columns if column in view_columns}


def map_columns_by_sorted_position(
    view_columns: Sequence[str], target_columns: Sequence[str]
) -> dict[str, str]:
    """Map target columns to view columns by position, after sorting both by name."""
    if len(view_columns) != len(target_columns):
        raise ValueError(
            f"Cannot pair {len(view_columns)} view columns with {len(target_columns)} target columns"
        )
    return dict(zip(sorted(target_columns), sorted(view_columns), strict=True))


def align_to_schema(
    view: DataFrame, target_schema: StructType, column_map: Mapping[str, str]
) -> DataFrame:
    """Rename and cast the view to the target schema. ``column_map`` maps target to view columns."""
    view_types = {field.name: field.dataType for field in view.schema}

    def align_column(
        view_column: str, target_column: str, data_type: DataType
    ) -> Column | str:
        if view_column == target_column and view_types[view_column] == data_type:
            return quoted(view_column)
        if isinstance(view_types[view_column], StringType):
            return cast_from_string(view_column, data_type).alias(target_column)
        return col(quoted(view_column)).cast(data_type).alias(target_column)

    mapped_fields = [field for field in target_schema if field.name in column_map]
    return view.select(
        *(align_column(column_map[f.name], f.name, f.dataType) for f in mapped_fields)
    )


def get_container_path(path: str) -> str:
    """Return the ancestor path that is read to distinguish a null ``path`` from a missing one."""
    return ".".join(path.split(".")[:-1][:2])


def explode_patch_paths(
    records: DataFrame, entities: Iterable[Entity], *keys: str
) -> DataFrame:
    """Return each record's ``keys`` once per ``path`` that its entity defaults or blanks.

    The records must hold each path's container (see :func:`get_container_path`) as JSON text.
    ``has_path`` is true if the field exists, even as null, and is not an object. ``value`` is the
    field's value as text.
    """

    def build_rule_sql(entity: Entity, path: str) -> str:
        segments = path.removeprefix(f"{get_container_path(path)}.").split(".")
        json_path = "".join(f"['{segment}']" for segment in segments)
        return f"""struct('{path}' AS path, {path in entity.blanked} AS blanked,
                          {quoted(get_container_path(path))} AS holder, "${json_path}" AS route)"""

    when_clauses = " ".join(
        f"WHEN '{e.name}' THEN array({', '.join(build_rule_sql(e, p) for p in e.defaulted + e.blanked)})"
        for e in entities
    )
    exploded_df = records.selectExpr(
        *keys, f"inline(CASE entity {when_clauses} END)"
    ).selectExpr(
        "*",
        "try_variant_get(try_parse_json(holder), route, 'variant') AS member",
        "schema_of_variant(member) AS kind",
    )
    return exploded_df.selectExpr(
        *keys,
        "path",
        "blanked",
        "coalesce(kind NOT LIKE 'OBJECT%', false) AS has_path",
        f"""CASE WHEN kind = 'STRING' THEN string(member)
                 WHEN has_path AND kind <> 'VOID' THEN {get_json_text_sql("holder", "route")}
            END AS value""",
    )


def patch_by_batch(path_values: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Apply the default and blank rules to the output of :func:`explode_patch_paths`, per batch.

    A defaulted path is set to ``''`` if no record in the batch has it. A blanked path is set to
    ``''`` if any record has it.
    """
    keys = [*batch_keys, "path"]
    path_presence = path_values.groupBy(keys).agg(bool_or("has_path").alias("in_batch"))
    patched_value = when(col("in_batch") == col("blanked"), "").otherwise(col("value"))
    patched_df = lookup(path_values, path_presence, keys, "inner").withColumn(
        "value", patched_value
    )
    return patched_df.drop("in_batch", "has_path", "blanked")


def patch_all_fields(records: DataFrame, entity: Entity) -> DataFrame:
    """Apply the :func:`patch_by_batch` rules to ``ALL_FIELDS``, treating each source as a batch."""
    if not (paths := entity.defaulted + entity.blanked):
        return records
    fields = col(ALL_FIELDS)
    paths_to_blank = [
        when(
            bool_or(array_contains(fields["path"], path)) == (path in entity.blanked),
            path,
        )
        for path in paths
    ]
    blanks_by_source = records.groupBy("source").agg(
        array_compact(array(*paths_to_blank)).alias("_blanks")
    )
    unchanged_fields = F.filter(
        fields, lambda leaf: ~array_contains("_blanks", leaf["path"])
    )
    blank_fields = expr(
        "transform(_blanks, blank -> struct(blank AS path, '' AS value))"
    )
    joined_df = records.join(
        broadcast_if_small(collect_to_local(blanks_by_source)), "source"
    )
    return joined_df.withColumn(
        ALL_FIELDS, sort_array(concat(unchanged_fields, blank_fields))
    ).drop("_blanks")
