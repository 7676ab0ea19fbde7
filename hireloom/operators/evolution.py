"""Schema evolution: add a target column for each new field that the sources send.

An added column is named after the field's path. The exact path is stored in the column metadata,
because distinct paths can collide as Spark column names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, map_from_entries
from pyspark.sql.types import StringType, StructField, StructType

from hireloom.entities import NEW_FIELDS

# A source that uses ids as JSON keys would otherwise widen a table without bound. Fields beyond
# this limit stay in the ``NEW_FIELDS`` array, which is then added to the target as a column.
MAX_ADDED_COLUMNS = 500

_PATH_METADATA_KEY = "path"


def get_added_columns(schema: StructType) -> dict[str, str]:
    """Map the name of each column added by schema evolution to its source field path."""
    return {
        column.name: column.metadata[_PATH_METADATA_KEY]
        for column in schema
        if _PATH_METADATA_KEY in column.metadata
    }


def expand_new_fields(
    changes: DataFrame, schema: StructType, discovery_df: DataFrame | None = None
) -> tuple[DataFrame, StructType]:
    """Expand the ``NEW_FIELDS`` array into columns, and return the changes and the evolved schema.

    Every added column is written, with null for records that lack the field. New fields are
    discovered from ``discovery_df``, which defaults to ``changes``.
    """
    existing_paths = get_added_columns(schema)
    remaining_slots = max(MAX_ADDED_COLUMNS - len(existing_paths), 0)
    source_df = changes if discovery_df is None else discovery_df
    incoming_paths = source_df.select(explode(col(NEW_FIELDS)["path"]).alias("path"))
    new_path_counts = (
        incoming_paths.where(~col("path").isin(list(existing_paths.values())))
        .groupBy("path")
        .count()
    )
    top_paths = [
        row.path
        for row in new_path_counts.orderBy(desc("count"), "path").take(
            remaining_slots + 1
        )
    ]

    evolved_schema = _extend_schema(schema, sorted(top_paths[:remaining_slots]))
    if len(top_paths) > remaining_slots and NEW_FIELDS not in schema.names:
        evolved_schema.add(changes.schema[NEW_FIELDS])
    paths = get_added_columns(evolved_schema)
    columns = {name: col("_values")[path] for name, path in paths.items()}
    overflow_fields = F.filter(
        NEW_FIELDS, lambda leaf: ~leaf["path"].isin(list(paths.values()))
    )
    expanded_df = changes.withColumn("_values", map_from_entries(NEW_FIELDS))
    expanded_df = expanded_df.withColumns(columns | {NEW_FIELDS: overflow_fields}).drop(
        "_values"
    )
    return (
        expanded_df
        if NEW_FIELDS in evolved_schema.names
        else expanded_df.drop(NEW_FIELDS)
    ), evolved_schema


def _extend_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Return the schema with a uniquely named string column appended for each path.

    Every new name contains a dot, so it cannot be mistaken for a built-in warehouse column.
    """
    evolved_schema = StructType(list(schema))
    used_names = {name.lower() for name in schema.names}
    for path in paths:
        base_name = re.sub(
            r"[^\w.-]", "_", path if "." in path else f"record.{path}", flags=re.ASCII
        )
        candidate_names = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(name for name in candidate_names if name.lower() not in used_names)
        used_names.add(name.lower())
        evolved_schema.add(
            StructField(name, StringType(), metadata={_PATH_METADATA_KEY: path})
        )
    return evolved_schema
