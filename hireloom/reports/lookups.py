"""Lookup helpers for joining current warehouse rows into reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from hireloom.entities import FOREIGN_KEYS, Entity
from hireloom.functions.text import present
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import lookup
from hireloom.storage.warehouse import Warehouse

HIRED = "hired"


def is_rejected() -> Column:
    return isnotnull(parse_timestamp("rejected_at"))


def read_lookup(
    warehouse: Warehouse, entity: Entity, /, *same: str, **aliases: str
) -> DataFrame:
    """Read ``source``, ``id`` and the requested columns from an entity's current rows.

    Pass a column positionally to keep its name, or as ``new_name="column"`` to alias it.
    Missing values become null.
    """
    columns = {column: column for column in same} | aliases
    select_exprs = [present(column).alias(name) for name, column in columns.items()]
    return warehouse.current(entity, *columns.values()).select(
        "source", "id", *select_exprs
    )


def enrich(
    df: DataFrame, warehouse: Warehouse, foreign_key: str, /, *same: str, **aliases: str
) -> DataFrame:
    """Left join columns from the table ``foreign_key`` references; unmatched rows get nulls."""
    lookup_df = read_lookup(warehouse, FOREIGN_KEYS[foreign_key], *same, **aliases)
    return lookup(
        df, lookup_df.withColumnRenamed("id", foreign_key), ["source", foreign_key]
    )
