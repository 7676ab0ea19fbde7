"""Staging views and targets in the Spark catalog, from which a refresh discovers what to merge."""

from __future__ import annotations

import re
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame

from hireloom.entities import ENTITIES_BY_MODE, Entity, Target
from hireloom.storage.table import MissingTableError
from hireloom.storage.warehouse import TARGET_PREFIX, Warehouse


class CatalogMismatchError(MissingTableError):
    """Raised when a catalog's staging views and targets do not match one-to-one."""


def get_entity_table_name(entity: Entity) -> str:
    """Return the unprefixed name shared by an entity's staging view and target."""
    return (
        entity.target.name.removeprefix(TARGET_PREFIX)
        if entity.target.shared
        else entity.name
    )


def entity_named(name: str) -> Entity:
    """Look up an entity by :func:`get_entity_table_name`. Unknown entities target ``wh_<name>``."""
    if not re.fullmatch("[a-z0-9_]+", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    fallback = Entity(name, Target(f"{TARGET_PREFIX}{name}", {}), landed_in="")
    return next(
        (
            entity
            for entity in ENTITIES_BY_MODE["FULL"]
            if get_entity_table_name(entity) == name
        ),
        fallback,
    )


class Catalog:
    """Manages the ``<prefix>staged_<name>`` and ``<prefix>target_<name>`` Spark catalog entries.

    Any table or view that follows the staging naming convention counts as a staging view,
    regardless of who created it. A target entry is a view of a warehouse table. When used as a
    context manager, the catalog drops the views it created on exit.

    Args:
        prefix: Namespace for this warehouse's entries. A unique one is generated if omitted.
    """

    def __init__(self, warehouse: Warehouse, prefix: str | None = None):
        self.warehouse = warehouse
        self._spark = warehouse.spark
        prefix = f"hireloom_{uuid4().hex}_" if prefix is None else prefix.lower()
        self.view_prefix = f"{prefix}staged_"
        self.target_prefix = f"{prefix}target_"
        self._made: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            self._spark.catalog.dropTempView(self._made.pop())

    def add_view(self, name: str, df: DataFrame) -> None:
        """Register ``df`` as the staging view to merge into the named target."""
        self._enter(self.view_prefix + get_entity_table_name(entity_named(name)), df)

    def add_target(self, name: str, df: DataFrame | None = None) -> None:
        """Register a target's current snapshot, initializing it from ``df`` if it does not exist."""
        table = self.warehouse.target(entity_named(name))
        if df is not None and not table.exists():
            table.replace(df)
        self._enter(self.target_prefix + name, table.read())

    def views(self) -> dict[str, DataFrame]:
        return self._entries(self.view_prefix)

    def targets(self) -> dict[str, DataFrame]:
        return self._entries(self.target_prefix)

    def pairs(self) -> dict[Entity, DataFrame]:
        """Return each target's staging view. Raises if either is unmatched or no views exist."""
        views, targets = self.views(), self.targets()
        errors = [
            *(
                f"{entity_named(name).target.name} is missing"
                for name in views.keys() - targets
            ),
            *(f"{name} has no staging view" for name in targets.keys() - views),
        ]
        if errors or not views:
            reasons = ", ".join(sorted(errors)) or "there is no staging view"
            raise CatalogMismatchError(f"Nothing was merged: {reasons}")
        return {entity_named(name): view for name, view in views.items()}

    def _enter(self, view_name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(view_name)
        self._made.add(view_name)

    def _entries(self, prefix: str) -> dict[str, DataFrame]:
        tables = self._spark.catalog.listTables(pattern=f"{prefix}*")
        names = sorted(table.name.lower() for table in tables)
        return {name.removeprefix(prefix): self._spark.table(name) for name in names}
