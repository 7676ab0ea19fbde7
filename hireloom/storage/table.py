"""A versioned Parquet table that can be safely updated while it is being read.

Overwriting a Parquet directory deletes the old data before the new data is durable. Instead, each
change is written to new directories, then committed with a small numbered manifest listing the
directories that make up the table. A job that fails before the commit leaves the table unchanged.
Data files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hireloom.functions.text import quoted
from hireloom.storage.buckets import write_bucketed
from hireloom.storage.files import Location, parse_partition_values

Partitions = Collection[tuple[str, ...]]


class MissingTableError(LookupError):
    """Raised when a table required by a job has never been written."""


@dataclass(frozen=True)
class TableVersion:
    """An immutable snapshot of a table.

    Attributes:
        batch: The ID of the last streaming batch appended to the table.
        buckets: The number of buckets if all files are bucketed by ``id``, otherwise 0.
    """

    schema: StructType
    partition_by: Mapping[str, str] = field(default_factory=dict)
    paths: Sequence[str] = ()
    number: int = 0
    batch: int = -1
    buckets: int = 0

    def partition_of(self, path: str) -> tuple[str, ...]:
        return parse_partition_values(path, len(self.partition_by))

    def folder_columns(self) -> list[str]:
        """Return the schema columns whose values are stored in partition directory names."""
        return [column for column in self.partition_by if column in self.schema.names]

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, restoring ``''`` partition values that Spark stores as null."""
        return df.fillna("", self.folder_columns()).selectExpr(
            *map(quoted, self.schema.names)
        )

    def partition_to_search(self) -> Column:
        """Return a row's partition values as an array, or ``[]`` if the table has no partitions."""
        value_exprs = [
            f"ifnull(string({expr}), '')" for expr in self.partition_by.values()
        ]
        return F.expr(f"array({', '.join(value_exprs if self.paths else ())})").cast(
            "array<string>"
        )

    def partitions_for(self, df: DataFrame) -> Partitions:
        """Return the partitions to scan for the rows in ``df``."""
        if not (self.partition_by and self.paths):
            return {()}
        partition_rows = df.select(self.partition_to_search()).distinct().collect()
        return {tuple(values) for (values,) in partition_rows}

    def only(self, partitions: Partitions) -> TableVersion:
        return replace(
            self, paths=[p for p in self.paths if self.partition_of(p) in partitions]
        )

    def followed_by(
        self, written: TableVersion, replacing: Partitions = ()
    ) -> TableVersion:
        """Return the next version, adding the written data and merging in any new columns."""
        fields = {column.name: column for column in self.schema}
        for column in written.schema:
            existing = fields.setdefault(column.name, column)
            if existing.dataType.simpleString() != column.dataType.simpleString():
                raise TypeError(
                    f"Cannot store {column.simpleString()} in {existing.simpleString()}"
                )
        retained_paths = [
            path for path in self.paths if self.partition_of(path) not in replacing
        ]
        schema = StructType(list(fields.values()))
        paths = [*retained_paths, *written.paths]
        num_buckets = (
            self.buckets if not written.paths or written.buckets == self.buckets else 0
        )
        return TableVersion(
            schema,
            written.partition_by,
            paths,
            self.number + 1,
            self.batch,
            num_buckets,
        )


class Table:
    """A versioned table that supports one writer application at a time.

    Args:
        partition_by: Maps each partition column name to a SQL expression for its value. A name
            that matches a table column refers to that column, which must be a non-null string.
        base: Path to existing Parquet data that serves as the table's contents until the first
            change. It is never modified.
        file_format: The output file format, for tools that need something other than Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, str] | None = None,
        base: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = Location(spark, path).qualified()
        self._blank = TableVersion(StructType(), dict(partition_by or {}))
        self._base = base
        self._format = file_format
        self._versions = Location(spark, f"{self.path}/versions")
        self._lock = Lock()

    def or_empty(self, schema: StructType) -> Table:
        """Return this table, treating it as empty if it does not exist. Nothing is persisted yet."""
        if not self.exists():
            self._base_version = replace(self._blank, schema=schema.toNullable())
        return self

    def exists(self) -> bool:
        return self._latest() is not self._blank

    def was_changed(self) -> bool:
        """Return whether any version has been committed, not counting the base data."""
        return self._versions.last_name("*.json") is not None

    def version(self) -> TableVersion:
        if (version := self._latest()) is self._blank:
            raise MissingTableError(f"No table is stored at {self.path}")
        return version

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        version = version or self.version()
        if not version.paths:
            return create_empty_df(self.spark, version.schema)
        reader = self.spark.read.format(self._format).schema(version.schema)
        if not version.folder_columns():
            return reader.load(list(version.paths))
        reader = reader.option("basePath", f"{self.path}/data")
        return version.own_columns(reader.load(list(version.paths)))

    def read_like(self, df: DataFrame) -> DataFrame:
        """Read the latest version, pruned to the partitions that the rows in ``df`` belong to."""
        latest = self.version()
        return self.read(latest.only(latest.partitions_for(df)))

    def replace(self, df: DataFrame) -> DataFrame:
        """Create the table or overwrite its data and schema, and return its new contents."""
        self.adopt(written := self.write(df))
        return self.read(written)

    def adopt(self, written: TableVersion) -> None:
        """Commit already written data as the table's entire contents."""
        current = self._latest()
        self.publish(replace(written, number=current.number + 1, batch=current.batch))

    def append(self, df: DataFrame, batch_id: int | None = None) -> TableVersion:
        """Append rows and any new columns, and return the appended data.

        A streaming ``batch_id`` that has already been committed is skipped.
        """
        current = self._latest()
        if batch_id is not None and batch_id <= current.batch:
            return replace(current, paths=())
        return self.extend(self.write(df, like=current), batch_id)

    def extend(
        self, written: TableVersion, batch_id: int | None = None
    ) -> TableVersion:
        """Commit already written data as an append, and return it."""
        with self._lock:
            next_version = self._latest().followed_by(written)
            self.publish(
                next_version
                if batch_id is None
                else replace(next_version, batch=batch_id)
            )
        return written

    def replace_partitions(self, df: DataFrame) -> TableVersion:
        """Overwrite only the partitions present in ``df``, and return the written data."""
        written = self.write(df, like=self._latest())
        with self._lock:
            replaced_partitions = set(map(written.partition_of, written.paths))
            self.publish(self._latest().followed_by(written, replaced_partitions))
        return written

    def truncate(self) -> None:
        """Remove all rows, keeping the schema."""
        self.adopt(replace(self.version(), paths=()))

    def add_columns(self, columns: StructType) -> None:
        """Add any missing columns to the schema. They are null for existing rows."""
        current = self.version()
        if not set(columns.names) <= set(current.schema.names):
            self.publish(
                current.followed_by(TableVersion(columns, current.partition_by))
            )

    def write(self, df: DataFrame, like: TableVersion | None = None) -> TableVersion:
        """Write ``df`` to new directories using the layout of ``like``, without committing."""
        return self._write(df, like, "w")

    def publish(self, version: TableVersion) -> None:
        """Commit a version as the latest. Fails if its version number is already committed."""
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        (self._versions / f"{version.number:012d}.json").publish_text(
            json.dumps(manifest)
        )

    def _write(
        self, df: DataFrame, like: TableVersion | None, prefix: str
    ) -> TableVersion:
        layout = like or self._blank
        partition_by = layout.partition_by
        output_dir = Location(
            self.spark, f"{self.path}/data/_write={prefix}{uuid4().hex}"
        )
        output_df = df.withColumns(
            {name: F.expr(expr) for name, expr in partition_by.items()}
        )
        if layout.buckets:
            write_bucketed(
                output_df, output_dir.qualified(), list(partition_by), layout.buckets
            )
        else:
            # Adaptive query execution scales the number of tasks per partition to its size.
            output_df = (
                output_df.hint("rebalance", *partition_by)
                if partition_by
                else output_df
            )
            writer = output_df.write.format(self._format).option(
                "ignoreNullFields", False
            )
            writer.save(output_dir.qualified(), partitionBy=list(partition_by) or None)
        paths = output_dir.partition_folders(len(partition_by))
        return TableVersion(
            df.schema.toNullable(), partition_by, paths, buckets=layout.buckets
        )

    def _latest(self) -> TableVersion:
        manifest_name = self._versions.last_name("*.json")
        if manifest_name is None:
            return self._base_version or self._blank
        manifest = json.loads((self._versions / manifest_name).read_text())
        return TableVersion(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    @cached_property
    def _base_version(self) -> TableVersion | None:
        base = self._base and Location(self.spark, self._base)
        if not base or not base.exists():
            return None
        base_df = self.spark.read.parquet(self._base)
        if base.last_name("*=*"):
            # Rewrite the base, as its partition values would be lost when read with other paths.
            return self.write(base_df)
        return TableVersion(base_df.schema, paths=[base.qualified()])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
