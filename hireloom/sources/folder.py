"""Access to input tables: configuration, landed API responses and exported warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from hireloom.entities import ENTITIES_BY_MODE, Entity, get_entity_names
from hireloom.operators.joins import union_by_name
from hireloom.operators.sizing import repartition_if_few_splits
from hireloom.storage.files import Location
from hireloom.storage.table import create_empty_df

LISTING_TABLES = ("dim_pages", "fact_pages")
PAGE_TABLES = (*LISTING_TABLES, "activity_pages")

PAGE_SCHEMA = (
    "page_id bigint, run_no int, scan_id bigint, source string, entity string, url string, "
    "page int, fetched_at timestamp_ltz, body string"
)
RESPONSE_SCHEMA = (
    "response_id bigint, run_no int, source string, url string, fetched_at timestamp_ltz, "
    "status int, body string"
)


def build_string_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])


SCHEMAS = {
    "cfg_sources": "source string, country string, isactive string, sort_order int",
    **dict.fromkeys(PAGE_TABLES, PAGE_SCHEMA),
    "link_responses": RESPONSE_SCHEMA,
    "scan_bounds": "run_no int, source string, entity string, asked_from timestamp_ltz",
    **{
        entity.target.name: build_string_schema(entity.target.columns)
        for entity in ENTITIES_BY_MODE["FULL"]
    },
}


@dataclass(frozen=True)
class DataFolder:
    """A directory in which each table is a Parquet file or directory named ``<table>.parquet``.

    Attributes:
        from_run: If set, responses from earlier runs are skipped.
        to_run: If set, responses from later runs are skipped.
    """

    spark: SparkSession
    root: str
    from_run: int | None = None
    to_run: int | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def tables(self, prefix: str) -> list[str]:
        """List the table names that start with ``prefix``."""
        paths = Location(self.spark, self.root).matches(f"{prefix}*.parquet")
        return [path.rpartition("/")[2].removesuffix(".parquet") for path in paths]

    def columns(self, table: str) -> list[str]:
        return StructType.fromDDL(SCHEMAS[table]).names

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def active_sources(self) -> DataFrame:
        """Return ``source``, ``country`` and ``sort_order`` for sources enabled for loading."""
        return self.read("cfg_sources").where("isactive = 'Y'").drop("isactive")

    def scan_bounds(self) -> DataFrame:
        """Return the requested lower time bound (``asked_from``) per run and listing, if known."""
        if self.has("scan_bounds"):
            return self.read("scan_bounds")
        return create_empty_df(self.spark, StructType.fromDDL(SCHEMAS["scan_bounds"]))

    def replies(self, table: str) -> DataFrame:
        return self.in_runs(self.read(table))

    def in_runs(self, df: DataFrame) -> DataFrame:
        """Filter to rows with ``run_no`` between ``from_run`` and ``to_run``, inclusive."""
        if self.from_run is not None:
            df = df.where(col("run_no") >= self.from_run)
        return df if self.to_run is None else df.where(col("run_no") <= self.to_run)

    def landed(self, table: str) -> DataFrame:
        """Read raw responses and add ``landed_in``, with enough partitions to parse on all cores."""
        responses = self.replies(table)
        return repartition_if_few_splits(responses, responses.columns[0]).withColumn(
            "landed_in", lit(table)
        )

    def land(self, table: str, responses: DataFrame) -> None:
        """Append responses, partitioned by run and entity unless the table has unpartitioned files."""
        columns = self.columns(table)
        unpartitioned_file = Location(self.spark, self.path(table)).last_name(
            "*.parquet"
        )
        partition_columns = (
            None
            if unpartitioned_file
            else [name for name in ("run_no", "entity") if name in columns]
        )
        responses.select(columns).write.parquet(
            self.path(table), "append", partitionBy=partition_columns
        )

    def all_landed(self, tables: Iterable[str]) -> DataFrame:
        return union_by_name(map(self.landed, tables))

    def pages(self, *entities: Entity) -> DataFrame:
        """Read the landed pages of the given entities, which must share a landing table."""
        (table,) = {entity.landed_in for entity in entities}
        return self.landed(table).where(col("entity").isin(get_entity_names(entities)))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a response table as a streaming file source."""
        path = self.path(table)
        if Location(self.spark, path).is_file():
            # The file source accepts a directory or a glob pattern, but not a plain file path.
            path = f"{self.root}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[table])
        responses = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return responses.withColumn("landed_in", lit(table))
