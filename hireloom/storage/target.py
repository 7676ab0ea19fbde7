"""A target table with per-source watermarks from Parquet footers and optional bucketing by key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, unix_micros

from hireloom.functions.times import parse_timestamp
from hireloom.operators.marks import latest_updates
from hireloom.operators.sizing import collect_to_local
from hireloom.session import create_isolated_session
from hireloom.storage.buckets import estimate_bucket_count, read_bucketed
from hireloom.storage.table import Table, TableVersion

# Prefix that marks write directories whose files contain the numeric timestamp columns.
_UPDATED_INSTANT_COLUMN = "dated"
# Sentinel for a missing timestamp, since a file has no max statistic for an all-null column.
_MIN_INSTANT = -(2**62)

# Each bucket is read by one task, so shuffle once a table needs this many times its bucket count.
_REBUCKET_GROWTH_FACTOR = 4

_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class TargetTable(Table):
    """A table whose files store ``updated_at`` both as a string and as epoch microseconds.

    The numeric value is hidden from readers, but the Parquet footers record its maximum.
    """

    def compact(self, num_buckets: int | None = None) -> int:
        """Rewrite the table bucketed and sorted by ``id``, and return the bucket count.

        Later writes keep this layout. By default, the count is estimated from the table's size.
        """
        current = self.version()
        num_buckets = (
            estimate_bucket_count(self.spark, current.paths)
            if num_buckets is None
            else num_buckets
        )
        if num_buckets < 1:
            raise ValueError("A table needs at least one bucket")
        self.adopt(
            self.write(self.read(current), replace(self._blank, buckets=num_buckets))
        )
        return num_buckets

    def read_by_key(self) -> DataFrame:
        """Read the latest version. If the table is compacted, grouping by ``id`` avoids a shuffle."""
        version = self.version()
        if not (version.buckets and version.paths):
            return self.read(version)
        if (
            estimate_bucket_count(self.spark, version.paths)
            >= _REBUCKET_GROWTH_FACTOR * version.buckets
        ):
            return self.read(version)
        partition_cols = ["_write", *version.partition_by]
        with self._lock:
            bucketed_df = read_bucketed(
                self.spark,
                version.schema,
                version.paths,
                partition_cols,
                version.buckets,
            )
        return version.own_columns(bucketed_df)

    def write(self, df: DataFrame, like: TableVersion | None = None) -> TableVersion:
        if like is None and self.was_changed():
            like = replace(self._blank, buckets=self.version().buckets)
        if ("updated_at", "string") not in df.dtypes:
            return super().write(df, like)
        # The numeric columns must come first, since Spark looks up footer statistics by position.
        micros = unix_micros(parse_timestamp("updated_at"))
        non_null_micros = coalesce(micros, lit(_MIN_INSTANT))
        output_df = df.select(
            micros.alias("_micros"), non_null_micros.alias("_micros_or_never"), "*"
        )
        return replace(
            self._write(output_df, like, _UPDATED_INSTANT_COLUMN),
            schema=df.schema.toNullable(),
        )

    def latest_updates(self) -> DataFrame:
        """Like :func:`hireloom.operators.marks.latest_updates`, but using footer statistics.

        Only rows without those statistics, such as exported base data, are parsed.
        """
        version = self.version()
        with_stats = self._dated_part(version)
        without_stats = replace(
            version, paths=sorted({*version.paths} - {*with_stats.paths})
        )
        parsed_df = latest_updates(self.read(without_stats))
        if not with_stats.paths:
            return parsed_df
        aggs = F.max("mark").alias("mark"), F.sum("undated").alias("undated")
        stats_df = collect_to_local(
            self.footer_updates(with_stats).groupBy("source").agg(*aggs), self.spark
        )
        return (
            stats_df.unionByName(parsed_df).groupBy("source").agg(*aggs)
            if without_stats.paths
            else stats_df
        )

    def footer_updates(self, version: TableVersion) -> DataFrame:
        """Return ``source``, ``mark`` and ``undated`` per directory via Parquet aggregate pushdown."""
        reader = create_isolated_session(
            self.spark, _AGGREGATE_PUSHDOWN_CONF
        ).read.option("basePath", f"{self.path}/data")
        stats_reader = reader.schema(
            "_micros long, _micros_or_never long, source string"
        )
        by_directory = stats_reader.parquet(*version.paths).groupBy(
            "_write", *version.partition_by
        )
        return by_directory.agg(
            expr(
                f"timestamp_micros(nullif(max(_micros_or_never), {_MIN_INSTANT})) AS mark"
            ),
            expr("count(*) - count(_micros) AS undated"),
        ).selectExpr("ifnull(source, '') AS source", "mark", "undated")

    def _dated_part(self, version: TableVersion) -> TableVersion:
        paths = version.paths if "source" in version.partition_by else ()
        prefix = f"{self.path}/data/_write={_UPDATED_INSTANT_COLUMN}"
        return replace(
            version, paths=[path for path in paths if path.startswith(prefix)]
        )
