"""High-water marks that determine where each source's next incremental read starts.

Watermarks are derived from the target tables rather than stored, so they cannot get ahead of the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from hireloom.entities import Entity, get_entity_names
from hireloom.functions.times import parse_timestamp
from hireloom.operators.joins import union_by_name
from hireloom.operators.sizing import broadcast_if_small

# Start time for sources that have no watermark yet.
DEFAULT_WATERMARK = datetime(2020, 1, 1, tzinfo=timezone.utc)

LISTING_KEY = ["source", "entity"]


def build_listings(sources_df: DataFrame, entities: Iterable[Entity]) -> DataFrame:
    """Return one row per source and entity."""
    return sources_df.withColumn("entity", explode(lit(get_entity_names(entities))))


def latest_updates(target_df: DataFrame) -> DataFrame:
    """Return each source's latest ``updated_at`` as ``mark``, and its ``undated`` row count."""
    timestamps_df = target_df.select(
        "source", parse_timestamp("updated_at").alias("updated")
    )
    return timestamps_df.groupBy("source").agg(
        F.max("updated").alias("mark"), count_if(isnull("updated")).alias("undated")
    )


def compute_watermarks(
    sources_df: DataFrame,
    updates: Mapping[Entity, DataFrame],
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Return one row per source and entity with its ``mark``, ``read_from`` and ``undated_rows``.

    ``updates`` maps each entity to the :func:`latest_updates` of its target. Reads start
    ``lookback`` before the watermark, or at ``DEFAULT_WATERMARK`` if the source has none yet.
    """
    watermarks_df = union_by_name(
        df.withColumn("entity", lit(entity.name)) for entity, df in updates.items()
    )
    start = col("mark")
    if lookback:
        start = timestamp_micros(
            unix_micros(start) - lookback // timedelta(microseconds=1)
        )
    return (
        build_listings(sources_df, updates)
        .join(watermarks_df, LISTING_KEY, "left")
        .select(
            "*",
            coalesce(start, lit(DEFAULT_WATERMARK)).alias("read_from"),
            zeroifnull("undated").alias("undated_rows"),
        )
        .drop("undated")
    )


def filter_to_listings(
    df: DataFrame, listings_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Inner-join ``df`` to ``listings_df``, broadcasting the listings if ``sources_df`` is small."""
    return df.join(broadcast_if_small(listings_df, bounded_by=sources_df), LISTING_KEY)


def in_feed(entities: Iterable[Entity]) -> Column:
    """Return a predicate for records in their entity's allowed feeds, if it restricts them."""
    is_allowed = lit(True)
    for entity in entities:
        if entity.feeds:
            is_allowed &= (col("entity") != entity.name) | col("feed").isin(
                *entity.feeds
            )
    return is_allowed


def is_in_load_window(
    entities: Iterable[Entity], since: Column | datetime | None = None
) -> Column:
    """Return the record filter for an incremental load; ``since`` defaults to ``read_from``.

    The bound is inclusive because several records can share the watermark timestamp.
    """
    since = col("read_from") if since is None else since
    return in_feed(entities) & (parse_timestamp("updated_at") >= since)
