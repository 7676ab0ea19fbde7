"""Filter a large table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from hireloom.functions.text import quoted
from hireloom.operators.joins import lookup
from hireloom.session import with_session_settings
from hireloom.storage.scratch import materialize, spooled

MAX_BROADCAST_KEYS = 500_000

# This many bits per key gives the Bloom filter a 0.3% false positive rate. Its size is capped at
# 64 MB, so the rate rises beyond 45 million keys. The subsequent join keeps the result exact.
_BITS_PER_KEY = 12
_MAX_BITS = 1 << 29

_BLOOM_CONF_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"


def aggregate_for_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` for each key in ``keys_df`` that has matching rows.

    Rows are filtered to those keys before their first shuffle, using a broadcast join for a small
    key set and a Bloom filter otherwise.

    Args:
        keys_df: Key columns, named as in ``df``. A key containing a null never matches.
        key_count: Number of rows in ``keys_df``.
    """
    keys = [*map(quoted, keys_df.columns)]
    if key_count <= MAX_BROADCAST_KEYS:
        matched_df = df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        return matched_df.groupBy(keys).agg(*agg_exprs)
    with spooled(keys_df) as stored_keys_df:
        matched_df = bloom_semi_join(df, stored_keys_df, key_count)
        return materialize(matched_df.groupBy(keys).agg(*agg_exprs), df.sparkSession)


def exclude_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Anti-join ``df`` against the ``key_count`` keys in ``keys_df``.

    The join never sorts ``df``, and also avoids shuffling it if the key set is small.
    """
    if key_count <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    return lookup(df, keys_df.hint("shuffle_hash"), keys_df.columns, "left_anti")


def bloom_semi_join(
    df: DataFrame, stored_keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Semi-join ``df`` to ``key_count`` materialized keys using Spark's runtime Bloom filter.

    Spark sizes the filter from the session config, so the result is bound to a separate session.
    """
    keys = stored_keys_df.columns
    num_bits = str(min(_BITS_PER_KEY * key_count, _MAX_BITS))
    # Spark builds a filter only from a scan with a comparison predicate. This one drops no valid key.
    keys_df = stored_keys_df.where(f"length(string({quoted(keys[0])})) >= 0")
    settings = {
        f"{_BLOOM_CONF_PREFIX}.enabled": "true",
        f"{_BLOOM_CONF_PREFIX}.creationSideThreshold": "1p",
        f"{_BLOOM_CONF_PREFIX}.applicationSideScanSizeThreshold": "0",
        f"{_BLOOM_CONF_PREFIX}.expectedNumItems": str(key_count),
        f"{_BLOOM_CONF_PREFIX}.maxNumItems": str(key_count),
        f"{_BLOOM_CONF_PREFIX}.numBits": num_bits,
        f"{_BLOOM_CONF_PREFIX}.maxNumBits": num_bits,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Each task that reads keys builds a full-size filter, so avoid spreading them over all cores.
        "spark.sql.files.minPartitionNum": "1",
    }
    return with_session_settings(lookup(df, keys_df, keys, "left_semi"), settings)
