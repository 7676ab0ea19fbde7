"""Partitioning of a corpus into shards of equal byte size, in deterministic pseudorandom order."""

from __future__ import annotations

from bisect import bisect_right
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from hireloom.llm.corpus import (
    add_row_ids,
    compute_num_tasks,
    unpack_docs,
    to_utf8_bytes,
)
from hireloom.llm.histogram_sort import (
    KEY_BITS,
    START_SPLITTER,
    partition_by_range,
    find_splitters,
    long_array_literal,
)
from hireloom.storage.scratch import spooled

_SALT_BITS = 22


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.002,
    seed: int = 0,
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """Sort documents by a hash of their text and range-partition them into equal-sized ``shards``.

    A histogram sort over only the keys and sizes places each boundary within ``tolerance`` (a
    fraction of the shard size) of its ideal position, or as close as whole documents allow. The
    documents are then shuffled once into partitions of about ``task_bytes``, so a large shard is
    sorted by many tasks.

    Adds ``size`` (UTF-8 bytes of the text, zero if null, plus one for a separator), ``shard`` and
    ``slot`` (the position within the shard, consecutive from 0), overwriting any columns with the
    same names. Identical texts, including duplicate rows, get adjacent slots and are split only
    when a boundary must fall among them. Some shards may be empty if there are few documents or
    their sizes are heavily skewed.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    size = length(to_utf8_bytes("doc.text")).cast("long") + 1
    keyed_df = add_row_ids(docs).withColumns(
        {"key": _salted_shuffle_key(seed), "weight": size}
    )
    with spooled(keyed_df.select("key", "weight")) as keys_df:
        total_bytes = keys_df.agg(F.sum("weight")).first()[0] or 0
        tasks_per_shard = ceil(
            compute_num_tasks(docs.sparkSession, total_bytes, task_bytes) / shards
        )
        shard_size = total_bytes / shards
        task_size = total_bytes / shards / tasks_per_shard
        shard_targets = [
            (shard_size * i, shard_size * tolerance) for i in range(shards)
        ]
        task_targets = [
            (task_size * i, task_size / 4)
            for i in range(shards * tasks_per_shard)
            if i % tasks_per_shard
        ]
        splitters = find_splitters(keys_df, shard_targets + task_targets)

    shard_starts = sorted(splitters[:shards])
    range_starts = sorted({START_SPLITTER, *splitters})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows - shard_starts[i].rows for start, i in zip(range_starts, shard_ids)
    ]
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "row")) - 1
    )
    return unpack_docs(
        partition_by_range(keyed_df, range_starts),
        size=col("weight"),
        shard=long_array_literal(shard_ids)[col("range")].cast("int"),
        slot=long_array_literal(slot_offsets)[col("range")] + index_in_range,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`shard_by_bytes` output to a new directory as Parquet, partitioned by ``shard``.

    Reading the files of a ``shard=N`` partition in name order yields its documents in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _salted_shuffle_key(seed: int) -> Column:
    """Return a text hash salted with a row id hash, so large groups of duplicates can be split."""
    text_hash = xxhash64(lit(seed), to_utf8_bytes("doc.text"))
    high_bits = shiftleft(
        shiftrightunsigned(text_hash, 64 - KEY_BITS + _SALT_BITS), _SALT_BITS
    )
    return high_bits + shiftrightunsigned(xxhash64("row"), 64 - _SALT_BITS)
