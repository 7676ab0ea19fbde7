"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

The block tables are from Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling"
(2007).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, from_json, lit, lower, lpad
from xxhash import xxh64_digest

from hireloom.llm.arrays import split_at_boundaries
from hireloom.llm.corpus import map_texts, add_row_ids, unpack_docs
from hireloom.operators.components import connected_components
from hireloom.operators.joins import lookup, union_by_name
from hireloom.storage.scratch import materialize

SEED = 42

_WHITESPACE_PATTERN = re.compile(rb"\s")
_STRETCH_BYTES = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 128,
) -> DataFrame:
    """Group near-duplicate documents into connected components by fingerprint.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``bucket_limit``
    affects performance (see :func:`find_close_pairs`) but not the result. Adds the following
    columns, overwriting any with the same names:

    - ``fingerprint``: 16 hex digits, see :func:`simhash`;
    - ``component_id``: the minimum ``doc_id`` in the component, null only if all its ids are null;
    - ``is_first``: true for exactly one row per component, which has that id.

    Null, empty and blank texts have fingerprint zero and therefore share a component. Duplicate
    rows count as exact duplicates; a shared id alone does not link two rows.
    """
    rows_df = add_row_ids(docs)
    hashed_df = rows_df.select(
        "row", "doc.doc_id", simhash("doc.text", shingle_words).alias("bits")
    )
    fingerprints_df = materialize(hashed_df)

    # Collapse identical fingerprints into one node, keyed by minimum row id, so they never pair up.
    nodes_df = materialize(
        fingerprints_df.groupBy("bits").agg(F.min("row").alias("node"))
    )
    roots_df = connected_components(
        find_close_pairs(nodes_df, max_distance, bucket_limit)
    )
    components_df = (
        nodes_df.join(roots_df, "node", "left")
        .select("bits", coalesce("root", "node").alias("first"))
        .join(
            fingerprints_df.selectExpr("row AS first", "doc_id AS component_id"),
            "first",
        )
    )
    members_df = lookup(
        fingerprints_df.drop("doc_id"), components_df, ["bits"], "inner"
    )
    return unpack_docs(
        rows_df.join(members_df, "row"),
        fingerprint=lower(lpad(F.hex("bits"), 16, "0")),
        component_id=col("component_id"),
        is_first=col("row") == col("first"),
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A shingle is
    ``shingle_words`` words joined by spaces, or all the words if there are fewer. Duplicate
    shingles count each time. Long texts are processed in chunks to avoid holding all their shingles
    in memory.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_words) for t in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, pa.int64())


def find_close_pairs(
    nodes_df: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return all ``node`` pairs whose distinct ``bits`` differ in at most ``max_distance`` bits.

    The bits are split into ``max_distance + 2`` blocks, so a close pair matches on at least two.
    Nodes that match on two blocks form a bucket and are compared with a self-join. A bucket with
    more than ``bucket_limit`` nodes is instead split recursively on its unmasked bits, which avoids
    large self-joins without losing any pairs. The result may contain duplicate pairs.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    # Any bucket above this limit is guaranteed at least one unmasked bit per block.
    limit = max(bucket_limit, 2 << max_distance)
    pending_df, masks, pair_dfs = (
        nodes_df.select("node", "bits", lit(0).alias("fixed")),
        [0],
        [],
    )
    while masks:
        exploded_df = pending_df.withColumn(
            "mask", explode(_next_masks(masks, max_distance))
        )
        entries_df = exploded_df.selectExpr(
            "node", "bits", "mask", "bits & mask AS block"
        )
        if pair_dfs:
            entries_df = entries_df.distinct()
        sizes_df = entries_df.groupBy("mask", "block").count().where("count > 1")
        buckets_df = materialize(
            lookup(entries_df, sizes_df, ["mask", "block"], "inner")
        )

        small_df = buckets_df.where(col("count") <= limit)
        candidates_df = small_df.alias("a").join(small_df.alias("b"), ["mask", "block"])
        is_close = f"a.node < b.node AND bit_count(a.bits ^ b.bits) <= {max_distance}"
        pair_dfs.append(
            candidates_df.where(is_close).selectExpr("a.node AS a", "b.node AS b")
        )

        pending_df = buckets_df.where(col("count") > limit).selectExpr(
            "node", "bits", "mask AS fixed"
        )
        masks = [row.fixed for row in pending_df.select("fixed").distinct().collect()]
    return union_by_name(pair_dfs)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int32), 0, []
    for chunk in split_at_boundaries(text, _WHITESPACE_PATTERN, _STRETCH_BYTES):
        words += chunk.lower().split()
        shingles = zip(*(words[offset:] for offset in range(shingle_words)))
        hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
        # Carry trailing words that have not yet started a shingle over to the next chunk.
        words = words[len(bits) :]
    if words and not n_shingles:
        return int.from_bytes(xxh64_digest(b" ".join(words), SEED), signed=True)
    return int.from_bytes(np.packbits(bit_counts > n_shingles // 2), signed=True)


def _next_masks(masks: Iterable[int], max_distance: int) -> Column:
    """Return the masks that extend a row's ``fixed`` mask, one of ``masks``, by two blocks.

    The number of possible masks depends only on the parameters, not on the corpus.
    """
    mapping = json.dumps(
        {mask: list(map(int, _extend_mask(mask, max_distance))) for mask in masks}
    )
    return from_json(lit(mapping), "map<string, array<long>>")[
        col("fixed").cast("string")
    ]


def _extend_mask(mask: int, max_distance: int) -> Iterator[np.int64]:
    bits = np.int64(1) << np.arange(64)
    blocks = map(
        np.bitwise_or.reduce, np.array_split(bits[bits & mask == 0], max_distance + 2)
    )
    return (mask | block_a | block_b for block_a, block_b in combinations(blocks, 2))
