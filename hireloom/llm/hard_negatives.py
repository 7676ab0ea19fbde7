"""Hard negative mining for contrastive training: find negatives that score close to a positive."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.vectors import quantize_embeddings
from hireloom.llm.zone_maps import BlockIndex, VectorSpace, build_index
from hireloom.operators.ordering import add_row_numbers
from hireloom.storage.scratch import materialize

_ANCHOR_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["anchor", "anchor_id", "label", "low"], pa.int64()),
        "vector": pa.binary(),
    }
)


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_rows: int = 256,
    batch_anchors: int = 4096,
    task_blocks: int = 256,
) -> DataFrame:
    """Return the hardest negatives that score at or just below each top positive of each anchor.

    ``df`` has a ``vec_id``, an ``embedding`` and an integer ``label``. Each component x is
    quantized to floor(scale * x), and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top
    ``positives`` other rows with the same label. For each positive, the negatives are the top
    ``negatives`` rows with a different label that score between ``min_percent`` and 100 percent of
    the positive's score, so a positive that scores below zero has none.

    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. It is identical to that of a brute-force search:
    ``block_rows``, ``batch_anchors`` and ``task_blocks`` only limit the data held by one task. The
    number of pruned blocks depends on how tightly the vectors cluster.

    A row is skipped if its id, label or embedding is null, or a component is null or not finite.
    Short embeddings are zero-padded. Duplicate rows are not deduplicated, so they are positives of
    each other. Other columns are ignored, and empty input gives an empty result. An error is raised
    if the vectors are so large that their scores could overflow 64 bits.
    """
    if min(positives, negatives, block_rows, batch_anchors, task_blocks) < 1:
        raise ValueError(
            "The numbers of positives, negatives, rows and blocks must be positive"
        )
    if not 0 <= min_percent <= 100:
        raise ValueError("min_percent must be from 0 to 100")
    extra_cols = col("label").cast("long"), coalesce(is_anchor, lit(False))
    vectors = quantize_embeddings(
        df.where("vec_id IS NOT NULL AND label IS NOT NULL"), scale, *extra_cols
    )
    index = build_index(
        vectors.toDF("vec_id", "vector", "label", "is_anchor"), block_rows
    )

    anchors = compute_anchor_windows(index, positives, batch_anchors)
    top_positives = index.search(anchors, positives, True, task_blocks)
    min_score_sql = f"bigint(ceil(cast(score AS decimal(19)) * {min_percent} / 100))"
    pairs = anchors.join(top_positives, "window").selectExpr(
        f"window * {positives} + rank AS window",
        *("batch", "anchor", "anchor_id", "label", "vector"),
        *("vec_id AS positive_id", f"{min_score_sql} AS low", "score AS high"),
    )
    pairs = materialize(pairs.where("low <= high"))
    return pairs.join(
        index.search(pairs, negatives, False, task_blocks), "window"
    ).selectExpr(
        *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
        *("high AS positive_score", "score AS negative_score"),
    )


def compute_anchor_windows(
    index: BlockIndex, positives: int, batch_anchors: int
) -> DataFrame:
    """Return a score window per anchor containing its top ``positives``; see ``BlockIndex.search``.

    The lower bound is the k-th best positive score in the anchor's own block, where k is
    ``positives``. Each batch is a contiguous range of the space-filling curve, so its anchors read
    mostly the same blocks.
    """
    extract_anchors = partial(_anchors, index.space, positives)
    anchors = index.blocks.where("size(anchors) > 0").mapInArrow(
        extract_anchors, from_arrow_schema(_ANCHOR_SCHEMA)
    )
    numbered = add_row_numbers(
        anchors.withColumn("curve", lit(0)), ["curve"], ["anchor"]
    )
    return materialize(
        numbered.selectExpr(
            *_ANCHOR_SCHEMA.names,
            f"{index.space.max_score}L AS high",
            "row_number AS window",
            f"(row_number - 1) div {batch_anchors} AS batch",
        )
    )


def _anchors(
    space: VectorSpace, positives: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ids, labels, anchor_idx = (
            block[name].flatten().to_numpy() for name in ("ids", "labels", "anchors")
        )
        vectors = space.unpack(block["vectors"])
        is_positive = (labels[anchor_idx, None] == labels) & (
            anchor_idx[:, None] != np.arange(len(ids))
        )
        scores = (vectors[anchor_idx] @ vectors.T).astype(np.int64)
        sorted_scores = np.sort(np.where(is_positive, scores, -space.max_score))
        lower_bounds = sorted_scores[:, max(len(ids) - positives, 0)]
        packed = [
            vector.tobytes() for vector in vectors[anchor_idx].astype(space.stored)
        ]
        columns = [
            block["block"][0].as_py() + anchor_idx,
            ids[anchor_idx],
            labels[anchor_idx],
            lower_bounds,
            packed,
        ]
        yield pa.record_batch(columns, schema=_ANCHOR_SCHEMA)
