"""Vector index of Hilbert-ordered Parquet blocks, with zone-map pruning at search time.

A block's *zone map* holds the min and max of each dimension, and of the label, over its rows.
Interval arithmetic turns it into bounds on the inner product of an anchor vector with any of those
rows. A *window* is a range query on that score, and reads only the blocks whose bounds overlap it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    var_pop,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.arrays import flatten_bytes, run_start_mask
from hireloom.llm.hilbert import compute_hilbert_keys
from hireloom.llm.vectors import to_padded_matrix
from hireloom.storage.scratch import materialize

_CURVE_DIMENSIONS = 9
_CURVE_BITS = 7
_ZONES_PER_TASK = 4096
# Maximum number of scores, or score bounds, that a task holds in memory at once.
_MAX_CELLS_PER_CHUNK = 1 << 19

_ZONE_MAP_COLUMNS = ("block", "lows", "highs", "least_label", "greatest_label")
_WINDOW_COLUMNS = ("batch", "window", "anchor", "label", "vector", "low", "high")
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        **dict.fromkeys(["lows", "highs"], pa.binary()),
        **dict.fromkeys(["least_label", "greatest_label"], pa.int64()),
        **dict.fromkeys(["ids", "labels", "anchors"], pa.list_(pa.int64())),
        "vectors": pa.binary(),
    }
)


@dataclass(frozen=True)
class VectorSpace:
    """Vector storage format: ``dimensions`` integers of dtype ``stored``.

    ``max_score`` is an upper limit on every inner product, partial sum and score bound.
    """

    dimensions: int
    stored: np.dtype
    max_score: int

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Decode packed vectors into matrix rows, in the fastest dtype that keeps scores exact."""
        float_dtype = np.float32 if self.max_score < 2**24 else np.float64
        values = flatten_bytes(packed)[0].view(self.stored).reshape(-1, self.dimensions)
        return values.astype(float_dtype if self.max_score < 2**53 else np.int64)


@dataclass(frozen=True)
class BlockIndex:
    """A vector index backed by the materialized ``blocks`` DataFrame, one row per block.

    Each block holds its zone map and the ``ids``, ``labels`` and packed ``vectors`` of its rows.
    A row's unique *position* is its ``block`` number plus its offset within the block. ``anchors``
    lists the offsets of the rows flagged as anchors.
    """

    blocks: DataFrame
    space: VectorSpace

    def blocks_to_read(self, windows: DataFrame, same_label: bool) -> DataFrame:
        """Pair each ``batch`` of windows with every ``block`` that may contain a matching row.

        Only the zone maps are read. See :meth:`search` for the arguments.
        """
        num_pages = max(ceil(self.blocks.count() / _ZONES_PER_TASK), 1)
        last_batch = windows.agg(F.max("batch")).first()[0] or 0
        queries = windows.selectExpr(
            *_WINDOW_COLUMNS, f"explode(sequence(0L, {num_pages - 1}L)) AS page"
        )
        zones = self.blocks.selectExpr(
            *_ZONE_MAP_COLUMNS,
            f"pmod(xxhash64(block), {num_pages}) AS page",
            f"explode(sequence(0L, {last_batch}L)) AS batch",
        )
        cogrouped = queries.groupBy("batch", "page").cogroup(
            zones.groupBy("batch", "page")
        )
        prune = partial(_prune_blocks, self.space, same_label)
        return materialize(cogrouped.applyInArrow(prune, "batch long, block long"))

    def search(
        self, windows: DataFrame, most: int, same_label: bool, task_blocks: int
    ) -> DataFrame:
        """Return the ``rank``, ``vec_id`` and ``score`` of the top ``most`` rows per ``window``.

        Rows are ranked by descending score, with ties broken by ascending id.

        Args:
            windows: Materialized rows with a unique ``window`` number, the ``anchor`` position,
                its ``label`` and packed ``vector``, and inclusive ``low`` and ``high`` scores.
                Each ``batch``, numbered from 0, is shuffled as a unit and must fit in one task.
            same_label: If true, search the other rows with the anchor's label; otherwise search
                the rows with a different label.
            task_blocks: Approximate maximum number of blocks a task scores against one batch.
        """
        candidate_blocks = self.blocks_to_read(windows, same_label)
        blocks_per_core = (
            candidate_blocks.count()
            // windows.sparkSession.sparkContext.defaultParallelism
        )
        blocks_per_tile = max(min(task_blocks, blocks_per_core), 1)
        tile_counts = candidate_blocks.groupBy("batch").agg(
            F.ceil(count("*") / blocks_per_tile).alias("tiles")
        )
        queries = windows.join(tile_counts, "batch").selectExpr(
            *_WINDOW_COLUMNS, "explode(sequence(0L, tiles - 1)) AS tile"
        )
        tile_assignments = candidate_blocks.join(tile_counts, "batch").selectExpr(
            "batch AS reader", "block", "pmod(xxhash64(block), tiles) AS tile"
        )
        tiled_blocks = tile_assignments.join(self.blocks.drop("anchors"), "block")
        cogrouped = queries.groupBy("batch", "tile").cogroup(
            tiled_blocks.groupBy("reader", "tile")
        )
        scan = partial(_scan_blocks, self.space, same_label, most)
        matches = cogrouped.applyInArrow(scan, "window long, vec_id long, score long")
        rank = row_number().over(
            Window.partitionBy("window").orderBy(desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).where(col("rank") <= most)


def build_index(vectors: DataFrame, block_rows: int) -> BlockIndex:
    """Build a block index from rows of ``vec_id``, integer ``vector``, ``label`` and ``is_anchor``.

    The Hilbert curve covers the highest-variance dimensions. Rows with the same Hilbert key are
    sorted by id, so duplicate vectors are spread across tasks instead of causing skew.
    """
    components = vectors.selectExpr("posexplode(vector) AS (axis, x)").groupBy("axis")
    axis_stats = sorted(components.agg(F.min("x"), F.max("x"), var_pop("x")).collect())
    _, lows, highs, variances = zip(*axis_stats or [(0, 0, 0, 0.0)])
    max_magnitudes = [max(-low, high) for low, high in zip(lows, highs)]
    if (max_score := sum(magnitude**2 for magnitude in max_magnitudes)) >= 2**63 - 1:
        raise ValueError(
            "The vectors are too long for 64-bit scores; choose a smaller scale"
        )
    space = VectorSpace(
        len(max_magnitudes), np.min_scalar_type(-max(max_magnitudes) - 1), max_score
    )

    axes = np.argsort(np.negative(variances), kind="stable")[:_CURVE_DIMENSIONS]
    origin = np.take(lows, axes)
    spans = np.subtract(highs, lows).take(axes) + 1

    @arrow_udf("long")
    def hilbert_key(vector_batch: pa.Array) -> pa.Array:
        offsets = np.clip(
            to_padded_matrix(vector_batch, space.dimensions)[:, axes] - origin,
            0,
            spans - 1,
        )
        return pa.array(
            compute_hilbert_keys((offsets << _CURVE_BITS) // spans, _CURVE_BITS)
        )

    sorted_df = vectors.withColumn("key", hilbert_key("vector")).orderBy(
        "key", "vec_id"
    )
    positioned_df = sorted_df.withColumn("place", monotonically_increasing_id())
    blocks = positioned_df.mapInArrow(
        partial(_build_blocks, space, block_rows), from_arrow_schema(_BLOCK_SCHEMA)
    )
    return BlockIndex(materialize(blocks), space)


class _WindowBatch:
    """A batch of windows held as NumPy arrays within one task."""

    def __init__(self, space: VectorSpace, same_label: bool, table: pa.Table):
        self._space, self._same_label = space, same_label
        self.numbers, self.anchors, self.labels, self.lows, self.highs = (
            table[name].to_numpy()
            for name in ("window", "anchor", "label", "low", "high")
        )
        # Deduplicate anchors so that each one's scores are computed once for all its windows.
        _, first_indices, self._anchor_of = np.unique(
            self.anchors, return_index=True, return_inverse=True
        )
        self._vectors = space.unpack(
            table["vector"].take(first_indices).combine_chunks()
        )
        self._signed = np.hstack(
            [np.maximum(self._vectors, 0), np.minimum(self._vectors, 0)]
        )

    def must_read(self, zones: pa.RecordBatch, min_scores: np.ndarray) -> np.ndarray:
        """Return a zone-by-window mask of where a row may score from ``min_scores`` to ``high``."""
        lows = self._space.unpack(zones["lows"])
        highs = self._space.unpack(zones["highs"])
        upper_bounds = (np.hstack([highs, lows]) @ self._signed.T)[:, self._anchor_of]
        lower_bounds = (np.hstack([lows, highs]) @ self._signed.T)[:, self._anchor_of]
        min_label, max_label = (
            zones[f"{bound}_label"].to_numpy()[:, None]
            for bound in ("least", "greatest")
        )
        if self._same_label:
            label_mask = (min_label <= self.labels) & (self.labels <= max_label)
        else:
            label_mask = (min_label != self.labels) | (self.labels != max_label)
        return label_mask & (upper_bounds >= min_scores) & (lower_bounds <= self.highs)

    def hits(
        self, block: pa.RecordBatch, windows: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, score and id of each match between a block and ``windows``."""
        anchors, anchor_idx = np.unique(self._anchor_of[windows], return_inverse=True)
        scores = (self._vectors[anchors] @ self._space.unpack(block["vectors"]).T)[
            anchor_idx
        ]
        low, high = (
            bounds[windows, None].astype(scores.dtype)
            for bounds in (min_scores, self.highs)
        )
        in_range_idx = np.flatnonzero((low <= scores) & (scores <= high))
        subset_idx, row_idx = np.divmod(in_range_idx, scores.shape[1])
        window_idx = windows[subset_idx]

        ids, labels = (block[name].flatten().to_numpy() for name in ("ids", "labels"))
        mask = (labels[row_idx] == self.labels[window_idx]) == self._same_label
        mask &= block["block"][0].as_py() + row_idx != self.anchors[window_idx]
        return (
            window_idx[mask],
            scores.ravel()[in_range_idx[mask]].astype(np.int64),
            ids[row_idx[mask]],
        )


class _TopK:
    """Running top ``most`` rows per window. Empty slots hold the sentinel score ``low - 1``."""

    def __init__(self, lows: np.ndarray, most: int):
        self.scores = np.repeat(lows[:, None] - 1, most, axis=1)
        self.ids = np.zeros_like(self.scores)

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge in candidates, which must score at least their window's current k-th score."""
        is_better = (scores > self.scores[windows, -1]) | (ids < self.ids[windows, -1])
        updated_windows = np.unique(windows[is_better])
        k = self.scores.shape[1]
        windows = np.concatenate([windows[is_better], updated_windows.repeat(k)])
        scores = np.concatenate(
            [scores[is_better], self.scores[updated_windows].ravel()]
        )
        ids = np.concatenate([ids[is_better], self.ids[updated_windows].ravel()])
        order = np.lexsort((ids, -scores, windows))
        top_idx = order[
            np.flatnonzero(run_start_mask(windows[order]))[:, None] + np.arange(k)
        ]
        self.scores[updated_windows], self.ids[updated_windows] = (
            scores[top_idx],
            ids[top_idx],
        )


def _build_blocks(
    space: VectorSpace, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_block(rows: pa.RecordBatch) -> dict:
        vectors = to_padded_matrix(rows["vector"], space.dimensions).astype(
            space.stored
        )
        labels = rows["label"].to_numpy()
        return {
            "block": rows["place"][0].as_py(),
            "lows": vectors.min(axis=0).tobytes(),
            "highs": vectors.max(axis=0).tobytes(),
            "least_label": labels.min(),
            "greatest_label": labels.max(),
            "ids": rows["vec_id"].to_numpy(),
            "labels": labels,
            "anchors": np.flatnonzero(rows["is_anchor"]),
            "vectors": vectors.tobytes(),
        }

    for batch in batches:
        blocks = [
            to_block(batch.slice(start, block_rows))
            for start in range(0, len(batch), block_rows)
        ]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _prune_blocks(
    space: VectorSpace, same_label: bool, asked: pa.Table, zones: pa.Table
) -> pa.Table:
    candidate_blocks = zones.select(["batch", "block"])
    if not (len(asked) and len(zones)):
        return candidate_blocks.slice(0, 0)
    windows = _WindowBatch(space, same_label, asked)
    chunks = zones.to_batches(ceil(_MAX_CELLS_PER_CHUNK / len(asked)))
    masks = [windows.must_read(chunk, windows.lows).any(axis=1) for chunk in chunks]
    return candidate_blocks.filter(np.concatenate(masks))


def _scan_blocks(
    space: VectorSpace, same_label: bool, most: int, asked: pa.Table, blocks: pa.Table
) -> pa.Table:
    """Return each window's top-k rows in ``blocks``, pruning more as its k-th score rises."""
    windows = _WindowBatch(space, same_label, asked)
    top_k = _TopK(windows.lows, most)
    for block in filter(len, blocks.to_batches(1)):
        min_scores = np.maximum(windows.lows, top_k.scores[:, -1])
        active_windows = np.flatnonzero(windows.must_read(block, min_scores))
        chunk_size = ceil(_MAX_CELLS_PER_CHUNK / len(block["ids"][0]))
        for start in range(0, len(active_windows), chunk_size):
            top_k.offer(
                *windows.hits(
                    block, active_windows[start : start + chunk_size], min_scores
                )
            )
    is_filled = top_k.scores >= windows.lows[:, None]
    window_ids = windows.numbers.repeat(is_filled.sum(axis=1))
    return pa.table(
        {
            "window": window_ids,
            "vec_id": top_k.ids[is_filled],
            "score": top_k.scores[is_filled],
        }
    )
