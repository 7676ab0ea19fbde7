"""Mix corpus sources to target weights by sampling fixed-size blocks.

Each source's documents are shuffled, concatenated and split into blocks of a fixed number of words.
The mixture is a sequence of slots, divided into shards. Each shard samples how many of its slots go
to each source, a permutation maps a source's n-th slot to a block index, and a join on that index
fetches the blocks. Any shard can be computed independently from the seed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hireloom.llm.arrays import flatten_bytes, concat_ranges, mix64, find_word_bounds
from hireloom.llm.corpus import (
    let,
    map_texts,
    add_row_ids,
    compute_num_tasks,
    unpack_docs,
)
from hireloom.storage.scratch import materialize

MAX_SOURCES = 100_000

_DOCUMENTS_PER_RANGE = 100_000
_SLOTS_PER_TASK = 1_000_000
_FEISTEL_ROUNDS = 6
_WORD_WITH_SPACE_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


@dataclass(frozen=True)
class Mixture:
    """A mixture plan, built from document sizes only. Text is joined in on demand.

    ``pieces`` has one row per document span in a slot: ``shard``, ``slot``, ``place`` (the offset
    in the slot), the document's ``row`` ID, the ``epoch`` (the zero-based pass over its source),
    and ``start`` and ``length`` in words.
    """

    rows: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its ``size``, its source's ``source_size`` and ``target``, and
        ``taken`` (words sampled, including repeats). Overwrites columns with the same names.
        """
        words_taken_df = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return unpack_docs(
            self.rows.join(self.sizes, "row").join(words_taken_df, "row", "left"),
            size=col("size"),
            source_size=col("source_size"),
            target=col("target"),
            taken=coalesce("taken", lit(0)),
        )

    def documents(self) -> DataFrame:
        """Return one row per document and ``epoch`` it is used in, with the sampled ``text``.

        The text is unchanged unless only some of the document's blocks were sampled.
        """
        doc_epochs_df = self._cut_texts().withColumn(
            "epoch", explode(array_distinct("pieces.epoch"))
        )
        epoch_pieces = F.filter("pieces", lambda piece: piece["epoch"] == col("epoch"))
        return unpack_docs(
            doc_epochs_df, text=array_join(epoch_pieces["text"], ""), epoch=col("epoch")
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with its ``source`` and ``pieces``.

        Each piece has ``place`` (its offset in the block), ``doc_id``, ``start``, ``length`` and
        ``text``.
        """
        pieces_df = self._cut_texts().select(
            "doc.doc_id", "doc.source", inline("pieces")
        )
        piece = struct("place", "doc_id", "start", "length", "text")
        sorted_pieces = sort_array(collect_list(piece))
        return pieces_df.groupBy("shard", "slot", "source").agg(
            sorted_pieces.alias("pieces")
        )

    def _cut_texts(self) -> DataFrame:
        """Return each sampled ``doc`` with its ``pieces`` and their ``text``, sorted by start."""
        piece = struct("start", "length", "epoch", "shard", "slot", "place")
        doc_pieces_df = self.pieces.groupBy("row").agg(
            sort_array(collect_list(piece)).alias("pieces"),
            bool_and(col("length") == col("size")).alias("whole"),
        )

        def add_piece_texts(words: Column) -> Column:
            def extract_text(piece: Column) -> Column:
                span = F.slice(
                    words, piece["start"].cast("int") + 1, piece["length"].cast("int")
                )
                return when(col("whole"), col("doc.text")).otherwise(
                    array_join(span, "")
                )

            return transform(
                "pieces", lambda piece: piece.withField("text", extract_text(piece))
            )

        split_words = regexp_extract_all("doc.text", lit(_WORD_WITH_SPACE_PATTERN), 0)
        words = when(~col("whole"), split_words)
        return self.rows.join(doc_pieces_df, "row").select(
            "doc", let(words, add_piece_texts).alias("pieces")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the word count of ``docs``, weighted by ``source``.

    ``weights`` maps sources to weights; unlisted sources get zero. A list is assigned round-robin
    to the sources in code point order, nulls last. No source is used for more than ``max_epochs``
    epochs; see :func:`allocate_capped_targets`. Each source's last slot is truncated to meet its
    target word count exactly. The last block of each epoch may also be short.

    Words are separated by ASCII whitespace. Texts that are null or have no words are never sampled.
    Null counts as a regular source, and at most ``MAX_SOURCES`` sources are allowed. Duplicate rows
    are separate documents. The result depends on the rows and the seed, not on row order or
    partitioning.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError("share must not be negative, and the sizes must be positive")
    spark = docs.sparkSession
    rows_df = add_row_ids(docs)
    word_count = map_texts("doc.text", _count_words, pa.int64())
    sizes_df = materialize(
        rows_df.select("row", "doc.source", word_count.alias("size"))
    )

    source_stats_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    source_stats = (
        source_stats_df.orderBy(asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"Column source has over {MAX_SOURCES} values")
    source_names = source_stats["source"].to_pylist()
    source_sizes = source_stats["words"].to_pylist()
    if isinstance(weights, Mapping):
        source_weights = [weights.get(name, 0) for name in source_names]
    else:
        source_weights = list(islice(cycle(weights), len(source_names)))
    limits = [max_epochs * size for size in source_sizes]
    targets = allocate_capped_targets(
        Fraction(share) * sum(source_sizes), source_weights, limits
    )

    lookup_columns = {
        "source": source_stats["source"],
        "source_no": np.arange(len(source_names)),
        "source_size": source_stats["words"],
        "target": np.array(targets, float),
    }
    lookup_df = broadcast(spark.createDataFrame(pa.table(lookup_columns)))
    sizes_df = sizes_df.join(
        lookup_df, sizes_df["source"].eqNullSafe(lookup_df["source"])
    ).drop("source")

    target_words = np.array(
        [floor(target + Fraction(1, 2)) for target in targets], np.int64
    )
    plan = SlotPlan(
        np.array(source_sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    num_tasks = compute_num_tasks(spark, plan.shards * shard_blocks, _SLOTS_PER_TASK)
    slots_df = spark.range(
        plan.shards, numPartitions=min(num_tasks, max(1, plan.shards))
    ).mapInArrow(
        plan.slots,
        "shard long, slot long, source_no long, epoch long, block long, words long",
    )
    blocks_df = _split_into_blocks(
        sizes_df, sum(source_stats["rows"].to_pylist()), block_words, seed
    )
    # Force a sort-merge join: Spark estimates one slot row per shard and would broadcast the slots.
    pieces_df = (
        blocks_df.join(slots_df.hint("merge"), ["source_no", "block"])
        .where("place < words")
        .withColumn("length", expr("least(length, words - place)"))
    )
    return Mixture(rows_df, sizes_df, pieces_df.drop("source_no", "block", "words"))


def allocate_capped_targets(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a limit to the other sources.

    If every source with a nonzero weight reaches its limit, the remainder is left unallocated.
    """
    if len(weights) != len(limits) or any(weight < 0 for weight in weights):
        raise ValueError("Each source needs a weight, and none may be negative")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(limits)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: limits[index] / exact_weights[index]
    ):
        targets[index] = min(
            Fraction(limits[index]), total * exact_weights[index] / remaining_weight
        )
        total = total - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


@dataclass(frozen=True)
class SlotPlan:
    """Assigns a block to each slot, given each source's available and target word counts."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        """The number of slots per source across the whole mixture."""
        full_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return full_epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts before this shard and within it.

        The shard range is bisected repeatedly. The left half's counts are a multinomial sample and
        the right half gets the remainder, so the totals are exact.
        """
        low = 0
        high = self.shards
        prior_counts = np.zeros_like(self.draws)
        counts = self.draws
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = np.zeros_like(counts)
            while (
                num_unfilled := (middle - low) * self.shard_blocks - left_counts.sum()
            ):
                remaining = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(num_unfilled, remaining / remaining.sum()),
                    remaining,
                )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard ID in the input batches."""
        for shard in (
            shard_id for batch in batches for shard_id in batch[0].to_pylist()
        ):
            prior_counts, counts = self.source_counts(shard)
            source = np.repeat(np.arange(len(counts)), counts)
            size = self.sizes[source]
            epoch, draw_index = np.divmod(
                concat_ranges(prior_counts, counts), self.blocks[source]
            )

            # Permute only full blocks, so a source's partial block stays last in each epoch.
            num_full_blocks = size // self.block_words
            block = draw_index.copy()
            key = mix64(mix64(source << 32 | epoch) + self.seed)
            is_full = draw_index < num_full_blocks
            block[is_full] = permute(
                draw_index[is_full], num_full_blocks[is_full], key[is_full]
            )
            remaining_words = (
                np.minimum(size, self.wanted[source] - epoch * size)
                - draw_index * self.block_words
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": np.random.default_rng([self.seed, shard]).permutation(
                        len(source)
                    ),
                    "source_no": source,
                    "epoch": epoch,
                    "block": block,
                    "words": np.minimum(remaining_words, self.block_words),
                }
            )


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a pseudorandom permutation of ``range(size)`` selected by ``key``.

    Uses cycle walking: a Feistel network over the next power of four is applied until the value is
    in range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    values = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_num in range(1, _FEISTEL_ROUNDS + 1):
            left, right = (
                right,
                left ^ mix64(key[pending] + (right << 8 | round_num)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= size[pending]]
    return values.astype(np.int64)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    return pa.array(
        np.diff(np.searchsorted(find_word_bounds(data, offsets)[0], offsets))
    )


def _split_into_blocks(
    sizes_df: DataFrame, num_docs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans in each source's blocks, with their offset (``place``) in each.

    The cumulative word count is computed in two levels, within and across ranges of the sort key
    (``stretch``), so that a large source is spread over many tasks.
    """
    range_bits = max(8, (num_docs // _DOCUMENTS_PER_RANGE).bit_length())
    keyed_df = (
        sizes_df.where("size > 0")
        .select("row", "source_no", "size", xxhash64(lit(seed), "row").alias("order"))
        .withColumn("stretch", shiftright("order", 64 - range_bits))
    )
    range_sizes_df = keyed_df.groupBy("source_no", "stretch").agg(
        F.sum("size").alias("size")
    )
    range_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("stretch")
    ) - col("size")
    range_window = Window.partitionBy("source_no", "stretch").orderBy("order", "row")
    offsets_df = keyed_df.join(
        range_sizes_df.select("source_no", "stretch", range_offset.alias("before")),
        ["source_no", "stretch"],
    ).withColumn(
        "offset", col("before") + F.sum("size").over(range_window) - col("size")
    )
    return (
        offsets_df.selectExpr(
            "*",
            f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
            " AS block",
        )
        .withColumn("lead", col("block") * block_words - col("offset"))
        .selectExpr(
            "source_no",
            "block",
            "row",
            "size",
            "greatest(-lead, 0) AS place",
            "greatest(lead, 0) AS start",
            f"least(lead + {block_words}, size) - greatest(lead, 0) AS length",
        )
    )
