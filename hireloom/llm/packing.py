"""Pack documents into training sequences, grouping similar documents together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.arrays import (
    decode_utf8,
    flatten_bytes,
    concat_ranges,
    mix64,
    slice_by_size,
)
from hireloom.llm.corpus import compute_num_tasks, to_utf8_bytes
from hireloom.llm.hilbert import compute_hilbert_keys
from hireloom.llm.histogram_sort import (
    KEY_BITS,
    partition_by_range,
    find_splitters,
    long_array_literal,
)
from hireloom.llm.tokenizer import Vocabulary
from hireloom.operators.ordering import add_row_numbers
from hireloom.storage.scratch import materialize

_NUM_FEATURES = 2048
_CURVE_BITS = 42
_CHUNK_SIZE = 1 << 20
_TOKENIZED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("key", pa.int64()),
        ("weight", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length")),
        *((name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")),
        ("ids", pa.binary()),
    ]
)


def pack_along_curve(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    dimensions: int = 6,
    seed: int = 0,
    task_tokens: int = 16_000_000,
) -> DataFrame:
    """Tokenize documents, sort them along a Hilbert curve, and split the stream into sequences.

    Each document's hashed token counts are randomly projected to ``dimensions`` dimensions and
    mapped to a Hilbert key, so documents with similar tokens sort close together. Sorting uses
    range partitions of about ``task_tokens`` tokens. Each range's global token offset is known, so
    only the final sequence can be partial and the result does not depend on the partitioning.

    Returns one row per document piece in a sequence: ``doc_id``, ``start`` in the document,
    ``length``, ``doc_tokens``, the zero-based ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian unsigned 32-bit integers. Other columns of ``docs`` are dropped.

    ``end_id`` is appended to every document and is the only token of a null or empty one. Rows with
    the same ID are treated as duplicates. Each is packed in a separate pass over the curve, to
    avoid repeats within a sequence. Ties on the Hilbert key are broken by a hash of the document
    ID, which may be null.
    """
    if sequence_tokens < 1 or not 1 <= dimensions <= _CURVE_BITS:
        raise ValueError(
            f"sequence_tokens must be positive, and dimensions 1 to {_CURVE_BITS}"
        )
    if not 0 <= end_id < vocabulary.size:
        raise ValueError("end_id is not in the vocabulary")
    texts_df = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    tokenize = partial(_tokenize, broadcast_vocabulary, end_id, dimensions, seed)
    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 64 - KEY_BITS + _CURVE_BITS)
    sort_key = shiftleft("key", KEY_BITS - _CURVE_BITS) + tiebreaker
    tokenized_df = texts_df.mapInArrow(
        tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)
    ).withColumn("key", sort_key)
    tokenized_df = _prefix_key_with_occurrence(
        materialize(tokenized_df.withColumn("row", monotonically_increasing_id()))
    )

    total_tokens = tokenized_df.agg(F.sum("weight")).first()[0] or 0
    num_tasks = compute_num_tasks(docs.sparkSession, total_tokens, task_tokens)
    split_targets = [
        (total_tokens * task / num_tasks, total_tokens / num_tasks / 4)
        for task in range(num_tasks)
    ]
    splitters = sorted(set(find_splitters(tokenized_df, split_targets)))

    range_window = Window.partitionBy("range").orderBy("key", "doc_id", "ids")
    running_total = F.sum("weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offset = long_array_literal([splitter.weight for splitter in splitters])[
        col("range")
    ]
    positioned_df = partition_by_range(tokenized_df, splitters).select(
        "doc_id",
        "weight",
        "ids",
        (range_offset + running_total - col("weight")).alias("position"),
    )
    split_pieces = partial(_split_into_pieces, vocabulary.id_type, sequence_tokens)
    return positioned_df.mapInArrow(split_pieces, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A short sequence is padded to ``sequence_tokens``, unless its ``length`` is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    padded_ids = rpad(token_ids, 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "length",
        when(bit_count("length") == 1, token_ids).otherwise(padded_ids).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _prefix_key_with_occurrence(tokenized_df: DataFrame) -> DataFrame:
    """Prefix each row's ``key`` with its zero-based row number within its ``doc_id``."""
    with_id_df = tokenized_df.where("doc_id IS NOT NULL")
    max_copies = (
        with_id_df.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1
    )
    if not (prefix_bits := (max_copies - 1).bit_length()):
        return tokenized_df
    order_cols = ["key", "content", "row"]
    with_id_df = with_id_df.select(
        "doc_id", "key", xxhash64("ids").alias("content"), "row"
    )
    occurrences_df = add_row_numbers(with_id_df, ["doc_id"], order_cols).selectExpr(
        "row", "row_number - 1 AS lap"
    )
    sort_key = shiftleft(zeroifnull("lap"), KEY_BITS - prefix_bits) + shiftright(
        "key", prefix_bits
    )
    return materialize(
        tokenized_df.join(occurrences_df.where("lap > 0"), "row", "left").withColumn(
            "key", sort_key
        )
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(shared: Broadcast[Vocabulary]) -> Callable[[str], np.ndarray]:
    """Return the worker's cached encoder; building one costs as much as encoding megabytes."""
    return shared.value.encoder()


def _tokenize(
    shared: Broadcast[Vocabulary],
    end_id: int,
    dimensions: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    encode = _get_cached_encoder(shared)
    bits = _CURVE_BITS // dimensions
    token_to_feature = (mix64(np.arange(vocabulary.size)) % _NUM_FEATURES).astype(
        np.intp
    )
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, _NUM_FEATURES)
    )
    end_bytes = np.array(end_id, vocabulary.id_type).tobytes()

    def project(ids: np.ndarray) -> np.ndarray:
        # Square-root frequencies have unit L2 norm and keep common tokens from dominating.
        counts = np.bincount(token_to_feature.take(ids), minlength=_NUM_FEATURES)
        return np.einsum("df,f->d", projection, np.sqrt(counts / max(len(ids), 1)))

    for batch in batches:
        for chunk in slice_by_size(
            np.diff(flatten_bytes(batch["text"])[1]), _CHUNK_SIZE
        ):
            token_ids = [encode(text) for text in decode_utf8(batch["text"][chunk])]
            # The logistic function makes normally distributed coordinates roughly uniform.
            coords = 1 / (
                1 + np.exp(-1.7 * np.array([project(ids) for ids in token_ids]))
            )
            keys = compute_hilbert_keys(
                np.minimum(coords * (1 << bits), (1 << bits) - 1), bits
            )
            serialized_ids = [
                ids.astype(vocabulary.id_type).tobytes() + end_bytes
                for ids in token_ids
            ]
            columns = [
                batch["doc_id"][chunk],
                keys,
                [len(ids) + 1 for ids in token_ids],
                serialized_ids,
            ]
            yield pa.record_batch(columns, schema=_TOKENIZED_SCHEMA)


def _split_into_pieces(
    id_type: np.dtype, sequence_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        b[chunk]
        for b in batches
        for chunk in slice_by_size(b["weight"].to_numpy(), _CHUNK_SIZE)
    ):
        position = docs["position"].to_numpy()
        num_tokens = docs["weight"].to_numpy()
        first_sequence = position // sequence_tokens
        num_pieces = (position + num_tokens - 1) // sequence_tokens - first_sequence + 1
        doc_index = np.repeat(np.arange(len(docs)), num_pieces)
        sequence_id = concat_ranges(first_sequence, num_pieces)
        piece_start = np.maximum(sequence_id * sequence_tokens, position[doc_index])
        length = (
            np.minimum(
                (sequence_id + 1) * sequence_tokens, (position + num_tokens)[doc_index]
            )
            - piece_start
        )

        ids = flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4")
        columns = [
            docs["doc_id"].take(doc_index),
            piece_start - position[doc_index],
            length,
            num_tokens[doc_index],
            sequence_id,
            piece_start % sequence_tokens,
            [piece.tobytes() for piece in np.split(ids, np.cumsum(length)[:-1])],
        ]
        yield pa.record_batch(columns, schema=_PIECE_SCHEMA)
