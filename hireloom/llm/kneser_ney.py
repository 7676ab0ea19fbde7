"""Character n-gram language models with interpolated Kneser-Ney smoothing.

The estimator is from Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). N-grams are counted in Spark; only the final models are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hireloom.llm.arrays import decode_utf8, run_start_mask, chunk_texts

DISCOUNT = 0.75
CHUNK_BYTES = 1 << 21

# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 16

# Maximum number of n-grams held in memory at once, regardless of text length.
_GRAMS_AT_ONCE = CHUNK_BYTES * 3 // 2
# Surprisal is summed in integer multiples of this many bits, so chunking cannot affect the result.
_SURPRISAL_UNIT = 2.0**-24


@dataclass(frozen=True)
class CharacterModel:
    """A model of one language: sorted n-gram hashes with their probabilities and backoff weights.

    P(c | context) is the discounted probability (``own``) of context + c, plus the ``backoff``
    weight of the context times P(c | the context without its first character).
    """

    keys: np.ndarray
    own: np.ndarray
    backoff: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's discounted probability and backoff weight, or 0 and 1 if unseen."""
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        seen = self.keys[indices] == keys
        return np.where(seen, self.own[indices], 0.0), np.where(
            seen, self.backoff[indices], 1.0
        )


def fit_models(
    texts: DataFrame, num_languages: int, order: int
) -> list[CharacterModel]:
    """Fit one model per language from a 0-based ``language`` id and a UTF-8 ``text`` column.

    The models keep every n-gram of the input, so the caller must limit the number of texts.
    """
    partial_counts = texts.select("language", "text").mapInArrow(
        partial(_count_ngrams, order), "language int, gram string, n long"
    )
    top_order_counts = partial_counts.groupBy("language", "gram").agg(
        F.sum("n").alias("n")
    )

    # Lower orders use continuation counts (distinct preceding characters), not occurrence counts.
    suffixes = top_order_counts.selectExpr(
        "*", f"explode(sequence(1, {order})) AS size"
    ).selectExpr(
        "language",
        "size",
        "right(gram, size + 1) AS longer",
        f"if(size = {order}, n, 1) AS n",
    )
    counts = (
        suffixes.distinct()
        .groupBy("language", "size", expr("right(longer, size) AS gram"))
        .agg(F.sum("n").alias("n"))
    )
    context_window = Window.partitionBy("language", expr("left(gram, size - 1)"))
    probs = counts.withColumn(
        "own", (col("n") - DISCOUNT) / F.sum("n").over(context_window)
    )
    table = probs.select("language", "size", "gram", "own").toArrow().sort_by("gram")
    language_ids = table["language"].to_numpy()
    return [
        _build_character_model(table.filter(language_ids == i), order)
        for i in range(num_languages)
    ]


def compute_cross_entropies(
    models: Sequence[CharacterModel], order: int, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, models) matrix of bits per character, and each text's scored length."""
    joined_text, lengths = _normalize_and_concat(texts, order)
    starts, offset = np.cumsum(lengths) - lengths, 0
    surprisal = np.zeros((len(texts), len(models)), np.int64)
    for ngrams in _iter_ngrams(joined_text, order):
        first, end = np.searchsorted(starts, [offset + 1, offset + len(ngrams)])
        text_slice = slice(first - 1, end)
        surprisal[text_slice] += _compute_surprisal(
            models, ngrams, np.maximum(starts[text_slice] - offset, 0)
        )
        offset += len(ngrams)
    return surprisal * _SURPRISAL_UNIT / lengths[:, None], lengths


def _compute_surprisal(
    models: Sequence[CharacterModel], ngrams: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum each model's surprisal between consecutive ``starts``, in ``_SURPRISAL_UNIT`` units."""
    sort_order, is_run_start = _group_equal_ngrams(ngrams)
    distinct = ngrams[sort_order[is_run_start]]
    ngram_ids = np.empty(len(ngrams), np.int32)
    ngram_ids[sort_order] = np.cumsum(is_run_start, dtype=np.int32) - 1

    hashes = [
        [_hash_rows(distinct[:, -n:]), _hash_rows(distinct[:, -n:-1])]
        for n in range(1, distinct.shape[1] + 1)
    ]
    keys, key_indices = np.unique(np.array(hashes), return_inverse=True)
    totals = np.empty((len(starts), len(models)), np.int64)
    for model_idx, model in enumerate(models):
        discounted_probs, backoff = model.look_up(keys)
        probability = 1 / _ALPHABET_SIZE
        for ngram_idx, context_idx in key_indices:
            probability = (
                discounted_probs[ngram_idx] + backoff[context_idx] * probability
            )
        surprisal = np.rint(-np.log2(probability) / _SURPRISAL_UNIT).astype(np.int64)
        totals[:, model_idx] = np.add.reduceat(surprisal.take(ngram_ids), starts)
    return totals


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk(language: int, ngrams: np.ndarray) -> pa.RecordBatch:
        sort_order, is_run_start = _group_equal_ngrams(ngrams)
        distinct = (
            np.ascontiguousarray(ngrams[sort_order[is_run_start]])
            .view(f"<U{order}")
            .ravel()
        )
        counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return pa.record_batch(
            {
                "language": np.full(len(distinct), language),
                "gram": distinct,
                "n": counts,
            }
        )

    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for chunk in chunk_texts(
                batch["text"].filter(languages == language), CHUNK_BYTES
            ):
                joined_text, _ = _normalize_and_concat(decode_utf8(chunk), order)
                yield from (
                    count_chunk(language, ngrams)
                    for ngrams in _iter_ngrams(joined_text, order)
                )


def _normalize_and_concat(texts: Sequence[str], order: int) -> tuple[str, np.ndarray]:
    """Return the texts as one lowercase, space-padded string, and each text's n-gram count."""
    padding = " " * (order - 1)
    lowered = [text.lower() for text in texts]
    return padding.join(["", *lowered, ""]), np.array(
        [len(text) + len(padding) for text in lowered]
    )


def _iter_ngrams(text: str, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams of ``text`` as rows of code points, at most ``_GRAMS_AT_ONCE`` per array.

    Digits are normalized to "0" and control characters to a space.
    """
    for start in range(0, len(text) - order + 1, _GRAMS_AT_ONCE):
        chunk = text[start : start + _GRAMS_AT_ONCE + order - 1]
        codes = np.maximum(np.frombuffer(chunk.encode("utf-32-le"), "<u4"), ord(" "))
        codes[codes - ord("0") < 10] = ord("0")
        yield np.lib.stride_tricks.sliding_window_view(codes, order)


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.full(len(code_points), 0x2545F4914F6CDD1D, np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _group_equal_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that makes equal n-grams adjacent, and a mask of where runs start."""
    hashes = _hash_rows(ngrams)
    index_mask = (1 << len(hashes).bit_length()) - 1
    # Packing the index into the low bits of the hash and sorting is three times as fast as argsort.
    packed = hashes & ~np.uint64(index_mask)
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_order = packed.view(np.int64)
    return sort_order, run_start_mask(hashes.take(sort_order))


def _build_character_model(ngrams: pa.Table, order: int) -> CharacterModel:
    sizes = ngrams["size"].to_numpy()
    probs = ngrams["own"].to_numpy()
    codes = (
        np.array(ngrams["gram"].to_pylist(), f"<U{order}")
        .view("<u4")
        .reshape(-1, order)
    )
    hashes = np.zeros((2, len(ngrams)), np.uint64)
    for size in range(1, order + 1):
        selected = codes[sizes == size]
        hashes[:, sizes == size] = _hash_rows(selected[:, :size]), _hash_rows(
            selected[:, : size - 1]
        )
    keys = np.union1d(hashes, _hash_rows(np.empty((1, 0), np.uint32)))
    ngram_idx, context_idx = np.searchsorted(keys, hashes)
    discounted_probs, context_mass = (
        np.bincount(idx, probs, len(keys)) for idx in (ngram_idx, context_idx)
    )
    return CharacterModel(keys, discounted_probs, 1 - context_mass)
