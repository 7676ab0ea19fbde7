"""Quality filters that reject documents with excessive internal repetition."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hireloom.llm.arrays import flatten_bytes, merge_spans, find_word_bounds
from hireloom.llm.corpus import SPAN_TYPE, map_texts, with_struct_fields
from hireloom.llm.maximal_repeats import find_maximal_repeats

# Characters that are rare in prose but common in markup and junk text.
SYMBOLS = b"#*$%&|<>"

# Base rules: minimum word count, and maximum percentage of words in repeated WINDOW_WORDS-grams.
MIN_WORDS = 20
MAX_WINDOW_PERCENT = 30
WINDOW_WORDS = 8

_METRICS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("longest_repeat", pa.int64()),
        ("covered_fraction", pa.float64()),
        ("repeated_spans", pa.list_(SPAN_TYPE)),
    ]
)


def judge_repetition(
    docs: DataFrame,
    min_repeat_words: int = 5,
    max_covered_fraction: float = 0.3,
    max_repeat_words: int = 200,
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether to keep it, without a shuffle.

    Maximal repeats of at least ``min_repeat_words`` words are found with a word-level suffix array.
    Words are split on ASCII whitespace and compared exactly. Adds the following columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence;
    - ``longest_repeat``: length in words of the longest repeat; occurrences may overlap;
    - ``repeated_spans``: the union of the repeats, as end-exclusive code point offsets;
    - ``covered_fraction``: the fraction of ``word_chars`` inside those spans;
    - ``base_failed``: true if ``n_words`` is under 20, or ``n_repeat_words`` is over 30% of it;
    - ``kept``: true if the base rules pass and neither of the two thresholds is exceeded.

    Null, empty and blank texts get zero for every metric and are not kept. Thresholds are
    inclusive. Rows are evaluated independently, so duplicate rows and null ids have no effect.
    Existing columns with these names are overwritten.
    """
    if min_repeat_words < 1:
        raise ValueError("min_repeat_words must be positive")
    metrics = map_texts(
        "text", partial(_compute_metrics, least=min_repeat_words), _METRICS_TYPE
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_WINDOW_PERCENT * col("n_words")
    )
    within_limits = (col("covered_fraction") <= max_covered_fraction) & (
        col("longest_repeat") <= max_repeat_words
    )
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_metrics(texts: pa.Array, least: int) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    word_starts, word_ends = find_word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(word_starts, offsets))
    word_text_ids = np.repeat(np.arange(len(texts)), n_words)

    # Prefix word ids with the text id so one suffix array serves the batch and no repeat spans texts.
    token_ids = word_text_ids << 32 | _assign_word_ids(data, word_starts, word_ends)
    starts, lengths = find_maximal_repeats(token_ids, min(least, WINDOW_WORDS))

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        long_enough = lengths >= min_length
        packed_starts = (word_text_ids[starts] << 32 | starts)[long_enough]
        start, end = merge_spans(packed_starts, packed_starts + lengths[long_enough])
        return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF

    def sum_by_text(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)).astype(np.int64)

    char_offsets = np.cumulative_sum(
        data & 0xC0 != 0x80, dtype=np.int32, include_initial=True
    )
    word_lengths = char_offsets[word_ends] - char_offsets[word_starts]
    cum_word_chars = np.cumulative_sum(word_lengths, include_initial=True)
    word_chars = sum_by_text(word_text_ids, word_lengths)

    span_text_ids, start, end = merge_repeats(WINDOW_WORDS)
    n_repeat_words = sum_by_text(span_text_ids, end - start)

    span_text_ids, start, end = merge_repeats(least)
    covered_chars = sum_by_text(
        span_text_ids, cum_word_chars[end] - cum_word_chars[start]
    )
    base = char_offsets[offsets[span_text_ids]].astype(np.int64)
    bounds = [
        char_offsets[word_starts[start]] - base,
        char_offsets[word_ends[end - 1]] - base,
    ]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(span_text_ids, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(bounds, fields=list(SPAN_TYPE)),
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, word_text_ids[starts], np.where(lengths >= least, lengths, 0)
    )

    raw_texts = texts.to_pylist()
    columns = [
        n_words,
        word_chars,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words,
        longest_repeat,
        covered_chars / np.maximum(word_chars, 1),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_METRICS_TYPE))


def _assign_word_ids(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode the words so that identical words share an integer id."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return words.dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
