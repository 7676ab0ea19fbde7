"""Shared NumPy and Arrow helpers that operators run on executors."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser. Zero maps to zero."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_texts(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield chunks of about ``limit`` bytes to bound memory usage, without splitting a text."""
    return (
        texts[chunk_slice]
        for chunk_slice in slice_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def split_at_boundaries[T: (str, bytes)](
    text: T, boundary: re.Pattern[T], min_size: int
) -> Iterator[T]:
    """Split a text into one or more chunks, at the first ``boundary`` match past ``min_size`` in each."""
    start = 0
    while match := boundary.search(text, start + min_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in :func:`flatten_bytes` output, split on ASCII whitespace."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )
