"""Split text into phrases using content-defined chunking.

Every position has an *anchor*: the start of the n-gram with the minimum hash among the next
``width`` n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). A phrase spans from one anchor
to the next. Identical substrings therefore contain identical phrases, except within ``width`` bytes
of their start and ``width + gram`` bytes of their end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from hireloom.llm.arrays import run_start_mask

MAX_PHRASE_BYTES = 64
_LENGTH_MASK = 2 * MAX_PHRASE_BYTES - 1
_HASH_MASK = (1 << 63) - 1 - _LENGTH_MASK
_STEP_BYTES = 1 << 16

PHRASE_DTYPE = np.dtype(
    [
        (
            "name",
            "i8",
        ),  # phrase ID: a hash of the phrase, with its length in the low bits
        ("lead_name", "i8"),  # hash of the lead bytes
        ("lead", "i1"),  # number of preceding bytes whose anchor is this phrase's start
        (
            "needed",
            "i4",
        ),  # minimum bytes of whole phrases in any window with this anchor
        ("start", "i4"),
        ("skipped", "i4"),  # bytes of consecutive duplicates omitted after this phrase
        ("repeated", "?"),
        ("row", "i8"),
    ]
)


def get_phrase_lengths(phrase_ids: np.ndarray) -> np.ndarray:
    """Extract phrase lengths from the low bits of their IDs (the ``name`` field)."""
    return phrase_ids & _LENGTH_MASK


def digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of each span of ``text``, as two rows of 64-bit halves."""
    hashes = [
        xxh3_128_digest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T


@dataclass(frozen=True)
class PhraseSplitter:
    """Splits texts so that every span of ``window`` bytes contains at least one whole phrase."""

    window: int

    @property
    def width(self) -> int:
        return max(1, min(MAX_PHRASE_BYTES, self.window // 3))

    @property
    def gram(self) -> int:
        return min(8, self.width)

    @property
    def mean_phrase_bytes(self) -> float:
        return (self.width + 1) / 2

    def cut(self, row_id: int, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Split a text of at least ``window`` bytes, returning routing hashes and phrases."""
        anchors, first_positions = self._anchors(text)
        starts = anchors[:-1]
        ends = anchors[1:]
        lead_starts = first_positions[:-1]
        last_position = lead_starts + self.window - (self.width + self.gram - 1)
        last_anchor = anchors[
            np.searchsorted(first_positions, last_position, "right") - 1
        ]
        has_window = lead_starts + self.window <= len(text)

        hashes, routing_hashes = digests(text, starts, ends)
        phrases = np.zeros(len(starts), PHRASE_DTYPE)
        phrases["name"] = hashes & _HASH_MASK | ends - starts
        phrases["lead_name"] = digests(text, lead_starts, starts)[0]
        phrases["lead"] = starts - lead_starts
        phrases["needed"] = np.where(has_window, last_anchor - starts, len(text) + 1)
        phrases["start"] = starts
        phrases["row"] = row_id
        return self._shorten_runs(routing_hashes, phrases)

    def _anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors in ascending order and the first position that maps to each."""
        width, gram = self.width, self.gram
        anchors, first_positions = [], []
        for chunk_start in range(0, len(text) - width - gram + 2, _STEP_BYTES):
            chunk = text[chunk_start : chunk_start + _STEP_BYTES + width + gram - 2]
            ngrams = np.ndarray(
                len(chunk) - gram + 1, "<u8", chunk + bytes(8), strides=1
            )
            hashes = ~(ngrams << 64 - 8 * gram) * 0x9E3779B97F4A7C15
            rolling_min = hashes.view(np.int64) >> 32 << 32 | np.arange(len(ngrams))
            covered = 1
            while covered < width:
                step = min(covered, width - covered)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                covered = covered + step
            run_starts = np.flatnonzero(run_start_mask(rolling_min))
            anchors.append((rolling_min[run_starts] & 0xFFFFFFFF) + chunk_start)
            first_positions.append(run_starts + chunk_start)
        anchors = np.concatenate(anchors)
        first_positions = np.concatenate(first_positions)
        distinct_mask = run_start_mask(anchors)
        return anchors[distinct_mask], first_positions[distinct_mask]

    def _shorten_runs(
        self, routing_hashes: np.ndarray, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop the middle of long runs of a repeated phrase; its windows also occur at the ends.

        A megabyte of dashes would otherwise produce a million phrases.
        """
        is_run_start = run_start_mask(phrases["name"])
        if is_run_start.all():
            return routing_hashes, phrases
        run_bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        run_id = np.cumsum(is_run_start)
        index = np.arange(len(is_run_start))
        length = get_phrase_lengths(phrases["name"])
        num_before = index - run_bounds[run_id - 1]
        num_after = run_bounds[run_id] - 1 - index
        margin = 2 * self.window // length + 2
        phrases["skipped"] = (
            (num_before == margin) * np.maximum(num_after - margin, 0) * length
        )
        keep_mask = (num_before <= margin) | (num_after < margin)
        return routing_hashes[keep_mask], phrases[keep_mask]
