"""Parity sketches of shingle sets, whose Hamming distance is a lower bound on the set difference.

Each shingle flips one bit of a sketch. Shared shingles flip the same bits, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. A sketch is split into
more *segments* than matching sets can differ in, so by the pigeonhole principle matching sets are
identical in the remaining segments.

The allowed difference grows with set size, so sizes are bucketed into *bands*, each with its own
segment count. A pair is found in the band of its smaller set.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
from xxhash import xxh3_64_digest

from hireloom.llm.arrays import run_start_mask, mix64, split_at_boundaries

# The maximum set size in each band.
BAND_UPPER_BOUNDS = [3**power // 2**power for power in range(1, 60)]

# Allocate more segments than a band needs, so that the most frequent ones can be skipped.
_SEGMENT_OVERPROVISION_FACTOR = 1.25
# Bits per segment. A segment holds about six shingles, so this makes chance collisions rare.
# Each segment is hashed to a join key, and folded to 64 bits to count differences.
_SEGMENT_BITS = 1 << 16

_WHITESPACE_PATTERN = re.compile(rb"\s")
_STRETCH_BYTES = 1 << 18


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of word shingle sets for a Jaccard threshold of ``min_percent`` percent."""

    shingle_words: int
    min_percent: int

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles."""
        word_chunks = (
            chunk.lower().split()
            for chunk in split_at_boundaries(text, _WHITESPACE_PATTERN, _STRETCH_BYTES)
        )
        word_hashes = np.frombuffer(
            b"".join(b"".join(map(xxh3_64_digest, words)) for words in word_chunks),
            "<u8",
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        shifted_hashes = (
            word_hashes[offset : len(word_hashes) - width + offset + 1]
            for offset in range(width)
        )
        shingle_hashes = np.sort(reduce(lambda acc, x: mix64(acc) + x, shifted_hashes))
        return shingle_hashes[run_start_mask(shingle_hashes)]

    def bands(self, size: int) -> list[int]:
        """Return the bands in which a set of this size can match a non-identical set."""
        min_match_size = -(-size * self.min_percent // 100)
        bands = range(
            bisect_left(BAND_UPPER_BOUNDS, min_match_size),
            bisect_left(BAND_UPPER_BOUNDS, size) + 1,
        )
        return [band for band in bands if self._max_difference(size, band)]

    def spare_segments(self, size: int, band: int) -> int:
        """Return how many segments a set can skip while still sharing one with every match."""
        return self._segments(band) - self._max_difference(size, band) - 1

    def segment_keys(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Hash each segment's band, index and bits to a join key. Two flips of a bit cancel out."""
        num_segments = self._segments(band)
        keys = mix64(~(np.arange(num_segments) * len(BAND_UPPER_BOUNDS) + band))
        bit_positions = shingles % np.uint64(num_segments * _SEGMENT_BITS)
        np.bitwise_xor.at(
            keys,
            (bit_positions // _SEGMENT_BITS).view(np.int64),
            mix64(bit_positions + 1),
        )
        return keys.view(np.int64)

    def folded_bits(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """XOR-fold each segment into one 64-bit word. The result is also a parity sketch."""
        folded = np.zeros(self._segments(band), np.int64)
        bit_positions = (shingles % np.uint64(len(folded) * _SEGMENT_BITS)).view(
            np.int64
        )
        np.bitwise_xor.at(
            folded, bit_positions // _SEGMENT_BITS, 1 << bit_positions % 64
        )
        return folded

    def slack[T](self, total_size: T, symmetric_diff_size: T) -> T:
        """Return a pair's margin over the Jaccard threshold; non-negative if the sets match."""
        return total_size * (100 - self.min_percent) - symmetric_diff_size * (
            100 + self.min_percent
        )

    def _max_difference(self, size: int, band: int) -> int:
        return (
            min(size, BAND_UPPER_BOUNDS[band])
            * (100 - self.min_percent)
            // self.min_percent
        )

    def _segments(self, band: int) -> int:
        return ceil(
            (self._max_difference(BAND_UPPER_BOUNDS[band], band) + 1)
            * _SEGMENT_OVERPROVISION_FACTOR
        )
