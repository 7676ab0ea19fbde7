"""Find the maximal repeats of a sequence using its suffix array and LCP intervals.

The intervals and their traversal are from Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
with enhanced suffix arrays" (2004). Symbols are non-negative integers.
"""

from __future__ import annotations

import numpy as np

from hireloom.llm.arrays import run_start_mask


def find_maximal_repeats(
    symbols: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each occurrence of a maximal repeat of length >= ``least``.

    A repeat is maximal if extending it in either direction would lose an occurrence. Only
    occurrences contained in a longer one are omitted, so the result is no longer than the sequence.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array, least)
    intervals, interval_ids = _find_lcp_intervals(lcp)
    innermost = np.where(lcp[:-1] >= lcp[1:], interval_ids[:-1], interval_ids[1:])
    indices = np.flatnonzero(innermost)
    length, first, last = intervals[innermost[indices]].T

    # Every interval is right-maximal. It is left-maximal unless one symbol precedes all its suffixes.
    left_context = np.cumsum(run_start_mask(np.append(symbols, -1)[suffix_array - 1]))
    is_maximal = left_context[first] != left_context[last]
    return suffix_array[indices[is_maximal]], length[is_maximal]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(indices):
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, indices + 1, 0))
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * (size + 1) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, least: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, or zero if below ``least``.

    The array ends with a zero sentinel. Long prefixes are computed in text order, following Kasai
    et al. (2001), so that no symbol is compared twice.
    """
    terminated = np.append(symbols, -1)
    indices = np.arange(1, len(suffix_array))
    for offset in range(least):
        indices = indices[
            terminated[suffix_array[indices] + offset]
            == terminated[suffix_array[indices - 1] + offset]
        ]
    indices = indices[np.argsort(suffix_array[indices])]

    text = memoryview(terminated)
    lengths = []
    match_end = 0
    for start, prev_start in zip(
        suffix_array[indices].tolist(), suffix_array[indices - 1].tolist()
    ):
        length = max(least, match_end - start)
        while text[start + length] == text[prev_start + length]:
            length += 1
        lengths.append(length)
        match_end = start + length
    lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp[indices] = lengths
    return lcp


def _find_lcp_intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all intervals as (length, first index, last index), and each LCP entry's interval id.

    Entries that are zero map to interval 0.
    """
    intervals = [[0, 0, 0]]
    stack = [0]
    assigned_ids = []
    indices = np.flatnonzero(lcp + np.roll(lcp, 1))
    for i, length in zip(indices.tolist(), lcp[indices].tolist()):
        first = i - 1
        while intervals[stack[-1]][0] > length:
            closed = intervals[stack.pop()]
            first, closed[2] = closed[1], i - 1
        if intervals[stack[-1]][0] < length:
            stack.append(len(intervals))
            intervals.append([length, first, i])
        assigned_ids.append(stack[-1])
    interval_ids = np.zeros(len(lcp), np.int64)
    interval_ids[indices] = assigned_ids
    return np.array(intervals), interval_ids
