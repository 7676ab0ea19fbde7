"""Distributed suffix sorting using the difference cover modulo 3 (DC3) algorithm.

The method is from Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction"
(2006). Positions 1 and 2 modulo 3 are the *sample*. Its triples are sorted and given lexicographic
names, the string of names is sorted recursively, and the remaining suffixes are merged in: any two
suffixes are both at sample positions after a common shift of at most two symbols.

The text is split into *blocks*, each stored as one record array. Both sorts are sample sorts over
Spark's shuffle, so no task processes more than one block or one range partition. The splitters come
from a bounded random sample, which affects partition balance but never the sort order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import product
from math import ceil

import numpy as np

from hireloom.llm.arrays import mix64
from hireloom.llm.corpus import compute_num_tasks
from hireloom.llm.parcels import RoutedRecords, BucketedRecords, shuffle_and_apply

SYMBOL_DTYPE = np.dtype(np.int64)

# A "place" packs a block id and a position within that block. A rank packs a range partition id and
# a position within that partition. Both store the position in the low bits.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1

# Approximate cap on the records sampled per sort, each at most 48 bytes. Only a subset is broadcast.
# Above 16,384 range partitions there are fewer samples per partition, so their sizes vary more.
MAX_DRAWN = 1 << 20
_SAMPLES_PER_RANGE = 64
_PROBES_PER_RANGE = 8

# Maps the residues of two suffixes to the smallest shift that puts both at sample positions.
_SHIFTS = {
    (a, b): next(step for step in range(3) if (a + step) % 3 and (b + step) % 3)
    for a, b in product(range(3), repeat=2)
}

_VALUE_DTYPE = np.dtype([("position", "i4"), ("value", "i8")])
_TRIPLE_DTYPE = np.dtype([("symbols", "i8", 3), ("place", "i8")])
_RANKED_DTYPE = np.dtype([("symbol", "i8"), ("rank", "i8")])
_SUFFIX_DTYPE = np.dtype([("symbols", "i8", 2), ("ranks", "i8", 3), ("place", "i8")])


def rank_suffixes(
    text: BucketedRecords,
    size: int,
    depth: int,
    range_size: int,
    persist: Callable[[BucketedRecords], BucketedRecords],
) -> BucketedRecords:
    """Rank all suffixes of all blocks by their first ``depth`` symbols, breaking ties arbitrarily.

    ``text`` has about ``size`` positive symbols; a zero sorts like the end of a block. A task sorts
    at most about ``range_size`` suffixes. ``persist`` materializes the results that are read twice.

    Ranks are routed to their source blocks, where :func:`scatter_by_position` orders them by
    position. Each range partition numbers its suffixes from zero, and there are no empty partitions
    between non-empty ones.
    """
    buckets = compute_num_tasks(text.rows.sparkSession, size, range_size)
    names = _name_sample_triples(text, size, buckets)
    if depth > 3:
        reduced_text = shuffle_and_apply(
            [names],
            buckets,
            SYMBOL_DTYPE,
            lambda block, records: (block, scatter_by_position(records)),
        )
        names = rank_suffixes(
            persist(reduced_text), size * 2 // 3, ceil(depth / 3), range_size, persist
        )
    return _merge_suffixes(
        persist(
            shuffle_and_apply(
                [text, names], buckets, _RANKED_DTYPE, _attach_sample_ranks
            )
        ),
        size,
        buckets,
    )


def scatter_by_position(records: np.ndarray) -> np.ndarray:
    """Scatter a block's names or ranks into a dense array indexed by position. Gaps are zero."""
    dense = np.zeros(records["position"].max(initial=-1) + 1, SYMBOL_DTYPE)
    dense[records["position"]] = records["value"]
    return dense


def _name_sample_triples(
    text: BucketedRecords, size: int, buckets: int
) -> BucketedRecords:
    """Assign lexicographic names to the sample triples, keyed by position in the reduced text."""
    sampled = _sample_records(text, _TRIPLE_DTYPE, _build_triples, size, buckets)
    broadcast = text.rows.sparkSession.sparkContext.broadcast
    splitters = broadcast(
        np.unique(
            _select_splitters(np.sort(_encode_sort_keys(sampled["symbols"])), buckets)
        )
    )

    def find_partitions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        partition_ids = np.searchsorted(splitters.value, keys, "right")
        return partition_ids, partition_ids != np.searchsorted(
            splitters.value, keys, "left"
        )

    def partition_triples(block: int, symbols: np.ndarray) -> RoutedRecords:
        triples = _build_triples(block, symbols)
        partition_ids, is_splitter = find_partitions(
            _encode_sort_keys(triples["symbols"])
        )
        # Hot keys end up as splitters. Any task can name those, so hash-partition them to avoid skew.
        return (
            np.where(is_splitter, mix64(triples["place"]) % buckets, partition_ids),
            triples,
        )

    def assign_names(_: int, triples: np.ndarray) -> RoutedRecords:
        unique_keys, inverse = np.unique(
            _encode_sort_keys(triples["symbols"]), return_inverse=True
        )
        partition_ids, is_splitter = find_partitions(unique_keys)
        local_ranks = np.where(is_splitter, 0, np.arange(1, len(unique_keys) + 1))
        return _route_to_source_blocks(
            triples["place"], (partition_ids << POSITION_BITS | local_ranks)[inverse]
        )

    return shuffle_and_apply(
        [text.each(_TRIPLE_DTYPE, partition_triples)],
        buckets,
        _VALUE_DTYPE,
        assign_names,
    )


def _merge_suffixes(
    ranked: BucketedRecords, size: int, buckets: int
) -> BucketedRecords:
    """Merge the non-sample suffixes with the sample suffixes and rank them all."""
    sampled = _sample_records(
        ranked, _SUFFIX_DTYPE, _build_suffix_records, size, buckets
    )
    # Tied suffixes of different residues compare inconsistently, so one splitter per boundary would
    # skew the partitions. Instead, use several probes per partition and range-partition on the
    # number of probes that precede each suffix.
    probes = _SuffixIndex(
        _select_splitters(
            sampled[_argsort_suffixes(sampled)], _PROBES_PER_RANGE * buckets
        )
    )
    boundaries = np.unique(
        _select_splitters(np.sort(probes.count_before(sampled)), buckets)
    )
    partitioner = ranked.rows.sparkSession.sparkContext.broadcast((probes, boundaries))

    def partition_suffixes(block: int, symbols: np.ndarray) -> RoutedRecords:
        suffixes, (probes, boundaries) = (
            _build_suffix_records(block, symbols),
            partitioner.value,
        )
        return (
            np.searchsorted(boundaries, probes.count_before(suffixes), "right"),
            suffixes,
        )

    def assign_ranks(partition_id: int, suffixes: np.ndarray) -> RoutedRecords:
        locations = suffixes["place"][_argsort_suffixes(suffixes)]
        return _route_to_source_blocks(
            locations, partition_id << POSITION_BITS | np.arange(len(locations))
        )

    return shuffle_and_apply(
        [ranked.each(_SUFFIX_DTYPE, partition_suffixes)],
        buckets,
        _VALUE_DTYPE,
        assign_ranks,
    )


def _sample(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sample positions and their corresponding positions in the reduced text.

    The reduced text holds the residue 1 positions, a gap, then the residue 2 positions.
    """
    mod1 = np.arange(1, size, 3)
    mod2 = np.arange(2, size, 3)
    return np.concatenate([mod1, mod2]), np.concatenate(
        [mod1 // 3, len(mod1) + 1 + mod2 // 3]
    )


def _build_triples(block: int, symbols: np.ndarray) -> np.ndarray:
    positions, reduced_positions = _sample(len(symbols))
    triples = np.empty(len(positions), _TRIPLE_DTYPE)
    triples["symbols"] = _sliding_windows(symbols, 3)[positions]
    triples["place"] = block << POSITION_BITS | reduced_positions
    return triples


def _attach_sample_ranks(
    block: int, symbols: np.ndarray, sample_ranks: np.ndarray
) -> RoutedRecords:
    positions, reduced_positions = _sample(len(symbols))
    ranked = np.zeros(len(symbols), _RANKED_DTYPE)
    ranked["symbol"] = symbols
    ranked["rank"][positions] = scatter_by_position(sample_ranks)[reduced_positions]
    return block, ranked


def _build_suffix_records(block: int, ranked: np.ndarray) -> np.ndarray:
    suffixes = np.empty(len(ranked), _SUFFIX_DTYPE)
    suffixes["symbols"] = _sliding_windows(ranked["symbol"], 2)
    suffixes["ranks"] = _sliding_windows(ranked["rank"], 3)
    suffixes["place"] = block << POSITION_BITS | np.arange(len(ranked))
    return suffixes


def _argsort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    return np.lexsort(
        (suffixes["place"], _SuffixIndex(suffixes).count_before(suffixes))
    )


class _SuffixIndex:
    """An index of suffixes, with one sorted key array per (residue, shift) pair.

    Two suffixes are compared by their symbols until both reach a sample position, then by the ranks
    at those positions. ``place`` is the tiebreaker, so equal suffixes can be split across partitions.
    """

    def __init__(self, suffixes: np.ndarray):
        self._keys = {
            residue_shift: np.sort(keys)
            for residue_shift, keys in _build_comparison_keys(suffixes)[1].items()
        }

    def count_before(self, suffixes: np.ndarray) -> np.ndarray:
        """Count the indexed suffixes that sort before each of the given suffixes."""
        (indices, keys), counts = _build_comparison_keys(suffixes), np.zeros(
            len(suffixes), np.int64
        )
        for (a, b), shift in _SHIFTS.items():
            counts[indices[a]] += np.searchsorted(self._keys[b, shift], keys[a, shift])
        return counts


def _build_comparison_keys(
    suffixes: np.ndarray,
) -> tuple[list[np.ndarray], dict[tuple, np.ndarray]]:
    """Return the suffix indices for each residue, and the sort keys for each (residue, shift) pair."""

    def build_keys(subset: np.ndarray, shift: int) -> np.ndarray:
        return _encode_sort_keys(
            subset["symbols"][:, :shift], subset["ranks"][:, shift], subset["place"]
        )

    residues = (suffixes["place"] & POSITION_MASK) % 3
    indices = [np.flatnonzero(residues == residue) for residue in range(3)]
    residue_shifts = {(residue, shift) for (residue, _), shift in _SHIFTS.items()}
    return indices, {
        (a, shift): build_keys(suffixes.take(indices[a]), shift)
        for a, shift in residue_shifts
    }


def _sample_records(
    text: BucketedRecords,
    dtype: np.dtype,
    make: Callable[[int, np.ndarray], np.ndarray],
    size: int,
    buckets: int,
) -> np.ndarray:
    """Sample a few records per partition for splitter selection, up to about ``MAX_DRAWN`` in total."""
    one_in = max(1, size // (_SAMPLES_PER_RANGE * buckets), ceil(size / MAX_DRAWN))
    return text.each(dtype, partial(_downsample_block, make, one_in)).collect()


def _downsample_block(
    make: Callable[[int, np.ndarray], np.ndarray],
    one_in: int,
    block: int,
    symbols: np.ndarray,
) -> RoutedRecords:
    records = make(block, symbols)
    return block, records[mix64(records["place"]) % one_in == 0]


def _select_splitters(sorted_items: np.ndarray, buckets: int) -> np.ndarray:
    """Return the splitters that divide ``sorted_items`` into at most ``buckets`` equal parts."""
    return sorted_items[
        np.unique(np.arange(buckets) * len(sorted_items) // buckets)[1:]
    ]


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the window of ``width`` values starting at each position, zero-padded at the end."""
    return np.lib.stride_tricks.sliding_window_view(
        np.pad(values, (0, width - 1)), width
    )


def _encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of non-negative integers as order-preserving byte strings."""
    table = np.ascontiguousarray(np.column_stack(columns), ">i8")
    return table.view(f"S{table.shape[1] * 8}").ravel()


def _route_to_source_blocks(locations: np.ndarray, values: np.ndarray) -> RoutedRecords:
    records = np.empty(len(locations), _VALUE_DTYPE)
    records["position"], records["value"] = locations & POSITION_MASK, values
    return locations >> POSITION_BITS, records
