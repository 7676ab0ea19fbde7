"""Weighted range partitioning with splitters computed from exact histograms instead of a sample.

The algorithm is from Kalé and Krishnan, "A comparison based parallel sorting algorithm" (1993).
Because the counts are exact, the row count and total weight preceding each range are also known.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, from_json, get, lit, when

KEY_BITS = 62
_PROBES_PER_SPLITTER = 32
_MAX_PROBES = 1 << 18


class Splitter(NamedTuple):
    """A range boundary, with the exact total weight and count of the rows with a smaller key."""

    key: int
    weight: int
    rows: int


START_SPLITTER = Splitter(0, 0, 0)


def find_splitters(
    df: DataFrame, targets: Sequence[tuple[float, float]]
) -> list[Splitter]:
    """Find a splitter with about the given cumulative weight for each (weight, tolerance) target.

    ``df`` has a ``key`` of ``KEY_BITS`` bits and a positive ``weight``, and is scanned once per
    refinement round. If a single key is too heavy to meet the tolerance, the splitter is placed on
    whichever side of that key is closer to the target.
    """
    splitters = [START_SPLITTER] * len(targets)
    search_ranges = {
        i: (0, 1 << KEY_BITS) for i, (weight, _) in enumerate(targets) if weight > 0
    }
    while search_ranges:
        bins = _compute_histogram(df, _generate_probes(list(search_ranges.values())))
        weight_below = np.cumulative_sum(bins["weight"], include_initial=True)
        rows_below = np.cumulative_sum(bins["rows"], include_initial=True)
        for i in list(search_ranges):
            weight, tolerance = targets[i]
            bin_idx = np.searchsorted(weight_below[1:-1], weight)
            low, high = search_ranges[i] = (
                int(bins["low"][bin_idx]),
                int(bins["high"][bin_idx]) + 1,
            )
            candidates = [
                Splitter(key, int(weight_below[edge]), int(rows_below[edge]))
                for key, edge in ((low, bin_idx), (high, bin_idx + 1))
            ]
            splitters[i] = min(
                candidates, key=lambda candidate: abs(candidate.weight - weight)
            )
            if abs(splitters[i].weight - weight) <= tolerance or high - low == 1:
                del search_ranges[i]
    return splitters


def partition_by_range(df: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Repartition by ``key`` into one partition per range, and add the partition id as ``range``.

    ``splitters`` must be in ascending order and begin with ``START_SPLITTER``.
    """
    partition_id = bucketize(col("key"), [splitter.key for splitter in splitters[1:]])
    return df.withColumn("range", partition_id).repartitionById(len(splitters), "range")


def bucketize(key: Column, bounds: Sequence[int]) -> Column:
    """Return the number of sorted ``bounds`` that are at most ``key``, using binary search."""
    bounds_array = long_array_literal(bounds)
    strides = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, position + stride - 1) <= key
        return when(can_advance, position + stride).otherwise(position)

    return aggregate(strides, lit(0), advance)


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal, sent to Spark as one JSON string regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def _generate_probes(search_ranges: Sequence[tuple[int, int]]) -> list[int]:
    """Return evenly spaced keys in each search range, with more keys when targets share ranges."""
    distinct_ranges = set(search_ranges)
    steps = max(
        2,
        min(_PROBES_PER_SPLITTER * len(search_ranges), _MAX_PROBES)
        // len(distinct_ranges),
    )
    return sorted(
        {
            lo + (hi - lo) * step // steps
            for lo, hi in distinct_ranges
            for step in range(steps + 1)
        }
    )


def _compute_histogram(df: DataFrame, probes: Sequence[int]) -> dict[str, np.ndarray]:
    """Return the weight, row count and min and max key of each non-empty bin between probes."""
    bins = df.groupBy(bucketize(col("key"), probes).alias("bin")).agg(
        F.sum("weight").alias("weight"),
        count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    table = bins.toArrow().sort_by("bin")
    return {name: table[name].to_numpy() for name in table.column_names}
