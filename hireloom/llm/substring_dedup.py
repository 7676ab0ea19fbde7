"""Exact substring deduplication of a corpus using a suffix array.

1. Split texts into phrases (``phrases``), whose hashes (the ``name`` field) form the alphabet. A
   unique phrase cannot be part of a common prefix, so it only acts as a separator.
2. Sort all suffixes of the hash sequence with the difference-cover algorithm (``difference_cover``).
3. Compare adjacent suffixes. A common prefix at least one window long is a duplicate.
4. At either edge of a common prefix, the duplicate may extend into phrases that differ. Only these
   edge windows are compared individually, which makes the result byte-exact.

Phrases and windows are considered equal if their hashes match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from hireloom.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    mix64,
    slice_by_size,
    merge_spans,
)
from hireloom.llm.corpus import (
    let,
    add_row_ids,
    compute_num_tasks,
    unpack_docs,
    to_utf8_bytes,
)
from hireloom.llm.difference_cover import (
    POSITION_BITS,
    POSITION_MASK,
    SYMBOL_DTYPE,
    scatter_by_position,
    rank_suffixes,
)
from hireloom.llm.parcels import (
    RoutedRecords,
    BucketedRecords,
    to_record_batch,
    shuffle_and_apply,
    shuffle_and_apply_as_rows,
    pack_records,
    dtype_to_schema,
)
from hireloom.llm.phrases import (
    PHRASE_DTYPE,
    PhraseSplitter,
    digests,
    get_phrase_lengths,
)
from hireloom.session import changed_settings
from hireloom.storage.scratch import materialize, spooled

_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts and packed records make large rows, so keep batches small to limit memory use.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# A duplicate byte range if ``certain``, otherwise a range of candidate window start offsets.
_SPAN_DTYPE = np.dtype(
    [("start", "i4"), ("end", "i4"), ("certain", "?"), ("row", "i8")]
)
_WINDOW_DTYPE = np.dtype(
    [("name", "i8"), ("start", "i4"), ("repeated", "?"), ("row", "i8")]
)
_EXTENT_DTYPE = np.dtype([("size", "i8"), ("depth", "i8")])
_PASSTHROUGH_FIELDS = ("row", "start", "lead", "lead_name", "needed", "skipped")
_SUFFIX_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("rank", pa.int64()),
        ("prefix", pa.list_(pa.int64())),
        *map(dtype_to_schema(PHRASE_DTYPE).field, _PASSTHROUGH_FIELDS),
    ]
)

# (routing hashes, records), where the routing hash is a second hash of each record's content.
_RoutedRecords = tuple[np.ndarray, np.ndarray]


def remove_repeated_strings(
    docs: DataFrame, window: int = 200, task_records: int = 500_000
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including the first, within and across documents. They may overlap
    but never cross a document boundary. ``task_records`` is the approximate number of phrases or
    windows per task, each using about 300 bytes of memory. Adds the following columns:

    - ``removed_spans``: the maximal removed ranges, as end-exclusive UTF-8 byte offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: ``kept_bytes`` as a string, with U+FFFD where a removal split a character.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Repeated rows count
    as duplicates regardless of their ids. Existing columns with the above names are overwritten.
    """
    if window < 2:
        raise ValueError("window must be at least 2 bytes")
    indexed_docs = add_row_ids(docs)
    splitter = PhraseSplitter(window)
    texts = indexed_docs.select("row", to_utf8_bytes("doc.text").alias("text")).where(
        F.length("text") >= window
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_blocks = compute_num_tasks(
        docs.sparkSession, total_bytes / splitter.mean_phrase_bytes, task_records
    )
    with changed_settings(docs.sparkSession, _SPARK_CONF):
        matches = _search(texts, splitter, num_blocks, task_records // 2)
        spans = _verify_edge_windows(texts, matches, window, num_blocks, task_records)

    removed_spans = coalesce("spans", array().cast(spans.schema["spans"].dataType))
    docs_with_spans = indexed_docs.join(spans, "row", "left").withColumn(
        "spans", removed_spans
    )
    return unpack_docs(
        docs_with_spans.withColumn(
            "kept", let(to_utf8_bytes("doc.text"), partial(_remove_spans, col("spans")))
        ),
        removed_spans=col("spans"),
        kept_bytes=col("kept").cast("binary"),
        kept_text=make_valid_utf8("kept"),
    )


def _search(
    texts: DataFrame, cutter: PhraseSplitter, blocks: int, range_size: int
) -> BucketedRecords:
    """Build the suffix array and materialize the certain and candidate duplicate spans."""
    window = cutter.window
    with ExitStack() as stack:

        def spool(records: BucketedRecords) -> BucketedRecords:
            return BucketedRecords(
                stack.enter_context(spooled(records.rows)), records.dtype
            )

        repeated = _filter_repeated(
            texts, PHRASE_DTYPE, partial(_split_into_phrases, cutter), blocks, blocks
        )
        phrases = spool(
            shuffle_and_apply([repeated], blocks, PHRASE_DTYPE, _build_phrase_sequence)
        )
        symbols = spool(
            phrases.each(
                SYMBOL_DTYPE, lambda block, sequence: (block, sequence["name"])
            )
        )
        extents = symbols.each(
            _EXTENT_DTYPE, partial(_compute_block_extent, window)
        ).collect()
        size = int(extents["size"].sum())
        depth = int(extents["depth"].max(initial=1))

        ranks = rank_suffixes(symbols, size, depth, range_size, spool)
        suffixes = shuffle_and_apply_as_rows(
            [phrases, ranks],
            blocks,
            _SUFFIX_SCHEMA,
            partial(_emit_suffix_batches, window),
        )
        num_tasks = compute_num_tasks(texts.sparkSession, size, range_size)
        partitioned = suffixes.repartitionById(num_tasks, "bucket")
        spans = pack_records(
            partitioned,
            _SPAN_DTYPE,
            partial(_compare_adjacent_suffixes, window, blocks),
        )
        return BucketedRecords(
            materialize(
                shuffle_and_apply([spans], blocks, _SPAN_DTYPE, _merge_block_spans).rows
            ),
            _SPAN_DTYPE,
        )


def _verify_edge_windows(
    texts: DataFrame,
    found: BucketedRecords,
    window: int,
    blocks: int,
    task_records: int,
) -> DataFrame:
    """Verify the candidate windows and materialize the ``spans`` to remove from each ``row``."""
    candidates = _collect_spans(found.unpack().where("NOT certain"))
    with spooled(_extract_excerpts(texts, candidates, window)) as excerpts:
        num_windows = excerpts.agg(F.sum(F.length("text") - window + 1)).first()[0] or 0
        num_buckets = compute_num_tasks(texts.sparkSession, num_windows, task_records)
        confirmed = _filter_repeated(
            excerpts, _WINDOW_DTYPE, partial(_iter_windows, window), num_buckets, blocks
        )
        finalize = partial(_finalize_spans, window)
        spans = shuffle_and_apply_as_rows(
            [found, confirmed], blocks, dtype_to_schema(_SPAN_DTYPE), finalize
        )
        return materialize(_collect_spans(spans))


def _filter_repeated(
    df: DataFrame,
    dtype: np.dtype,
    make_records: Callable[[pa.RecordBatch], Iterable[_RoutedRecords]],
    num_buckets: int,
    blocks: int,
) -> BucketedRecords:
    """Keep the records from ``make_records`` whose hash is not unique, routed to their row's block.

    Each batch sends one record per hash to that hash's bucket. The rest are already known to be
    duplicates and are salted across buckets, so a hot key does not cause skew.
    """

    def route_with_salt(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedRecords]:
        for route_hashes, records in _batch_records(
            dtype, (chunk for batch in batches for chunk in make_records(batch))
        ):
            groups = np.unique_all(records["name"])
            records["repeated"] = groups.counts[groups.inverse_indices] > 1
            salt = mix64(
                np.arange(len(records)) - groups.indices[groups.inverse_indices]
            )
            yield (route_hashes.view(np.uint64) ^ salt) % num_buckets, records

    def keep_duplicates(_: int, records: np.ndarray) -> RoutedRecords:
        _, group_ids, counts = np.unique(
            records["name"], return_inverse=True, return_counts=True
        )
        repeated = records.compress(records["repeated"] | (counts[group_ids] > 1))
        return mix64(repeated["row"]) % blocks, repeated

    return shuffle_and_apply(
        [pack_records(df, dtype, route_with_salt)], num_buckets, dtype, keep_duplicates
    )


def _batch_records(
    dtype: np.dtype, chunks: Iterable[_RoutedRecords], limit: int = 1 << 23
) -> Iterator[_RoutedRecords]:
    """Concatenate chunks of records into batches of about ``limit`` bytes."""
    hash_buffer = bytearray()
    record_buffer = bytearray()
    for route_hashes, records in chunks:
        hash_buffer += route_hashes.tobytes()
        record_buffer += records.tobytes()
        if len(record_buffer) >= limit:
            yield np.frombuffer(hash_buffer, np.int64), np.frombuffer(
                record_buffer, dtype
            )
            hash_buffer = bytearray()
            record_buffer = bytearray()
    yield np.frombuffer(hash_buffer, np.int64), np.frombuffer(record_buffer, dtype)


def _split_into_phrases(
    cutter: PhraseSplitter, batch: pa.RecordBatch
) -> Iterator[_RoutedRecords]:
    return (
        cutter.cut(row.as_py(), text.as_py())
        for row, text in zip(batch["row"], batch["text"])
    )


def _build_phrase_sequence(block: int, phrases: np.ndarray) -> RoutedRecords:
    """Return a block's zero-terminated runs of consecutive phrases that can contain a duplicate."""
    phrases = phrases.take(np.lexsort((phrases["start"], phrases["row"])))
    ends = phrases["start"] + get_phrase_lengths(phrases["name"]) + phrases["skipped"]
    is_contiguous = (phrases["row"][1:] == phrases["row"][:-1]) & (
        phrases["start"][1:] == ends[:-1]
    )
    is_last = np.append(~is_contiguous, True)
    run_ids = np.cumsum(is_last) - is_last
    long_enough = ends[is_last][run_ids] - phrases["start"] >= phrases["needed"]
    keep_mask = np.bincount(run_ids, long_enough)[run_ids] > 0
    sentinel_positions = np.flatnonzero(is_last[keep_mask]) + 1
    return block, np.insert(
        phrases.compress(keep_mask), sentinel_positions, np.zeros((), PHRASE_DTYPE)
    )


def _compute_prefix_sizes(window: int, names: np.ndarray) -> np.ndarray:
    """Count the phrases each suffix needs to cover a window, capped at the end of its run."""
    index = np.arange(len(names))
    sentinel_positions = np.flatnonzero(names == 0)
    offsets = np.cumulative_sum(get_phrase_lengths(names), include_initial=True)
    window_ends = np.searchsorted(offsets, offsets[:-1] + window)
    return (
        np.minimum(
            window_ends, sentinel_positions[np.searchsorted(sentinel_positions, index)]
        )
        - index
    )


def _compute_block_extent(window: int, block: int, names: np.ndarray) -> RoutedRecords:
    return block, np.array(
        [(len(names), _compute_prefix_sizes(window, names).max())], _EXTENT_DTYPE
    )


def _emit_suffix_batches(
    window: int, _: int, phrases: np.ndarray, ranked: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix with its prefix, bucketed by suffix array range.

    The first suffix of a range is also sent to the previous range, so boundary pairs are compared.
    """
    ranks = scatter_by_position(ranked)
    sizes = _compute_prefix_sizes(window, phrases["name"])
    range_ids = ranks >> POSITION_BITS
    range_starts = np.flatnonzero((ranks & POSITION_MASK == 0) & (range_ids > 0))
    indices = np.append(np.arange(len(ranks)), range_starts)
    buckets = np.append(range_ids, range_ids[range_starts] - 1)
    for batch_slice in slice_by_size(sizes[indices] + 1, 1 << 19):
        batch_indices = indices[batch_slice]
        prefixes = pa.ListArray.from_arrays(
            np.cumulative_sum(sizes[batch_indices], include_initial=True),
            phrases["name"][concat_ranges(batch_indices, sizes[batch_indices])],
        )
        columns = [
            buckets[batch_slice],
            ranks[batch_indices],
            prefixes,
            *(phrases[n][batch_indices] for n in _PASSTHROUGH_FIELDS),
        ]
        yield pa.record_batch(columns, schema=_SUFFIX_SCHEMA)


def _compare_adjacent_suffixes(
    window: int, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[RoutedRecords]:
    """Yield certain and candidate spans from the longest common prefixes (LCP) in one suffix range.

    Adjacent suffixes with the same lead and an LCP of at least one window share all their windows.
    Other adjacent suffixes with a long enough LCP are candidates. Only such pairs lie between two
    suffixes that share a window, so each of the two is either certain, or a candidate along with
    another occurrence of that window.
    """
    suffixes = pa.Table.from_batches(
        (b.cast(_SUFFIX_SCHEMA) for b in batches), _SUFFIX_SCHEMA
    )
    if len(suffixes) < 2:
        return
    suffixes = suffixes.sort_by("rank")
    row, start, lead, lead_name, needed, skipped = (
        suffixes[n].to_numpy() for n in _PASSTHROUGH_FIELDS
    )
    lcp = _common_prefix_bytes(suffixes["prefix"].combine_chunks())
    is_full_match = (lcp >= window) & (lead_name[1:] == lead_name[:-1])

    def max_neighbor_lcp(pair_mask: np.ndarray) -> np.ndarray:
        padded = np.pad(np.where(pair_mask, lcp, 0), 1)
        return np.maximum(padded[1:], padded[:-1])

    full_lcp = max_neighbor_lcp(is_full_match)
    partial_lcp = max_neighbor_lcp(~is_full_match)
    certain = _merge_duplicate_spans(
        row, start - lead, start + full_lcp + skipped, True
    )[full_lcp > 0]
    candidates = _merge_duplicate_spans(row, start - lead, start + 1, False)[
        partial_lcp >= np.maximum(needed, 1)
    ]
    for spans in (certain, candidates):
        yield mix64(spans["row"]) % blocks, spans


def _common_prefix_bytes(prefixes: pa.ListArray) -> np.ndarray:
    """Return the byte length of the leading phrases that each prefix shares with the next."""
    symbols = prefixes.values.to_numpy()
    offsets = prefixes.offsets.to_numpy()
    sizes = np.diff(offsets)
    min_sizes = np.minimum(sizes[1:], sizes[:-1])
    lcp = np.zeros(len(min_sizes), np.int64)
    pairs = np.arange(len(min_sizes))
    for step in range(min_sizes.max()):
        pairs = pairs[min_sizes[pairs] > step]
        pairs = pairs[
            symbols[offsets[pairs] + step] == symbols[offsets[pairs + 1] + step]
        ]
        lcp[pairs] += get_phrase_lengths(symbols[offsets[pairs] + step])
    return lcp


def _extract_excerpts(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the ``row``, ``start`` and ``text`` covering the windows of each candidate span."""

    def slice_excerpts(text: Column) -> Column:
        def build_excerpt(span: Column) -> Column:
            length = span["end"] - span["start"] + window - 1
            excerpt = substring(text, span["start"] + 1, length)
            return struct(span["start"].alias("start"), excerpt.alias("text"))

        return transform("spans", build_excerpt)

    return texts.join(candidates, "row").select(
        "row", inline(let(col("text"), slice_excerpts))
    )


def _iter_windows(
    window: int, excerpts: pa.RecordBatch, limit: int = 1 << 16
) -> Iterator[_RoutedRecords]:
    """Hash every sliding window of the excerpts, yielding at most ``limit`` at a time."""
    data, offsets = flatten_bytes(excerpts["text"])
    buffer = data.tobytes()
    counts = np.diff(offsets) - window + 1
    window_offsets = np.cumulative_sum(counts, include_initial=True)
    for batch_start in range(0, window_offsets[-1], limit):
        window_ids = np.arange(
            batch_start, min(batch_start + limit, window_offsets[-1])
        )
        excerpt_ids = np.searchsorted(window_offsets, window_ids, "right") - 1
        local_offsets = window_ids - window_offsets[excerpt_ids]
        starts = offsets[excerpt_ids] + local_offsets
        windows = np.zeros(len(window_ids), _WINDOW_DTYPE)
        windows["name"], route_hashes = digests(buffer, starts, starts + window)
        windows["start"] = excerpts["start"].to_numpy()[excerpt_ids] + local_offsets
        windows["row"] = excerpts["row"].to_numpy()[excerpt_ids]
        yield route_hashes, windows


def _merge_block_spans(block: int, spans: np.ndarray) -> RoutedRecords:
    merged = [
        _merge_row_spans(spans[spans["certain"] == certain], certain)
        for certain in (True, False)
    ]
    return block, np.concatenate(merged)


def _finalize_spans(
    window: int, _: int, found: np.ndarray, confirmed: np.ndarray
) -> list[pa.RecordBatch]:
    windows = _merge_duplicate_spans(
        confirmed["row"], confirmed["start"], confirmed["start"] + window, True
    )
    return [
        to_record_batch(
            _merge_row_spans(np.concatenate([found[found["certain"]], windows]), True)
        )
    ]


def _merge_row_spans(spans: np.ndarray, certain: bool) -> np.ndarray:
    """Merge overlapping spans within each row."""
    rows, row_indices = np.unique(spans["row"], return_inverse=True)
    starts, ends = merge_spans(
        row_indices << 32 | spans["start"], row_indices << 32 | spans["end"]
    )
    return _merge_duplicate_spans(
        rows[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, certain
    )


def _merge_duplicate_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, certain: bool
) -> np.ndarray:
    spans = np.empty(len(rows), _SPAN_DTYPE)
    spans["row"], spans["start"], spans["end"], spans["certain"] = (
        rows,
        starts,
        ends,
        certain,
    )
    return spans


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each row's spans into a sorted array, whose size is bounded by the text length."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("row").agg(sorted_spans.alias("spans"))


def _remove_spans(spans: Column, text: Column) -> Column:
    """Remove the sorted ``spans`` from ``text``. The resulting string may not be valid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")
