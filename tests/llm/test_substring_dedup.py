import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from hireloom.llm import difference_cover
from hireloom.llm.difference_cover import POSITION_BITS, SYMBOL_DTYPE, rank_suffixes
from hireloom.llm.parcels import BucketedRecords
from hireloom.llm.phrases import PhraseSplitter
from hireloom.llm.reports import repeated_strings_report
from hireloom.llm.substring_dedup import remove_repeated_strings
from hireloom.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    table,
)


def dedup_by_brute_force(
    texts, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[s : s + window]) for s in range(len(t) - window + 1)] for t in encoded
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    results = []
    for text, hashes in zip(encoded, window_hashes):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def make_overlapping_texts(window: int, seed: int) -> list[str]:
    """Generate texts from roughly window-sized shared substrings, short-period runs and noise."""
    rng = random.Random(seed)
    base_text = generate_text(3 * window, seed, "es")

    def generate_fragment() -> str:
        start = rng.randrange(len(base_text))
        length = rng.randint(window // 2, 2 * window)
        pattern = rng.choice(
            ["a", "ab", "é-", "aaaaaaaaaaaab", base_text[: window // 4 + 1]]
        )
        run = (pattern * 9 * window)[: rng.randint(1, 9 * window)]
        noise = "".join(
            chr(rng.randrange(33, 1000)) for _ in range(rng.randint(0, window))
        )
        return rng.choices([base_text[start : start + length], run, noise], [6, 1, 4])[
            0
        ]

    return [
        "".join(generate_fragment() for _ in range(rng.randint(0, 6)))
        for _ in range(60)
    ]


@pytest.mark.parametrize("window", [2, 12, 200])
def test_dedup_matches_brute_force(spark, window):
    shared_text = generate_text(300, 9).replace(" ", "_")
    boundary_cases = [
        delim + shared_text[n * 250 :][: window + n - 1] + delim
        for n in range(3)
        for delim in "<>"
    ]
    texts = [
        *make_overlapping_texts(window, 1),
        *make_overlapping_texts(window, 2),
        *boundary_cases,
        "z" * window,
        "y" * (window + 1),
    ]
    rows = collect_by_doc_id(remove_repeated_strings(corpus(spark, texts), window))
    for doc_id, (spans, kept_bytes) in enumerate(dedup_by_brute_force(texts, window)):
        assert [tuple(span) for span in rows[doc_id].removed_spans] == spans
        assert rows[doc_id].kept_bytes == kept_bytes
        assert rows[doc_id].kept_text == kept_bytes.decode(errors="replace")


def test_handles_duplicate_rows_and_very_long_texts(spark):
    long_text = generate_text(150_000, 5)
    rows = [
        *EDGE_CASE_ROWS,
        (7, long_text),
        (8, long_text[65_000:66_000]),
        (9, f"start{'-' * 1_000_000}end"),
    ]
    expected = dedup_by_brute_force([row[1] for row in rows], 200)
    result = remove_repeated_strings(table(spark, rows)).collect()
    assert Counter((row.text, row.kept_bytes) for row in result) == Counter(
        (row[1], kept_bytes) for row, (_, kept_bytes) in zip(rows, expected)
    )
    assert [row.kept_text for row in result if row.doc_id == 9] == ["startend"]


def test_long_run_splits_into_few_phrases():
    assert len(PhraseSplitter(200).cut(0, b"-" * 100_000)[1]) < 1000


def check_suffix_ranges(spark, depth: int, range_size: int) -> Counter:
    """Assert that the suffixes of test blocks are ranked in order and return each range's size."""
    rng = random.Random(0)
    blocks = [[rng.randint(1, 2) for _ in range(size)] for size in (1, 2, 3, 400, 601)]
    blocks.append([1] * 900)
    rows = [
        (block_id, np.array(block, SYMBOL_DTYPE).tobytes())
        for block_id, block in enumerate(blocks)
    ]
    symbols = BucketedRecords(
        spark.createDataFrame(rows, "bucket int, records binary"), SYMBOL_DTYPE
    )
    n_symbols = sum(map(len, blocks))

    def materialize_records(bucketed: BucketedRecords) -> BucketedRecords:
        return BucketedRecords(materialize(bucketed.rows), bucketed.dtype)

    ranks = rank_suffixes(symbols, n_symbols, depth, range_size, materialize_records)
    ranked_prefixes = sorted(
        (int(rank), blocks[block_id][position : position + depth])
        for block_id, records in ranks.rows.collect()
        for position, rank in np.frombuffer(records, ranks.dtype)
    )
    assert len({rank for rank, _ in ranked_prefixes}) == n_symbols
    assert [prefix for _, prefix in ranked_prefixes] == sorted(
        prefix for _, prefix in ranked_prefixes
    )
    return Counter(rank >> POSITION_BITS for rank, _ in ranked_prefixes)


def test_suffixes_are_sorted_and_ties_are_spread_across_ranges(spark):
    range_sizes = check_suffix_ranges(spark, depth=27, range_size=160)
    assert len(range_sizes) == 12 and max(range_sizes.values()) < 1.5 * 160


def test_sample_size_is_bounded_with_many_small_ranges(spark, monkeypatch):
    sample_sizes = []
    original_collect = BucketedRecords.collect

    def collect_and_record_size(bucketed: BucketedRecords) -> np.ndarray:
        sample_sizes.append(len(records := original_collect(bucketed)))
        return records

    monkeypatch.setattr(BucketedRecords, "collect", collect_and_record_size)
    monkeypatch.setattr(difference_cover, "MAX_DRAWN", 100)
    assert len(check_suffix_ranges(spark, depth=9, range_size=64)) > 20
    assert len(sample_sizes) == 4 and max(sample_sizes) < 130


def test_repeated_strings_report_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(repeated_strings_report(spark, sample_dir))
    for doc, (spans, kept_bytes) in zip(
        sample_docs, dedup_by_brute_force([d["text"] for d in sample_docs], 200)
    ):
        size = len(doc["text"].encode())
        expected = (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        assert tuple(rows[doc["doc_id"]]) == expected
