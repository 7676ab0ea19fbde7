from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from hireloom.llm.mixing import SlotPlan, allocate_capped_targets, mix_sources, permute
from hireloom.llm.reports import mixture_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    generate_text,
    table,
    split_words,
)

# Four sources with 1,000, 100, 4,000 and 900 words.
ROWS = [
    (
        100 * source_index + n,
        f" {generate_text(n_words, 100 * source_index + n)}\n",
        "en",
        source,
    )
    for source_index, (source, n_docs, n_words) in enumerate(
        [("B", 20, 50), ("a", 10, 10), ("é", 40, 100), (None, 30, 30)]
    )
    for n in range(n_docs)
]


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(table(spark, ROWS), [5, 2, 1], block_words=64, shard_blocks=16)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permutations_are_one_to_one(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 1 << 40)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 10 or permutations[0] != permutations[1]


def test_excess_over_caps_is_redistributed():
    assert allocate_capped_targets(Fraction(100), [5, 2, 1, 0], [10, 50, 900, 900]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_targets(Fraction(100), [1, 1], [0, 30]) == [0, 30]


def test_shard_counts_have_sampling_variance_and_exact_totals():
    targets = np.array([50_000, 20_000, 10_003, 0])
    plan = SlotPlan(targets, targets, block_words=1, shard_blocks=800, seed=1)
    offsets, counts = map(np.array, zip(*map(plan.source_counts, range(plan.shards))))
    assert counts.sum(axis=0).tolist() == targets.tolist()
    assert counts.sum(axis=1).tolist() == [800] * 100 + [3]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert 10 < counts[:-1, 0].std() < 30


def test_sampled_word_counts_match_source_targets(spark, mixture):
    rows = mixture.usage().collect()
    sampled_counts = Counter()
    for row in rows:
        sampled_counts[row.source, row.source_size, round(row.target, 2)] += row.taken
    assert sampled_counts == {
        ("B", 1000, 2590.91): 2591,
        ("a", 100, 300): 300,
        ("é", 4000, 518.18): 518,
        (None, 900, 2590.91): 2591,
    }
    assert all(row.taken <= 3 * row.size for row in rows)

    shuffled_df = table(spark, ROWS[::-1]).repartition(3)
    shuffled_usage_df = mix_sources(
        shuffled_df, [5, 2, 1], block_words=64, shard_blocks=16
    ).usage()
    assert collect_by_doc_id(shuffled_usage_df) == {row.doc_id: row for row in rows}


def test_blocks_and_documents_match_reported_usage(mixture):
    texts = {row[0]: row[1] for row in ROWS}
    sampled_counts = Counter(
        {row.doc_id: row.taken for row in mixture.usage().collect()}
    )
    blocks = mixture.blocks().collect()
    block_word_counts = Counter()
    doc_word_counts = Counter()
    for piece in (piece for block in blocks for piece in block.pieces):
        assert (
            split_words(piece.text)
            == split_words(texts[piece.doc_id])[piece.start :][: piece.length]
        )
        block_word_counts[piece.doc_id] += piece.length
    for row in mixture.documents().collect():
        doc_word_counts[row.doc_id] += len(split_words(row.text))
        assert row.text == texts[row.doc_id] or split_words(row.text) != split_words(
            texts[row.doc_id]
        )

    assert block_word_counts == doc_word_counts == sampled_counts
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    length_counts = Counter(
        sum(piece.length for piece in block.pieces) for block in blocks
    )
    assert max(length_counts) == 64 and length_counts[64] == len(blocks) - 10


def test_each_slot_matches_its_block_of_source_word_stream(spark, mixture):
    sorted_rows = table(spark, ROWS).orderBy(xxhash64(lit(0), "doc_id")).collect()
    streams = [
        [
            (row.doc_id, w)
            for row in sorted_rows
            if row.source == source
            for w in split_words(row.text)
        ]
        for source in ("B", "a", "é", None)
    ]
    sizes = np.array(list(map(len, streams)))
    targets = np.array([2591, 300, 518, 2591])
    plan = SlotPlan(sizes, targets, block_words=64, shard_blocks=16, seed=0)
    shards = pa.record_batch({"shard": range(plan.shards)})
    slots = pa.Table.from_batches(list(plan.slots([shards]))).to_pylist()
    assert len({(s["source_no"], s["epoch"], s["block"]) for s in slots}) == len(slots)

    expected = {
        (s["shard"], s["slot"]): streams[s["source_no"]][64 * s["block"] :][
            : s["words"]
        ]
        for s in slots
    }
    assert expected == {
        (block.shard, block.slot): [
            (p.doc_id, w) for p in block.pieces for w in split_words(p.text)
        ]
        for block in mixture.blocks().collect()
    }


def test_handles_edge_case_rows_long_text_and_null_or_unweighted_sources(spark):
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (9, generate_text(300_000, 1), "en", "web")]
    )
    rows = mix_sources(docs_df, {"web": 1, None: 1}, share=0.5).usage().collect()
    assert all(row.size == len(split_words(row.text)) for row in rows)
    assert {row.taken for row in rows if row.source == "books" or not row.size} == {0}
    assert sum(row.taken for row in rows if row.source is None) == 180
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(r.size for r in rows) / 2, abs=1
    )


def test_report_meets_source_targets_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(mixture_report(spark, sample_dir))
    for source in {doc["source"] for doc in sample_docs}:
        source_rows = [
            rows[doc["doc_id"]] for doc in sample_docs if doc["source"] == source
        ]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )
    assert all(row.taken <= 3 * row.size for row in rows.values())
