import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import jaccard_join, parity_sketch
from hireloom.llm.jaccard_join import link_similar
from hireloom.llm.parity_sketch import Sketcher
from hireloom.llm.reports import similarity_report
from hireloom.llm.reports_sql import SIMILAR_DOCUMENTS
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    table,
    split_words,
)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def assert_matches_brute_force(spark, texts, width, percent, **options) -> int:
    sets, roots = [shingle_set(text, width) for text in texts], list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if (
            roots[a] != roots[b]
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    rows = collect_by_doc_id(
        link_similar(corpus(spark, texts), width, percent, **options).drop("text")
    )
    actual = [
        (row.n_shingles, row.component_id, row.is_first)
        for _, row in sorted(rows.items())
    ]
    assert actual == [(len(sets[n]), root, n == root) for n, root in enumerate(roots)]
    return len(set(roots))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"edit{rng.random()}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_chains(count: int) -> list[str]:
    """Generate chains of near-duplicates by applying small edits to earlier texts."""
    rng = random.Random(count)
    texts = [
        generate_text(n_words, n_words) for n_words in (8, 12, 19, 27, 40, 58, 90, 130)
    ]
    while len(texts) < count:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(3), rng))
    return texts


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their shingle sets."""
    counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(sketcher, pairs, sets):
        counts.append(pairs.count())
        return original_verify(sketcher, pairs, sets)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 400), st.integers(0, 30), st.integers(1, 30), st.integers(30, 99))
def test_sketches_bound_set_difference_and_similar_sets_share_segments(
    common, left_only, right_only, percent
):
    hashes = np.random.default_rng(common).integers(
        2**64, size=left_only + common + right_only, dtype="u8"
    )
    sets = (hashes[: left_only + common], hashes[left_only:])
    sketcher = Sketcher(3, percent)
    is_similar = 100 * common >= percent * len(hashes)
    assert (
        sketcher.slack(sum(map(len, sets)), left_only + right_only) >= 0
    ) == is_similar
    if is_similar:
        band = max(
            set.intersection(*(set(sketcher.bands(len(shingles))) for shingles in sets))
        )
        diff_bits = np.bitwise_xor(
            *(sketcher.folded_bits(shingles, band) for shingles in sets)
        )
        assert np.bitwise_count(diff_bits.view("u8")).sum() <= left_only + right_only
        matching_segments = np.equal(
            *(sketcher.segment_keys(shingles, band) for shingles in sets)
        ).sum()
        assert all(
            matching_segments > sketcher.spare_segments(len(shingles), band)
            for shingles in sets
        )


def test_shingles_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(500, 1).encode()
    sketcher = Sketcher(3, 90)
    expected = sketcher.shingles(text).tolist()
    monkeypatch.setattr(parity_sketch, "_STRETCH_BYTES", 5)
    assert sketcher.shingles(text).tolist() == expected


@pytest.mark.parametrize(
    "width, percent, tile_rows", [(3, 90, 7), (5, 80, 2048), (1, 95, 3)]
)
def test_near_duplicate_chains_match_brute_force(spark, width, percent, tile_rows):
    texts = make_near_duplicate_chains(300)
    assert (
        8
        < assert_matches_brute_force(spark, texts, width, percent, tile_rows=tile_rows)
        < 200
    )


def test_handles_threshold_boundary_casing_and_short_blank_or_long_texts(spark):
    words = [f"w{n}" for n in range(13)]
    long_text = generate_text(150_000, 1)
    texts = [" ".join(words[:n]) for n in (11, 12, 10)]
    texts += [
        None,
        "",
        " \n",
        "",
        "a b",
        "A\tB",
        "b a",
        "a",
        "É",
        "é",
        "a b a b a",
        "b a b a",
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1500, random.Random(1)),
        long_text[: len(long_text) * 8 // 10],
    ]
    assert assert_matches_brute_force(spark, texts, 3, 90) == len(texts) - 4


def test_uninformative_sketches_cause_no_false_negatives(
    spark, monkeypatch, verified_pairs
):
    monkeypatch.setattr(Sketcher, "folded_bits", lambda *_: np.zeros(1, np.int64))
    assert_matches_brute_force(
        spark, make_near_duplicate_chains(200), 3, 90, tile_rows=20
    )
    assert len(verified_pairs) == 3


def test_many_near_duplicates_and_shared_passage_need_few_verifications(
    spark, verified_pairs
):
    rng = random.Random(2)
    base_text = generate_text(200, 1)
    passage = generate_text(150, 2)
    texts = [apply_random_edits(base_text, rng.randrange(5), rng) for _ in range(400)]
    texts += [f"{passage} {generate_text(60, 10 + n)}" for n in range(300)]
    assert_matches_brute_force(spark, texts, 3, 90)
    assert sum(verified_pairs) < 2 * len(texts)


def test_duplicate_and_null_ids_do_not_create_links(spark):
    rows = link_similar(table(spark, EDGE_CASE_ROWS)).collect()
    assert all(row.component_id == row.doc_id for row in rows)
    assert sum(row.is_first for row in rows) == len(EDGE_CASE_ROWS) - 1


def test_report_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        similarity_report(spark, sample_dir), run_sql(SIMILAR_DOCUMENTS, sample_dir)
    )
