import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hireloom.llm.reports import near_duplicate_report
from hireloom.llm.simhash import find_close_pairs, find_near_duplicates, simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    table,
    split_words,
)


def plain_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    bit_counts = [column.count("1") for column in zip(*hashes)]
    return sum(
        1 << 63 - bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_groups(fingerprints: list[int]) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def test_near_duplicate_groups_match_brute_force(spark):
    words = generate_text(600, 1).split()
    versions = []
    for step in range(60):
        words[step * 7] = f"Edit{step}"
        versions.append((100 - step, " ".join(words)))
    rows = [
        *EDGE_CASE_ROWS,
        *versions,
        (5, "Two words"),
        (6, "two\nWORDS"),
        (7, generate_text(200_000, 2)),
    ]
    result = find_near_duplicates(table(spark, rows), bucket_limit=8).collect()

    fingerprints = [plain_simhash(row.text) for row in result]
    groups = reference_groups(fingerprints)
    assert [row.fingerprint for row in result] == [f"{fp:016x}" for fp in fingerprints]
    assert max(map(len, groups.values())) > 3
    for row, fp in zip(result, fingerprints):
        members = [
            other
            for other, other_fp in zip(result, fingerprints)
            if other_fp in groups[fp]
        ]
        min_doc_id = min(
            (other.doc_id for other in members if other.doc_id is not None),
            default=None,
        )
        assert row.component_id == min_doc_id
        assert [other.doc_id for other in members if other.is_first] == [min_doc_id]


def test_shingles_span_chunk_boundaries_in_long_text(spark):
    gap = " " * 300_000
    words = ["One", "two", "É" * 200_000, "four", "five", "six"]
    texts = [gap + gap.join(words[:count]) for count in range(len(words) + 1)]
    fingerprints = dict(
        corpus(spark, texts).select("doc_id", simhash("text")).collect()
    )
    assert [fingerprints[n] % 2**64 for n in range(len(texts))] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_close_pairs_in_oversized_buckets(spark, distance):
    rng = random.Random(distance)
    base_fp = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randint(0, 3)) for _ in range(400)]
    fingerprints = sorted(
        {base_fp ^ sum(1 << bit for bit in positions) for positions in bit_flips}
    )
    signed_rows = [
        (node, fp - (fp >> 63 << 64)) for node, fp in enumerate(fingerprints)
    ]

    pairs_df = find_close_pairs(
        spark.createDataFrame(signed_rows, "node long, bits long"), distance, 16
    )
    assert {tuple(pair) for pair in pairs_df.distinct().collect()} == {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }


def test_near_duplicate_report_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(near_duplicate_report(spark, sample_dir))
    fingerprints = {doc["doc_id"]: plain_simhash(doc["text"]) for doc in sample_docs}
    groups = reference_groups(list(fingerprints.values()))
    for doc_id, fp in fingerprints.items():
        min_doc_id = min(
            other_id
            for other_id, other_fp in fingerprints.items()
            if other_fp in groups[fp]
        )
        assert tuple(rows[doc_id]) == (doc_id, f"{fp:016x}", min_doc_id)
