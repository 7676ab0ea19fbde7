from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from hireloom.llm import zone_maps
from hireloom.llm.hard_negatives import compute_anchor_windows, mine_hard_negatives
from hireloom.llm.vectors import quantize_embeddings
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    quantize_embedding,
    make_blobs,
    embeddings,
)


def mine_by_brute_force(
    rows, anchor_modulus, positives=5, negatives=5, min_percent=80, scale=256, **_
):
    quantized_rows = [
        (id, quantize_embedding(embedding, scale), label)
        for id, embedding, label in rows
    ]
    quantized_rows, triplets = [
        row for row in quantized_rows if None not in row
    ], Counter()
    for i, (anchor_id, anchor_vector, anchor_label) in enumerate(quantized_rows):
        if anchor_id % anchor_modulus:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                id,
                label == anchor_label,
            )
            for id, vector, label in quantized_rows[:i] + quantized_rows[i + 1 :]
        )
        for pos_score, pos_id in [
            (-score, id) for score, id, same_label in ranked if same_label
        ][:positives]:
            candidates = [
                (-score, id) for score, id, same_label in ranked if not same_label
            ]
            hard_negatives = [
                row
                for row in candidates
                if min_percent * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            for rank, (score, id) in enumerate(hard_negatives[:negatives], 1):
                triplets[anchor_id, pos_id, rank, id, pos_score, score] += 1
    return triplets


def assert_matches_brute_force(df, rows, anchor_modulus, **options):
    triplets_df = mine_hard_negatives(
        df, col("vec_id") % anchor_modulus == 0, **options
    )
    expected = mine_by_brute_force(rows, anchor_modulus, **options)
    assert expected and Counter(map(tuple, triplets_df.collect())) == expected


def test_matches_brute_force_with_small_blocks_batches_and_pages(spark, monkeypatch):
    monkeypatch.setattr(zone_maps, "_ZONES_PER_TASK", 30)
    rows = make_blobs(1200, 12, 5, 0.08)
    options = {"block_rows": 12, "batch_anchors": 16, "task_blocks": 9}
    assert_matches_brute_force(embeddings(spark, rows), rows, 10, **options)


def test_handles_ties_negative_scores_and_duplicate_vectors(spark):
    rows = [
        *make_blobs(400, 5, 3, 0.5, 60),
        *((id, [0.6, -0.6, 0.9], id % 3) for id in range(400, 700)),
    ]
    options = {
        "positives": 4,
        "negatives": 2,
        "min_percent": 33,
        "scale": 2,
        "block_rows": 20,
    }
    assert_matches_brute_force(embeddings(spark, rows), rows, 7, **options)


@pytest.mark.parametrize("scale", [10**5, 10**9])
def test_scores_are_exact_beyond_float_precision(spark, scale):
    rows = make_blobs(150, 2, 3, 1e-4)
    assert_matches_brute_force(
        embeddings(spark, rows), rows, 10, scale=scale, block_rows=16
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    extra_cols = [
        lit("extra").alias(name) for name in ("vector", "is_anchor", "key", "rank")
    ]
    df = embeddings(spark, EDGE_CASE_VECTORS).select("*", *extra_cols)
    assert_matches_brute_force(df, EDGE_CASE_VECTORS, 1, block_rows=3)


@pytest.mark.parametrize("rows", [[], [(1, [0.5], 0)], [(0, [], 0), (1, [], 0)]])
def test_input_without_candidates_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(embeddings(spark, rows), col("vec_id") == 0).collect() == []
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(embeddings(spark, [(0, [1e30], 0)]), lit(True))


def test_zone_maps_prune_most_blocks_of_clustered_vectors(spark):
    extra_cols = col("label").cast("long"), (col("vec_id") % 50 == 0).alias("is_anchor")
    vectors_df = quantize_embeddings(
        embeddings(spark, make_blobs(4000, 20, 16, 0.02)), 256, *extra_cols
    )
    index = zone_maps.build_index(vectors_df, block_rows=40)
    windows_df = compute_anchor_windows(index, positives=5, batch_anchors=4)
    full_scan_reads = (
        windows_df.select("batch").distinct().count() * index.blocks.count()
    )
    assert (
        index.blocks_to_read(windows_df, same_label=True).count()
        < 0.5 * full_scan_reads
    )
