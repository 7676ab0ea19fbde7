from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hireloom.llm.clustering import cluster_embeddings
from hireloom.llm.reports import cluster_report
from hireloom.llm.reports_sql import CLUSTER_MEMBERS
from hireloom.llm.shallot import Bounds, ShallotSearch
from tests.compare import assert_same_rows, run_sql
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    quantize_embedding,
    make_blobs,
    embeddings,
)


def reference_k_means(rows, clusters, dimensions, rounds, scale=64):
    valid_rows = [
        (id, v)
        for id, x, _ in rows
        if len(v := quantize_embedding(x, scale) or ()) == dimensions
    ]
    shuffled = sorted(
        valid_rows,
        key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).digest(), r[1]),
    )
    centroids = [vector for _, vector in shuffled[:clusters]]

    def find_nearest_centroid(vector):
        sq_distances = (
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (sq_distance, cluster) for cluster, sq_distance in enumerate(sq_distances)
        )[::-1]

    for _ in range(rounds):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in valid_rows]
        for cluster in set(assignments):
            members = [
                vector
                for (_, vector), assigned in zip(valid_rows, assignments)
                if assigned == cluster
            ]
            centroids[cluster] = [
                sum(coords) // len(members) for coords in zip(*members)
            ]
    return centroids, Counter(
        (id, *find_nearest_centroid(vector)) for id, vector in valid_rows
    )


def assert_matches_reference(df, rows, *args):
    result = cluster_embeddings(df, *args)
    members = Counter(map(tuple, result.members.drop("compared").collect()))
    assert (result.centroids.tolist(), members) == reference_k_means(rows, *args)
    return result


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 7), st.integers(1, 3), st.sampled_from([2, 9, 2**28]))
def test_search_finds_nearest_centroid_after_arbitrary_updates(
    data, clusters, dimensions, max_coord
):
    def draw_vectors(size: int, max_abs: int) -> np.ndarray:
        return data.draw(
            arrays(
                np.int64, (size, dimensions), elements=st.integers(-max_abs, max_abs)
            )
        )

    points = draw_vectors(20, max_coord)
    centroids = draw_vectors(clusters, max_coord)
    ones = np.ones(20, int)
    bounds = Bounds(0 * ones, ones.copy(), np.inf * ones, 0.0 * ones, 0 * ones)
    for max_shift in (0, 1, max_coord, 1, 0):
        prev_centroids = centroids
        centroids = centroids + draw_vectors(clusters, max_shift)
        ShallotSearch(centroids, prev_centroids).reassign(points, bounds)
        sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
        assert bounds.cluster.tolist() == sq_distances.argmin(axis=1).tolist()


def test_blobs_match_reference_with_few_distance_computations(spark):
    rows = make_blobs(1500, 30, 4, 0.05)
    result = assert_matches_reference(
        embeddings(spark, rows).repartition(5), rows, 40, 4, 4
    )
    assert result.members.agg(F.sum("compared")).first()[0] < 0.2 * 1500 * 40 * 5


def test_handles_ties_empty_clusters_and_duplicate_vectors(spark):
    rows = [
        *make_blobs(300, 3, 2, 0.5),
        *((id, [0.3, -0.3], 0) for id in range(300, 600)),
    ]
    result = assert_matches_reference(embeddings(spark, rows), rows, 16, 2, 3, 2)
    assert result.members.select("cluster").distinct().count() < 16


@pytest.mark.parametrize("clusters, rounds", [(1, 2), (3, 0), (50, 2)])
def test_handles_edge_case_rows_and_column_name_collisions(spark, clusters, rounds):
    extra_cols = [
        lit("extra").alias(name) for name in ("vector", "cluster", "lot", "distance")
    ]
    df = embeddings(spark, EDGE_CASE_VECTORS).select("*", *extra_cols)
    assert_matches_reference(df, EDGE_CASE_VECTORS, clusters, 2, rounds)


def test_large_magnitude_vectors_are_exact_or_raise_on_overflow(spark):
    rows = [
        (id, [x * 1e6 for x in vector], label)
        for id, vector, label in make_blobs(50, 4, 3, 0.1)
    ]
    assert_matches_reference(embeddings(spark, rows), rows, 4, 3, 1)
    with pytest.raises(PythonException, match="smaller scale"):
        cluster_embeddings(embeddings(spark, [(1, [1e30], 0)]), 1, 1, 1)


def test_empty_input_returns_no_rows(spark, tmp_path):
    embeddings(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    report_df = cluster_report(spark, str(tmp_path))
    assert (report_df.collect(), dict(report_df.dtypes)["centroid_sha256"]) == (
        [],
        "string",
    )


def test_report_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        cluster_report(spark, sample_dir), run_sql(CLUSTER_MEMBERS, sample_dir)
    )
