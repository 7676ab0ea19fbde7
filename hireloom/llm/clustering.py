"""Exact k-means over integer vectors, using distance bounds to skip most distance computations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, sha2, size

from hireloom.llm.shallot import Bounds, ShallotSearch
from hireloom.llm.vectors import to_padded_matrix, quantize_embeddings
from hireloom.storage.scratch import materialize, spooled

# These bounds are valid for any vector, and force a nearest-centroid search on the first pass.
_INITIAL_BOUNDS = (
    "0 AS cluster",
    "1 AS second",
    "double('inf') AS upper",
    "0D AS lower",
    "0L AS compared",
)
_MEMBER_SCHEMA = "vec_id long, cluster int, distance long, compared long"


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, one per row, and the cluster assignments in ``members``.

    ``members`` has ``vec_id``, the zero-based ``cluster``, the squared ``distance`` to its centroid,
    and ``compared``, the number of distances computed for the vector across all iterations.
    """

    centroids: np.ndarray
    members: DataFrame

    def inertias(self) -> list[int]:
        """Return the sum of squared distances for each cluster."""
        sums = dict(self.members.groupBy("cluster").sum("distance").collect())
        return [sums.get(cluster, 0) for cluster in range(len(self.centroids))]


def cluster_embeddings(
    df: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int,
    scale: int = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id``, quantizing each component x to floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid (lowest index on ties) and updates each
    non-empty cluster's centroid to the floor of its mean. A final assignment follows the last
    iteration. The result is exact and does not depend on the partitioning.

    Vectors are never shuffled, so uneven cluster sizes do not cause skew. Each iteration writes the
    vectors and their bounds to the shared directory, and only ``clusters * dimensions`` sums are
    collected to the driver.

    A row is skipped if its embedding is null, has a length other than ``dimensions``, or has a null
    or non-finite component. Duplicate rows are kept. Rows with a null id are clustered, but are
    chosen last as initial centroids. With fewer vectors than ``clusters`` there is one centroid per
    vector, so empty input has no centroids. Other columns are dropped. Vectors whose squared
    distances could overflow 64 bits raise an error.
    """
    if clusters < 1 or dimensions < 1 or rounds < 0:
        raise ValueError(
            "clusters and dimensions must be positive, and rounds not negative"
        )
    vectors_df = quantize_embeddings(df.where(size("embedding") == dimensions), scale)
    prev_centroids = centroids = _init_centroids(vectors_df, clusters, seed).reshape(
        -1, dimensions
    )
    state_df = vectors_df.selectExpr("*", *_INITIAL_BOUNDS)
    with ExitStack() as stack:
        for _ in range(rounds):
            assigned_df = state_df.mapInArrow(
                partial(_reassign_clusters, centroids, prev_centroids), state_df.schema
            )
            with stack.pop_all():
                state_df = stack.enter_context(spooled(assigned_df))
            prev_centroids, centroids = centroids, _update_centroids(
                state_df, centroids
            )
            if np.array_equal(prev_centroids, centroids):
                break
        members_df = materialize(
            state_df.mapInArrow(
                partial(_compute_member_distances, centroids, prev_centroids),
                _MEMBER_SCHEMA,
            )
        )
    return ClusteringResult(centroids, members_df)


def _init_centroids(vectors_df: DataFrame, clusters: int, seed: int) -> np.ndarray:
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    ordered_df = vectors_df.withColumn("lot", seeded_hash).orderBy(
        asc_nulls_last("lot"), "vector"
    )
    return np.array([row.vector for row in ordered_df.take(clusters)], np.int64)


def _update_centroids(assigned_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the floor of each cluster's mean. An empty cluster keeps its current centroid."""
    components_df = assigned_df.selectExpr(
        "cluster", "posexplode(vector) AS (axis, component)"
    )
    sums = (
        components_df.groupBy("cluster", "axis")
        .agg(F.sum("component"), F.count("*"))
        .toArrow()
    )
    cluster, axis, total, count = (column.to_numpy() for column in sums.columns)
    means = centroids.copy()
    means[cluster, axis] = total // count
    return means


def _reassign_clusters(
    centroids: np.ndarray, before: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    search = None
    for batch in batches:
        search = search or ShallotSearch(centroids, before)
        bounds = Bounds(
            *(batch[field.name].to_numpy().copy() for field in fields(Bounds))
        )
        search.reassign(to_padded_matrix(batch["vector"], centroids.shape[1]), bounds)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"]} | vars(bounds)
        )


def _compute_member_distances(
    centroids: np.ndarray, before: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _reassign_clusters(centroids, before, batches):
        residuals = (
            to_padded_matrix(batch["vector"], centroids.shape[1])
            - centroids[batch["cluster"]]
        )
        members = batch.select(["vec_id", "cluster", "compared"])
        yield members.add_column(
            2, "distance", pa.array(np.square(residuals).sum(axis=1))
        )
