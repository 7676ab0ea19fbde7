"""Small embedding tables for tests."""

from __future__ import annotations

from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)

# Covers nulls in every column, non-finite values, mismatched dimensions, duplicate rows and ties.
EDGE_CASE_VECTORS = [
    (1, None, 0),
    (2, [], 1),
    (3, [0.5, None], 0),
    (4, [nan, 0.5], 0),
    (5, [0.5, -inf], 1),
    (6, [0.5], 0),
    (7, [0.5, 0.25, 1.0], 1),
    (8, [0.5, 0.25], None),
    *[(10, [0.5, 0.25], 0)] * 3,
    (10, [0.45, 0.25], 1),
    (11, [0.45, 0.25], 1),
    (None, [0.5, 0.2], 1),
    (None, [-0.5, 0.0], 0),
    (-(2**63), [0.5, 0.24], -1),
    (2**63 - 1, [0.0, -0.0], 2**31 - 1),
]


def embeddings(spark, rows):
    """Create an embeddings DataFrame from ``(vec_id, embedding, label)`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def make_blobs(
    size: int,
    num_clusters: int,
    dimensions: int,
    cluster_std: float,
    num_labels: int = 3,
) -> list[tuple]:
    """Generate rows in Gaussian clusters around random centroids, with random labels."""
    rng = np.random.default_rng(size)
    centroids = rng.uniform(-1, 1, (num_clusters, dimensions))[
        rng.integers(num_clusters, size=size)
    ]
    points = centroids + rng.normal(0, cluster_std, centroids.shape)
    return list(
        zip(range(size), points.tolist(), rng.integers(num_labels, size=size).tolist())
    )


def quantize_embedding(embedding: list | None, scale: int) -> list[int] | None:
    if embedding is None or not all(x is not None and isfinite(x) for x in embedding):
        return None
    return [floor(scale * x) for x in embedding]
