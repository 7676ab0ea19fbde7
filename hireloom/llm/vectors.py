"""Quantize embeddings to integer vectors so that distances and inner products are exact."""

from __future__ import annotations

from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, transform


def quantize_embeddings(df: DataFrame, scale: int, *extra_columns: Column) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x).

    Rows are dropped if the embedding is null or has a null or non-finite component.
    """

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component.cast("double")) < inf, lit(False))

    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    return df.where(forall("embedding", is_finite)).select(
        col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        *extra_columns,
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack integer lists as the rows of a matrix, zero-padding each to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
