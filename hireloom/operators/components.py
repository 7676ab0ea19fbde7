"""Connected components, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
increases the edge count, a long chain converges in a roughly logarithmic number of steps, and a
node's neighbours are only ever aggregated, never collected into a list or joined pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hireloom.operators.joins import lookup, union_by_name
from hireloom.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` must have two columns of the same type, holding the endpoints of each edge.
    """
    endpoints = edges.toDF("a", "b").where("a <> b")
    active_edges = endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    active_edges = materialize(_contract_within_batches(active_edges))
    converged_dfs = []
    while not _find_unconverged_nodes(active_edges).isEmpty():
        # Remove converged components so that one long chain does not keep them all in the loop.
        flagged_edges = materialize(
            lookup(active_edges, _find_unconverged_roots(active_edges), ["root"])
        )
        converged_dfs.append(flagged_edges.where("open IS NULL").drop("open"))
        next_edges = _small_star(_large_star(flagged_edges.where("open").drop("open")))
        active_edges = materialize(_contract_within_batches(next_edges))
    return union_by_name([*converged_dfs, active_edges])


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("root", "explode(array(node, root)) AS end")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a root and also appear in another edge. A converged star has none."""
    is_unconverged = expr("bool_or(end <> root) AND count(*) > 1 AS tangled")
    return _explode_endpoints(edges).groupBy("end").agg(is_unconverged).where("tangled")


def _find_unconverged_roots(edges: DataFrame) -> DataFrame:
    unconverged_endpoints = lookup(
        _explode_endpoints(edges), _find_unconverged_nodes(edges), ["end"], "left_semi"
    )
    return unconverged_endpoints.selectExpr("root", "true AS open").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined_df = lookup(edges, min_neighbours, ["node"], "inner")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _contract_within_batches(edges: DataFrame) -> DataFrame:
    """Contract the edges of each Arrow batch into stars with union-find, saving shuffle rounds."""

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def find_root(parents: dict, node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = node = parents.get(parent, parent)
            return node

        for batch in batches:
            parents: dict = {}
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(
                    find_root(parents, endpoint) for endpoint in edge
                )
                if min_root != max_root:
                    parents[max_root] = min_root
            roots = [find_root(parents, node) for node in parents]
            yield pa.record_batch([list(parents), roots], schema=batch.schema)

    return edges.mapInArrow(contract_to_stars, edges.schema)
