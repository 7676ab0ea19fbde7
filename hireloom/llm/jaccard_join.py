"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

Sets whose parity sketches match in a segment form a *bucket*, and every linked pair shares at least
one bucket. Buckets are never self-joined:

1. Each member is compared with the bucket's pivot, its most representative member. This resolves a
   group of near-duplicates with one comparison per member.
2. If a bucket still spans several connected components, the members outside the largest component
   are compared with all other members, tile by tile and using only their sketches. Each tile emits
   just enough candidate pairs to connect all members with similar sketches.
3. Where a candidate pair fails verification against the full sets, all remaining candidate pairs
   that span different components are verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from hireloom.llm.corpus import map_texts, add_row_ids, unpack_docs
from hireloom.llm.parity_sketch import Sketcher
from hireloom.llm.vectors import to_padded_matrix
from hireloom.operators.components import connected_components
from hireloom.operators.joins import lookup
from hireloom.storage.scratch import materialize

# Maximum number of 64-bit sketch words on one side of a tile, unless a single sketch is larger.
_TILE_WORDS = 1 << 19

_LONG_LIST_TYPE = pa.list_(pa.int64())
_SIGNATURE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(
            pa.struct(
                {"band": pa.int32(), "spare": pa.int32(), "keys": _LONG_LIST_TYPE}
            )
        ),
    }
)
_CONTENT_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "shingles": _LONG_LIST_TYPE,
        "sketches": pa.list_(pa.struct({"band": pa.int32(), "bits": _LONG_LIST_TYPE})),
    }
)
_CANDIDATE_GROUP_KEYS = ["band", "leader"]


def link_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group documents into connected components by the similarity of their shingle sets.

    Text is split on ASCII whitespace, and A-Z are lowercased. A document's set holds its distinct
    sequences of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if their intersection is at least ``min_percent`` of their union. Shingles
    are compared by 64-bit hash; everything else is exact. ``tile_rows`` affects performance but not
    the result. These columns are added, replacing any existing columns of the same name:

    - ``n_shingles``: the size of the shingle set;
    - ``component_id``: the smallest ``doc_id`` in the component, null only if all its ids are null;
    - ``is_first``: true for exactly one row per component, which has that id.

    A null, empty or blank text has no shingles and is never linked, even to another such text.
    Other duplicate rows are linked to each other, but equal ids alone do not link rows. Texts are
    never truncated, and empty input gives an empty result.
    """
    if shingle_words < 1 or tile_rows < 1 or not 1 <= min_percent <= 100:
        raise ValueError(
            "shingle_words and tile_rows must be positive, and min_percent 1 to 100"
        )
    sketcher = Sketcher(shingle_words, min_percent)
    rows = add_row_ids(docs)
    signature = map_texts(
        "doc.text", partial(_compute_signatures, sketcher), _SIGNATURE_TYPE
    )
    signed = rows.select("row", "doc.doc_id", signature.alias("signature"))
    signed = materialize(signed.select("row", "doc_id", "signature.*"))

    # Collapse identical sets into one node (the smallest row id) so duplicates never form pairs.
    nodes = materialize(
        signed.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
    )
    buckets = _assign_buckets(signed, nodes)
    candidate_ids = materialize(buckets.selectExpr("node AS row").distinct())
    content = map_texts(
        "doc.text", partial(_compute_shingles_and_sketches, sketcher), _CONTENT_TYPE
    ).alias("content")
    sets = rows.join(candidate_ids, "row", "left_semi").select(
        col("row").alias("node"), content
    )
    roots = _find_components(
        sketcher, buckets, materialize(sets.select("node", "content.*")), tile_rows
    )

    component_ids = signed.selectExpr("row AS root", "doc_id AS component_id")
    components = lookup(_join_roots(nodes, roots), component_ids, ["root"], "inner")
    members = lookup(signed.select("row", "size", "digest"), components, ["digest"])
    has_no_root = isnull("root")
    return unpack_docs(
        rows.join(members, "row"),
        n_shingles=col("size"),
        component_id=when(has_no_root, col("doc.doc_id")).otherwise(
            col("component_id")
        ),
        is_first=has_no_root | (col("row") == col("root")),
    )


def _assign_buckets(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``key``, ``band`` and representative ``pivot`` of its buckets.

    This is prefix filtering: each node skips its ``spare`` most frequent segments. All nodes rank
    segments in the same order, so linked nodes still share the bucket of their rarest common
    segment. As a result, empty segments and those that contain only boilerplate do not put
    otherwise different documents in the same bucket.

    Any ranking finds all links, so the frequencies can include exact duplicates. Duplicates are
    dropped after filtering to shared segments, which avoids shuffling all the other segments.
    """
    segments = signed.selectExpr("row AS node", "inline(bands)").selectExpr(
        "node", "band", "spare", "explode(keys) AS key"
    )
    shared_keys = materialize(segments.groupBy("key").count().where("count > 1"))
    sketch_window = Window.partitionBy("node", "band")
    # Use an inner join on nodes, because Spark would push a semi join below the first join.
    shared_segments = segments.join(shared_keys, "key").join(
        nodes.select("node"), "node"
    )
    ranked = shared_segments.select(
        "*",
        row_number().over(sketch_window.orderBy(desc("count"), "key")).alias("rank"),
        F.sum("count").over(sketch_window).alias("typical"),
    )
    entries = materialize(
        ranked.where("rank > spare").select("key", "node", "band", "typical")
    )
    pivots = entries.groupBy("key").agg(
        expr("max(struct(typical, node)).node AS pivot"), count("*").alias("members")
    )
    with_pivots = lookup(entries, pivots.where("members > 1"), ["key"], "inner")
    return materialize(with_pivots.select("key", "node", "band", "pivot"))


def _find_components(
    sketcher: Sketcher, buckets: DataFrame, sets: DataFrame, tile_rows: int
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is connected to a smaller node.

    Follows the three steps in the module docstring.
    """
    sketches = sets.selectExpr("node", "size", "inline(sketches)")

    def merge_components(roots: DataFrame, checked_pairs: DataFrame) -> DataFrame:
        return connected_components(
            roots.union(checked_pairs.where("linked").select("a", "b"))
        )

    pivot_pairs = (
        buckets.where("node <> pivot")
        .selectExpr("node AS a", "pivot AS b", "band")
        .distinct()
    )
    slack = sketcher.slack(
        expr("of_a.size + of_b.size"), _hamming_distance("of_a.bits", "of_b.bits")
    )
    close_pairs = (
        _join_pair_nodes(pivot_pairs, sketches, "band")
        .where(slack >= 0)
        .select("a", "b")
        .distinct()
    )
    roots = connected_components(
        _verified(sketcher, close_pairs, sets).where("linked").select("a", "b")
    )

    groups = materialize(
        _build_candidate_groups(buckets, roots).join(sketches, ["node", "band"])
    )
    candidate_pairs = _find_candidate_pairs(
        sketcher, _join_roots(groups, roots), tile_rows, spanning=True
    )
    checked_pairs = materialize(_verified(sketcher, candidate_pairs, sets))
    if checked_pairs.isEmpty():
        return roots
    roots, false_positives = merge_components(
        roots, checked_pairs
    ), checked_pairs.where("NOT linked")
    if false_positives.isEmpty():
        return roots
    unresolved = lookup(
        groups,
        false_positives.select(_CANDIDATE_GROUP_KEYS).distinct(),
        _CANDIDATE_GROUP_KEYS,
        "left_semi",
    )
    remaining_pairs = _find_candidate_pairs(
        sketcher, _join_roots(unresolved, roots), tile_rows, spanning=False
    )
    return merge_components(
        roots, _verified(sketcher, remaining_pairs.select("a", "b").distinct(), sets)
    )


def _build_candidate_groups(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes of buckets that span several components, with an ``outsider`` flag.

    A bucket's ``leader`` is its largest component, and nodes in any other component are outsiders.
    Buckets with the same band and leader are merged into one *candidate group*, so nodes that share
    many buckets are compared once instead of once per bucket.
    """
    buckets = _join_roots(buckets, roots)
    with_sizes = lookup(buckets, roots.groupBy("root").count(), ["root"])
    leaders = with_sizes.groupBy("key").agg(
        expr("max(struct(count, root)).root AS leader"),
        expr("min(root) < max(root) AS open"),
    )
    with_leaders = lookup(buckets, leaders.where("open"), ["key"], "inner")
    return with_leaders.selectExpr(
        *_CANDIDATE_GROUP_KEYS, "node", "root <> leader AS outsider"
    ).distinct()


def _find_candidate_pairs(
    sketcher: Sketcher, groups: DataFrame, tile_rows: int, spanning: bool
) -> DataFrame:
    """Find pairs (``a``, ``b``) in each candidate group with close sketches and different roots."""
    tile_size_sql = (
        f"greatest(least({tile_rows}, {_TILE_WORDS} div max(size(bits))), 1)"
    )
    grid_sizes = groups.groupBy(_CANDIDATE_GROUP_KEYS).agg(
        expr(f"ceil(count_if(outsider) / {tile_size_sql}) AS across"),
        expr(f"ceil(count(*) / {tile_size_sql}) AS down"),
    )
    with_grid = materialize(lookup(groups, grid_sizes, _CANDIDATE_GROUP_KEYS, "inner"))
    member_sql = "struct(node, root, outsider, size, bits) AS member"
    outsiders = with_grid.where("outsider").selectExpr(
        *("struct(band, leader) AS crowd", member_sql),
        *("pmod(xxhash64(node), across) AS x", "explode(sequence(0L, down - 1)) AS y"),
    )
    all_members = with_grid.selectExpr(
        *("struct(band, leader) AS crowd", member_sql),
        *("explode(sequence(0L, across - 1)) AS x", "pmod(xxhash64(node), down) AS y"),
    )
    tiles = outsiders.groupBy("crowd", "x", "y").cogroup(
        all_members.groupBy("crowd", "x", "y")
    )
    compare = partial(_compare_tile, sketcher, spanning)
    return tiles.applyInArrow(compare, "band int, leader long, a long, b long")


def _compare_tile(
    sketcher: Sketcher, spanning: bool, outsiders: pa.Table, others: pa.Table
) -> pa.Table:
    """Return the pairs in a tile whose sketches are close.

    With ``spanning``, return only the closest pairs needed to connect the same components.
    """
    combined = pa.concat_tables(
        [side.select(["crowd", "member"]) for side in (outsiders, others)]
    )
    *scalar_cols, sketches = combined["member"].flatten()
    nodes, roots, is_outsider, sizes = (column.to_numpy() for column in scalar_cols)
    bits = to_padded_matrix(sketches, len(sketches[0]))
    roots = roots.copy()
    num_outsiders = len(outsiders)
    pairs = [np.empty((2, 0), np.int64)]
    for i in range(num_outsiders):
        # Each pair of outsiders appears twice, so compare it only from the smaller node.
        is_candidate = (roots != roots[i]) & (~is_outsider | (nodes > nodes[i]))
        candidates = num_outsiders + np.flatnonzero(is_candidate[num_outsiders:])
        distances = np.bitwise_count((bits[candidates] ^ bits[i]).view(np.uint64)).sum(
            1, np.int64
        )
        slack = sketcher.slack(sizes[candidates] + sizes[i], distances)
        matches = candidates[slack >= 0][np.argsort(-slack[slack >= 0], kind="stable")]
        if spanning and len(matches):
            matched_roots, closest = np.unique(roots[matches], return_index=True)
            matches, roots[np.isin(roots, matched_roots)] = matches[closest], roots[i]
        pairs.append(np.stack([np.full(len(matches), nodes[i]), nodes[matches]]))
    a, b = np.hstack(pairs)
    band, leader = pa.repeat(combined["crowd"][0], len(a)).flatten()
    return pa.table({"band": band, "leader": leader, "a": a, "b": b})


def _verified(sketcher: Sketcher, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add a ``linked`` flag: whether the full sets of ``a`` and ``b`` meet the threshold."""
    total_size = expr("of_a.size + of_b.size")
    overlap = F.size(array_intersect("of_a.shingles", "of_b.shingles")).cast("long")
    is_linked = sketcher.slack(total_size, total_size - 2 * overlap) >= 0
    with_sets = _join_pair_nodes(pairs, sets.select("node", "size", "shingles"))
    return with_sets.select(*pairs.columns, is_linked.alias("linked"))


def _join_pair_nodes(pairs: DataFrame, node_df: DataFrame, *keys: str) -> DataFrame:
    """Join the ``node_df`` rows for nodes ``a`` and ``b`` as the structs ``of_a`` and ``of_b``."""
    for side in ("a", "b"):
        side_df = node_df.selectExpr(
            f"node AS {side}", *keys, f"struct(*) AS of_{side}"
        )
        pairs = lookup(pairs, side_df, [side, *keys], "inner")
    return pairs


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup(df, roots, ["node"]).withColumn("root", coalesce("root", "node"))


def _hamming_distance(column: str, other: str) -> Column:
    bit_counts = zip_with(column, other, lambda a, b: bit_count(a.bitwiseXOR(b)))
    return aggregate(bit_counts, lit(0).cast("long"), lambda acc, x: acc + x)


def _compute_signatures(sketcher: Sketcher, texts: pa.Array) -> pa.Array:
    def build_signature(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        bands = [
            (
                band,
                sketcher.spare_segments(size, band),
                sketcher.segment_keys(shingles, band),
            )
            for band in sketcher.bands(size)
        ]
        return size, xxh3_128_digest(shingles.tobytes()), bands

    return pa.array(
        [build_signature(sketcher.shingles(text)) for text in texts.to_pylist()],
        _SIGNATURE_TYPE,
    )


def _compute_shingles_and_sketches(sketcher: Sketcher, texts: pa.Array) -> pa.Array:
    def build_content(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        sketches = [
            (band, sketcher.folded_bits(shingles, band))
            for band in sketcher.bands(size)
        ]
        return size, shingles.view(np.int64), sketches

    return pa.array(
        [build_content(sketcher.shingles(text)) for text in texts.to_pylist()],
        _CONTENT_TYPE,
    )
