"""Audit reports that run each operator on a data directory's ``documents`` or ``embeddings``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from hireloom.llm.clustering import cluster_embeddings
from hireloom.llm.corpus import read_table, to_utf8_bytes
from hireloom.llm.histogram_sort import long_array_literal
from hireloom.llm.jaccard_join import link_similar
from hireloom.llm.language_id import train_language_identifier
from hireloom.llm.mixing import mix_sources
from hireloom.llm.packing import pack_along_curve
from hireloom.llm.repetition import judge_repetition
from hireloom.llm.secret_scan import SECRET_PATTERNS, format_secrets, scan_secrets
from hireloom.llm.sharding import shard_by_bytes
from hireloom.llm.simhash import find_near_duplicates
from hireloom.llm.substring_dedup import remove_repeated_strings
from hireloom.llm.tokenizer import load_vocabulary

# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Hold out 20% of the documents from language model training, for evaluation.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filters."""
    metrics_df = judge_repetition(read_table(spark, data_dir).select("doc_id", "text"))
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def repeated_strings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 200-byte substring deduplication removes per document, and hash the remainder."""
    return remove_repeated_strings(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        (length(to_utf8_bytes("text")) - length("kept_bytes"))
        .cast("long")
        .alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, excluding the held-out set from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", expr(IS_HELD_OUT))
    pred_df = train_language_identifier(docs.where("NOT held_out")).identify(docs)
    return pred_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the minimum id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    groups_df = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups_df.select("doc_id", "fingerprint", "component_id")


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in eight size-balanced shards and its post-shuffle checksum.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a ninth shard
    would move every boundary.
    """
    return shard_by_bytes(
        read_table(spark, data_dir).select("doc_id", "text"), shards=8
    ).select(
        "doc_id",
        "size",
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the regex-based matches."""
    kinds = col("secrets.kind")
    counts = {
        kind: size(kinds) - size(array_remove(kinds, kind)) for kind in SECRET_PATTERNS
    }
    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"].isin(*SECRET_PATTERNS)
    )
    return scan_secrets(read_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(format_secrets(pattern_matches), 256).alias("base_sha256"),
        format_secrets(col("secrets")).alias("spans"),
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture the size of the corpus."""
    usage_df = mix_sources(read_table(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and checksum of each document piece packed into 1024-token sequences."""
    return compute_piece_checksums(
        pack_along_curve(read_table(spark, data_dir), load_vocabulary())
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's cluster (k=16, 3 iterations), with inertias and a centroid digest."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    model = cluster_embeddings(embeddings_df, clusters=16, dimensions=64, rounds=3)
    inertias = model.inertias()
    digests = [
        sha256(",".join(map(str, c)).encode()).hexdigest()
        for c in model.centroids.tolist()
    ]
    return model.members.select(
        "vec_id",
        "cluster",
        "distance",
        long_array_literal(inertias)[col("cluster")].alias("cluster_inertia"),
        lit(sum(inertias)).cast("long").alias("inertia"),
        lit(digests).cast("array<string>")[col("cluster")].alias("centroid_sha256"),
    )


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 3-word shingle count and the minimum id in its connected component.

    Documents are linked if their Jaccard similarity is at least 90%.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    components_df = link_similar(docs, shingle_words=3, min_percent=90)
    return components_df.select("doc_id", "n_shingles", "component_id")


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32, and append ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )
