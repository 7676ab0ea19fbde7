"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return only ``COLUMNS``; any other columns are dropped. Every row is treated as a separate
document, even if its id is null or duplicated, and empty input produces empty output. Texts are
never truncated or dropped because of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hireloom.llm.corpus import read_table, use_small_arrow_batches
from hireloom.llm.language_id import train_language_identifier
from hireloom.llm.mixing import mix_sources
from hireloom.llm.packing import pack_along_curve
from hireloom.llm.reports import IS_HELD_OUT, SOURCE_WEIGHTS, compute_piece_checksums
from hireloom.llm.secret_scan import scan_secrets
from hireloom.llm.simhash import find_near_duplicates
from hireloom.llm.tokenizer import load_vocabulary
from hireloom.storage.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Documents with a null ``lang`` are excluded from training but are still classified.
    """
    docs = _prepare_stage_input(spark, docs)
    identifier = train_language_identifier(docs.where(f"NOT {IS_HELD_OUT}"))
    return identifier.identify(docs).where("NOT rejected").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, per cluster of exact and near duplicates.

    Null, empty and blank texts form a single cluster.
    """
    clustered_df = find_near_duplicates(
        _prepare_stage_input(spark, docs), shingle_words=3, max_distance=2
    )
    return clustered_df.where("is_first").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Null texts and texts with no secret are unchanged."""
    n_chars = when(size("secrets") > 0, length("redacted")).otherwise(col("n_chars"))
    scanned_df = scan_secrets(_prepare_stage_input(spark, docs))
    return scanned_df.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to match the source weights, preserving the total word count.

    Each document appears zero to three times under its original id; documents with no words are
    dropped. If only some of a document's blocks are sampled, the row contains just their words.
    """
    mixed_df = mix_sources(
        _prepare_stage_input(spark, docs), SOURCE_WEIGHTS
    ).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the pieces with their token ``ids``.

    Copies of a document created by mixing are placed far apart. A null text becomes one end token.
    """
    return compute_piece_checksums(
        pack_along_curve(_prepare_stage_input(spark, docs), load_vocabulary()), "ids"
    )


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Enable small Arrow batches and select ``COLUMNS``. Any stage may run first in a session."""
    use_small_arrow_batches(spark)
    return docs.select(*COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
