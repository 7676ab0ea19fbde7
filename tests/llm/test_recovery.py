"""Results must be recoverable after an executor is lost."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from hireloom.llm.chat import build_chatml_template, format_conversations
from hireloom.llm.clustering import cluster_embeddings
from hireloom.llm.hard_negatives import mine_hard_negatives
from hireloom.llm.packing import pack_along_curve
from hireloom.llm.tokenizer import load_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, table
from tests.llm.embeddings import EDGE_CASE_VECTORS, embeddings
from tests.llm.test_odd_input import OPERATORS

OPERATORS_WITH_PACKING = OPERATORS | {
    "sequence_id": lambda docs: pack_along_curve(docs, load_vocabulary())
}


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def assert_same_after_executor_loss(df) -> None:
    before = Counter(map(repr, df.collect()))
    simulate_executor_loss(df.sparkSession)
    assert before and Counter(map(repr, df.collect())) == before


def test_simulated_executor_loss_forces_input_reread(spark, tmp_path):
    spark.range(10).coalesce(1).write.parquet(str(tmp_path / "numbers"))
    shuffled_df = spark.read.parquet(str(tmp_path / "numbers")).repartition(2, "id")
    shuffled_df.collect()
    # Corrupt the input file so that any reread fails.
    next((tmp_path / "numbers").glob("*.parquet")).write_text("not Parquet")
    assert len(shuffled_df.collect()) == 10
    simulate_executor_loss(spark)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        shuffled_df.collect()


@pytest.mark.parametrize("added", OPERATORS_WITH_PACKING)
def test_operator_output_is_unchanged_after_executor_loss(spark, added):
    assert_same_after_executor_loss(
        OPERATORS_WITH_PACKING[added](table(spark, EDGE_CASE_ROWS).repartition(3))
    )


def test_conversations_are_unchanged_after_executor_loss(spark):
    turns_df = table(spark, EDGE_CASE_ROWS).toDF(
        "conv_id", "text", "role", "source", "turn"
    )
    assert_same_after_executor_loss(
        format_conversations(turns_df.repartition(3), build_chatml_template())
    )


def test_clusters_and_hard_negatives_are_unchanged_after_executor_loss(spark):
    embeddings_df = embeddings(spark, EDGE_CASE_VECTORS).repartition(3)
    assert_same_after_executor_loss(cluster_embeddings(embeddings_df, 3, 2, 1).members)
    assert_same_after_executor_loss(mine_hard_negatives(embeddings_df, lit(True)))
