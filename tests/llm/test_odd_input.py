"""Contract tests for document operators: edge-case rows, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hireloom.llm.jaccard_join import link_similar
from hireloom.llm.language_id import train_language_identifier
from hireloom.llm.mixing import mix_sources
from hireloom.llm.paragraph_sketch import add_fingerprints
from hireloom.llm.repetition import judge_repetition
from hireloom.llm.secret_scan import scan_secrets
from hireloom.llm.sharding import shard_by_bytes
from hireloom.llm.simhash import find_near_duplicates
from hireloom.llm.substring_dedup import remove_repeated_strings
from tests.llm.corpora import EDGE_CASE_ROWS, table

OPERATORS = {
    "kept": judge_repetition,
    "kept_text": remove_repeated_strings,
    "lang_pred": lambda df: train_language_identifier(df).identify(df),
    "component_id": find_near_duplicates,
    "shard": lambda df: shard_by_bytes(df, 3),
    "redacted": scan_secrets,
    "taken": lambda df: mix_sources(df, [2, 1]).usage(),
    "fingerprint": add_fingerprints,
    "n_shingles": link_similar,
}
INTERNAL_COLUMN_NAMES = (
    "doc row key weight range result fit spans bits first count language a.b`c".split()
)


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns(spark, added):
    extra_cols = [
        lit("extra").alias(name) for name in [*INTERNAL_COLUMN_NAMES, added.upper()]
    ]
    result_df = OPERATORS[added](table(spark, EDGE_CASE_ROWS).select("*", *extra_cols))
    rows = result_df.collect()

    assert Counter(tuple(row[:4]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"extra"}
    assert [name for name in result_df.columns if name.lower() == added] == [added]
    assert "extra" not in [row[added] for row in rows]


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    result_df = OPERATORS[added](table(spark, []))
    assert result_df.collect() == []
    assert added in result_df.columns
