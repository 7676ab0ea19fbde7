from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import COLUMNS, STAGES, run
from hireloom.storage.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, split_words

CLEAN_ROWS = [
    (n, generate_text(80, n, lang), lang, "abc"[n % 3])
    for n, lang in enumerate(["en", "de"] * 150)
]
# This token is a dummy value, not a real credential.
TEXT_WITH_SECRET = f'{generate_text(300, 1000)} token = "0123456789abcdef0123"'
DIRTY_ROWS = [
    (300, "Привет, как у тебя сегодня дела? " * 9, None, "a"),
    (301, None, "en", "a"),
    (302, CLEAN_ROWS[0][1], "en", "b"),
    (303, CLEAN_ROWS[2][1].upper(), "en", "b"),
    (304, TEXT_WITH_SECRET, "en", "a"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = table(spark, CLEAN_ROWS + DIRTY_ROWS)
    stage_outputs = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    identified, deduplicated, redacted, mixed, pieces = stage_outputs

    assert sorted(row.doc_id for row in identified) == [*range(300), 302, 303, 304]
    assert sorted(row.doc_id for row in deduplicated) == [*range(300), 304]
    redacted_text = TEXT_WITH_SECRET.replace("0123456789abcdef0123", "[REDACTED]")
    assert sorted(row[:4] for row in redacted) == [
        *CLEAN_ROWS,
        (304, redacted_text, "en", "a"),
    ]
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)

    word_counts = Counter()
    total_words = sum(len(split_words(row.text)) for row in redacted)
    for row in mixed:
        word_counts[row.source] += len(split_words(row.text))
    assert [word_counts[s] for s in "abc"] == pytest.approx(
        [total_words * w / 8 for w in (5, 2, 1)], abs=0.5
    )
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        r.doc_id for r in mixed
    )
    assert sorted(run(spark, str(tmp_path)).collect()) == sorted(pieces)


def test_no_sequence_contains_duplicate_documents(spark, sample_dir):
    pieces = run(spark, sample_dir).select("sequence_id", "doc_id", "start").collect()
    assert (
        max(Counter(piece.doc_id for piece in pieces if piece.start == 0).values()) > 1
    )
    assert len({piece[:2] for piece in pieces}) == len(pieces)


# Expected output row counts per stage for the null, empty and blank texts in EDGE_CASE_ROWS.
EXPECTED_BLANKS_KEPT = {
    "language_id": [0, 0, 0],
    "simhash_near_dedup": [1, 0, 0],
    "secret_scan": [1, 1, 1],
    "source_mixing": [0, 0, 0],
    "packing": [1, 1, 1],
}


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_handle_edge_case_rows_column_name_collisions_and_empty_input(
    spark, name, stage
):
    extra_cols = [
        lit("extra").alias(n)
        for n in ("rejected", "is_first", "secrets", "epoch", "row")
    ]
    docs_df = table(spark, [*EDGE_CASE_ROWS, (9, generate_text(100_000, 1))]).select(
        "*", *extra_cols
    )
    result_df = stage(spark, docs_df, "")
    row_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        row_counts[9]
        and [row_counts[doc_id] for doc_id in (1, 2, 3)] == EXPECTED_BLANKS_KEPT[name]
    )
    assert name == "packing" or tuple(result_df.columns) == COLUMNS
    assert stage(spark, docs_df.limit(0), "").collect() == []
