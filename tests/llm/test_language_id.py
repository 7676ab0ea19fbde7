from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import lit, xxhash64

from hireloom.llm import kneser_ney
from hireloom.llm.kneser_ney import DISCOUNT, compute_cross_entropies, fit_models
from hireloom.llm.language_id import train_language_identifier
from hireloom.llm.reports import language_report
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, corpus, generate_text, table


def reference_entropy(training_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        padded = " " * (order - 1) + doc.lower() + " " * (order - 1)
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65536
        ngram_counts = counts[len(ngram)]
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = compute_probability(ngram[1:])
        if not context_counts:
            return backoff_prob
        return (
            max(ngram_counts[ngram] - DISCOUNT, 0)
            + DISCOUNT * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return -sum(
        log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(20 + n, n, lang), lang)
        for lang in SYLLABLES
        for n in range(120)
    ]
    return train_language_identifier(
        table(spark, [*rows, (0, "ignored", None), (1, None, "xx")])
    )


def test_entropies_match_reference_formula(spark):
    training_sets = [
        [generate_text(40, seed, lang) for seed in range(3)] for lang in ("en", "de")
    ]
    rows = [
        (lang_index, text.encode())
        for lang_index, texts in enumerate(training_sets)
        for text in texts
    ]
    training_df = spark.createDataFrame(rows, "language int, text binary")
    unseen_texts = [
        generate_text(9, 7),
        generate_text(9, 8, "de").upper(),
        "",
        "日本語",
    ]

    entropies, _ = compute_cross_entropies(
        fit_models(training_df, 2, 4), 4, unseen_texts
    )
    for text, actual in zip(unseen_texts, entropies):
        assert list(actual) == pytest.approx(
            [reference_entropy(texts, text, 4) for texts in training_sets]
        )


def test_capped_training_keeps_all_ngrams_of_sampled_texts(spark):
    # Each text contains a unique character that shows whether it was sampled.
    rows = [(n, f"{generate_text(9, n)} {chr(0x4E00 + n)}", "en") for n in range(60)]
    rows += [(60, generate_text(9, 1, "de"), "de")]
    sampled_rows = table(spark, rows[:60]).orderBy(xxhash64("text")).take(5)
    reference = train_language_identifier(
        table(spark, [*(row[:3] for row in sampled_rows), rows[60]])
    )
    capped = train_language_identifier(table(spark, rows), max_texts=10)
    for model, expected in zip(capped.models, reference.models, strict=True):
        assert model.keys.tolist() == expected.keys.tolist()
        assert model.own.tolist() == expected.own.tolist()


@pytest.mark.parametrize("grams_at_once", [1, 3, 50])
def test_entropies_are_independent_of_chunk_size(
    identifier, monkeypatch, grams_at_once
):
    texts = [generate_text(30, 1), "", "İ", generate_text(20, 2, "de"), ""]
    expected, _ = compute_cross_entropies(identifier.models, identifier.order, texts)
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", grams_at_once)
    chunked, _ = compute_cross_entropies(identifier.models, identifier.order, texts)
    assert chunked.tolist() == expected.tolist()


def test_counts_all_ngrams_in_multi_chunk_text(spark):
    size = 2 * kneser_ney.CHUNK_BYTES
    training_df = spark.range(1).selectExpr(
        "0 AS language", f"binary(repeat('a', {size})) AS text"
    )
    (model,) = fit_models(training_df, 1, 2)
    assert model.own.max() == (size - 1 - DISCOUNT) / size


def test_unseen_texts_are_classified_correctly_and_accepted(spark, identifier):
    rows = [
        (n, generate_text(30, 1000 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    rows.append((0, generate_text(400_000, 1, "de"), "de"))
    result = identifier.identify(table(spark, rows)).drop("text").collect()
    assert identifier.languages == ["de", "en", "es"]
    assert all(
        r.lang_pred == r.lang and 0.99 < r.score <= 1 and not r.rejected for r in result
    )


def test_rejects_junk_and_unknown_languages(spark, identifier):
    unknown_texts = [
        "Привет, как у тебя сегодня дела? " * 5,
        "xq7 zzk vvq jjx 9f8 qqy " * 9,
    ]
    rows = collect_by_doc_id(
        identifier.identify(corpus(spark, [None, "", "12 + 3 = 15", *unknown_texts]))
    )
    assert all(row.rejected for row in rows.values())
    assert [(rows[n].lang_pred, rows[n].score) for n in range(3)] == [("und", 0.0)] * 3
    assert {rows[3].lang_pred, rows[4].lang_pred} <= set(SYLLABLES)


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = table(spark, [(1, "the same", "b"), (2, "the same", "a")])
    result = train_language_identifier(docs_df).identify(docs_df).collect()
    assert {(row.lang_pred, row.score, row.rejected) for row in result} == {
        ("a", 0.5, False)
    }


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = corpus(spark, ["some words", "123"]).withColumn(
        "lang", lit(None).cast("string")
    )
    rows = collect_by_doc_id(train_language_identifier(docs_df).identify(docs_df))
    predictions = [(rows[n].lang_pred, rows[n].rejected) for n in (0, 1)]
    assert predictions == [("und", False), ("und", True)]


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(language_report(spark, sample_dir))
    held_out = [
        (rows[doc["doc_id"]], doc)
        for doc in sample_docs
        if rows[doc["doc_id"]].held_out
    ]
    assert len(held_out) == pytest.approx(len(sample_docs) / 5, rel=0.2)
    assert sum(row.lang_pred == doc["lang"] for row, doc in held_out) > 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in rows.values()) < 0.02 * len(rows)
    short_docs = [rows[doc["doc_id"]] for doc in sample_docs if doc["n_chars"] < 120]
    assert sum(row.rejected for row in short_docs) <= 0.1 * len(short_docs)
