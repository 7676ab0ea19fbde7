import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm.maximal_repeats import find_maximal_repeats, build_suffix_array
from hireloom.llm.repetition import judge_repetition
from hireloom.llm.reports import repetition_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    split_words,
)


def find_repeated_positions(items, width: int) -> set[int]:
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    counts = Counter(windows)
    return {
        s + offset
        for s, w in enumerate(windows)
        if counts[w] > 1
        for offset in range(width)
    }


def assert_repetition_metrics(row, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_positions(words, 8))
    assert row.n_words == len(words)
    assert row.word_chars == sum(map(len, words))
    assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert row.n_repeat_words == n_repeat_words
    assert row.base_failed == (
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    )
    covered_chars = sum(
        len(words[index]) for index in find_repeated_positions(words, 5)
    )
    assert row.covered_fraction == covered_chars / max(row.word_chars, 1)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_repeats_are_maximal_and_cover_all_repeated_windows(items, min_length):
    symbols = np.array(items, np.int64)
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(items)), key=lambda s: items[s:]
    )

    repeats = list(zip(*find_maximal_repeats(symbols, min_length)))
    assert {
        s + offset for s, n in repeats for offset in range(n)
    } == find_repeated_positions(items, min_length)
    padded = [*items, None]
    for start, length in repeats:
        repeat = items[start : start + length]
        occurrences = [s for s in range(len(items)) if items[s : s + length] == repeat]
        assert len({padded[s - 1] for s in occurrences}) > 1
        assert len({padded[s + length] for s in occurrences}) > 1


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "é\n", "# ", "\r"], k=size))
        for size in range(0, 300, 7)
    ]
    texts = (
        [row[1] for row in EDGE_CASE_ROWS]
        + noisy_texts
        + ["a", "a", "a a a a a", "a a a a a"]
    )
    rows = collect_by_doc_id(judge_repetition(corpus(spark, texts).coalesce(1)))
    for doc_id, text in enumerate(texts):
        assert_repetition_metrics(rows[doc_id], text)


def test_each_threshold_rejects_independently(spark):
    phrase = "één twee drie vier vijf zes"
    passage = generate_text(201, 1)
    texts = [
        generate_text(500, 2),
        " ".join(f"{phrase} w{n}" for n in range(9)),
        f"{passage} x {generate_text(2000, 3)} y {passage}",
        f"{generate_text(200, 1)} x {generate_text(2000, 3)} y {generate_text(200, 1)}",
    ]
    rows = collect_by_doc_id(judge_repetition(corpus(spark, texts)))
    assert [rows[n].base_failed for n in range(4)] == [False] * 4
    assert [rows[n].kept for n in range(4)] == [True, False, False, True]
    assert [rows[n].longest_repeat for n in range(4)] == [0, 6, 201, 200]
    assert [texts[1][start:end] for start, end in rows[1].repeated_spans] == [
        phrase
    ] * 9


def test_very_long_text_is_not_truncated(spark):
    rows = collect_by_doc_id(
        judge_repetition(corpus(spark, ["a " * 400_000, "b" * 3_000_000]))
    )
    assert (rows[0].n_repeat_words, rows[0].longest_repeat) == (400_000, 399_999)
    assert (rows[1].n_words, rows[1].word_chars) == (1, 3_000_000)


def test_repetition_report_on_sample_data(spark, sample_dir, sample_docs):
    rows = collect_by_doc_id(repetition_report(spark, sample_dir))
    assert len(rows) == len(sample_docs)
    for doc in sample_docs:
        assert_repetition_metrics(rows[doc["doc_id"]], doc["text"])
