import random

import pyarrow as pa
import pytest
from xxhash import xxh64_digest

from hireloom.llm.paragraph_sketch import (
    add_fingerprints,
    compare_versions,
    diff_sketches,
    from_fingerprint,
    sketch,
    to_fingerprint,
)
from tests.llm.corpora import collect_by_doc_id, corpus


def digests(text: str | None) -> set[int]:
    lines = filter(None, (text or "").split("\n"))
    return {int.from_bytes(xxh64_digest(line, 42), signed=True) for line in lines}


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number} é" for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        (None, ""),
        (None, "a"),
        ("a\n\nb\na", "b\na"),
        (make_paragraphs(range(900)), make_paragraphs([5, 901])),
    ]
    pairs.append((make_paragraphs(range(30_000)), make_paragraphs(range(2, 30_001))))
    pairs += [
        tuple(make_paragraphs(rng.choices(range(n + 1), k=n)) for _ in "ab")
        for n in range(120)
    ]
    old_texts, new_texts = zip(*pairs)
    versions_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(pairs)), "a": old_texts, "b": new_texts})
    )
    diff_df = compare_versions(versions_df.repartition(4), "a", "b")
    rows = collect_by_doc_id(diff_df)

    for doc_id, (old, new) in enumerate(map(digests, pair) for pair in pairs):
        assert (rows[doc_id].removed, rows[doc_id].added) == (
            sorted(old - new),
            sorted(new - old),
        )
        jaccard = len(old & new) / len(old | new) if old | new else 1
        assert rows[doc_id].likeness == pytest.approx(jaccard)
    assert rows[3].attempts > 2 and rows[4].attempts == 1


def test_diffs_long_versions_with_disjoint_paragraphs(spark):
    old = make_paragraphs(range(15_000))
    new = make_paragraphs(range(15_000, 30_000))
    row = compare_versions(
        spark.createDataFrame([(old, new)], ["a", "b"]), "a", "b"
    ).first()
    assert (row.removed, row.added) == (sorted(digests(old)), sorted(digests(new)))
    assert row.likeness == 0


def test_stored_fingerprints_can_be_compared_without_source_text(spark):
    texts = [
        make_paragraphs(range(5000)),
        make_paragraphs(range(1, 5001)),
        make_paragraphs(range(400)),
        None,
        "",
        "x",
        "x",
    ]
    fingerprints = dict(
        add_fingerprints(corpus(spark, texts)).select("doc_id", "fingerprint").collect()
    )
    assert fingerprints[3] == fingerprints[4] != fingerprints[5] == fingerprints[6]
    assert len(fingerprints[0]) < 2000

    pairs = [
        (n, fingerprints[a], fingerprints[b])
        for n, (a, b) in enumerate([(0, 1), (0, 2), (3, 5)])
    ]
    diff_col = diff_sketches(from_fingerprint("a"), from_fingerprint("b")).alias(
        "found"
    )
    pairs_df = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    rows = collect_by_doc_id(pairs_df.select("doc_id", diff_col))
    assert rows[0].found == (
        [*digests(make_paragraphs([0]))],
        [*digests(make_paragraphs([5000]))],
        4999 / 5001,
        1,
    )
    assert rows[1].found == (None, None, pytest.approx(400 / 5000, abs=0.08), 1)
    assert rows[2].found == ([], [*digests("x")], 0.0, 1)


def test_undecodable_fingerprint_diff_still_estimates_similarity(spark):
    pairs = [
        (n, make_paragraphs(range(400)), make_paragraphs(range(n, 400 + n)))
        for n in (40, 100, 400)
    ]
    pairs_df = spark.createDataFrame(pairs, "doc_id long, a string, b string")
    fingerprints_df = pairs_df.select(
        "doc_id", *(to_fingerprint(sketch(name)).alias(name) for name in "ab")
    )
    diff_col = diff_sketches(from_fingerprint("a"), from_fingerprint("b"))
    for n, (removed, _, similarity, _) in fingerprints_df.select(
        "doc_id", diff_col
    ).collect():
        assert removed is None and similarity == pytest.approx(
            (400 - n) / (400 + n), abs=0.2
        )


def test_compare_versions_handles_column_name_collisions_and_empty_input(spark):
    schema = "added string, doc string, result string, LIKENESS string"
    versions_df = spark.createDataFrame([("a", None, "x", "y")], schema)
    row = compare_versions(versions_df, "added", "doc").first()
    assert tuple(row) == (None, "x", [*digests("a")], [], 0.0, 1)
    assert compare_versions(versions_df.limit(0), "added", "doc").collect() == []


def test_physical_plan_has_no_python_udf_or_shuffle(spark, capsys):
    versions_df = spark.range(3).selectExpr("string(id) AS a", "string(-id) AS b")
    compare_versions(versions_df, "a", "b").explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
