"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

SYLLABLES = {
    "en": "th he in er an re on at nd ing tion ble wh sh".split(),
    "de": "sch ein ung ich keit ver ü ß pf tz ge ach".split(),
    "es": "ción os as ñ ll rr mente que ado í ó ja".split(),
}
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of ``lang``."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    records = [
        dict(zip(SCHEMA.names, (*row, row[1] and len(row[1]) or None)))
        for row in padded_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def corpus(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, list(enumerate(texts)))


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


# Covers nulls in every column, blank text, duplicate rows, duplicate IDs and unusual characters.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", ""),
    (4, generate_text(90, 1), "en", "web"),
    (4, generate_text(90, 1), "en", "web"),
    (4, generate_text(70, 2, "de"), "de", "books"),
    (None, generate_text(60, 3), "en", None),
    (None, generate_text(80, 4, "es"), None, "books"),
    (-(2**63), "🌿 ÉA\x00b   İ 日本語 " * 30, "en", "web"),
    (2**63 - 1, "one", "en", "web"),
]
