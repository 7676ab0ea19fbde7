"""Credential detection using regex patterns and a compression-based novelty score.

Secrets are random, so they compress poorly even given the surrounding code and a dictionary of
common identifiers. With the same context, zstandard compresses placeholders, variable names and
paths to a few bytes.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    desc,
    explode,
    transform,
)

from hireloom.llm.corpus import map_texts, with_struct_fields

SECRET_KINDS = ("assign", "access", "hex", "novel")

# Patterns that are reported regardless of novelty. The capture group is the part to redact.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]{16,})",
}
MIN_LENGTHS = {"assign": 12, "access": 18, "hex": 16, "novel": 12}

# Marks the surrounding text as sensitive: a credential keyword, or the username in a URL.
SENSITIVE_KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|credential|bearer|authoriz|signature|cookie|session"
    r"|key\b|key_|auth\b|auth_|salt\b)|://[A-Za-z0-9._-]{1,64}:"
)

# Words that commonly appear in identifiers and placeholders near credentials.
COMMON_WORDS = """
access account admin application authentication authorization backend certificate change changeme
client config configuration connection context credentials current database default development
dummy encryption environment example expires file generate handler header here identifier insert
local localhost manager name options parameter password path placeholder private production
property provider public redacted refresh replace request required response sample secret server
service session settings signature signing staging storage string test token user username value
variable your
""".split()

_CONTEXT_SIZE = 512
_MAX_IDENTIFIER_LENGTH = 64
_MIN_MATCH_LENGTH = 4
_LETTER_SAMPLE_SIZE = 4096
_SIGNS, _SIGN_SAMPLE = b"0123456789..--//", 768
# Allowance for rounding and random variation in the compressed size of any string.
_NOISE_BYTES = 3.5
_SENSITIVE_KEYWORD_RE = re.compile(SENSITIVE_KEYWORD_PATTERN, re.ASCII)
_CANDIDATE_RE = re.compile(
    r"(?<![\w+/-])[A-Za-z0-9+/_-]+(?:[.!#$%&*^~][A-Za-z0-9+/_-]+)*={0,2}"
)
# Matches what follows an identifier in an assignment, call, subscript or attribute access.
_IDENTIFIER_USAGE_RE = re.compile(r" *=|[(\[]|\.[A-Za-z_]")
_IDENTIFIER_RE = re.compile(
    r"\b(?:[a-z]{2,}(?:_[a-z]{2,})+|[A-Z]{2,}(?:_[A-Z]{2,})+|[a-z]{2,}(?:[A-Z][a-z]{2,})+)\b"
    r"|(?<!\S)[A-Za-z][a-z]{3,10}(?!\S)"
)

_SECRET_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_FINDINGS_TYPE = pa.struct(
    [("secrets", pa.list_(_SECRET_TYPE)), ("redacted", pa.string())]
)

Span = tuple[int, int]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_novelty: float = 0.7,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Detect and redact the secrets in each ``text``, without shuffling the texts.

    Matches of ``SECRET_PATTERNS`` are always secrets. Any other string of at least 12 characters is
    a candidate if it is on a line matching ``SENSITIVE_KEYWORD_PATTERN``, in the block of lines
    that follows, or in a PEM block opened by such a line. Candidates are classified by compression
    alone: those whose :func:`compute_novelty` score is at least ``min_novelty`` get kind ``novel``.
    The compressor is primed with ``identifiers``, which defaults to the result of
    :func:`find_frequent_identifiers` on ``docs``. Other occurrences of a candidate are excluded
    from its context, unless non-sensitive lines use it as an identifier, so a repeated key is not
    mistaken for one. Every occurrence of a novel string in its text is reported.

    Adds the following columns, overwriting any with the same names:

    - ``secrets``: each secret's ``kind``, ``start`` and ``end``, as end-exclusive code point
      offsets, sorted by start and then in ``SECRET_KINDS`` order. An assignment spans from its
      keyword to the end of its value. Secrets of different kinds may overlap;
    - ``redacted``: the text with each contiguous run of secrets replaced by ``marker``. For an
      assignment, only the value is replaced.

    A null text has no secrets and stays null. Rows are scanned independently, regardless of id.
    """
    vocabulary = find_frequent_identifiers(docs) if identifiers is None else identifiers
    scan_batch = partial(
        _scan_texts, build_identifier_dictionary(vocabulary), min_novelty, marker
    )
    scanned_df = with_struct_fields(
        docs, map_texts("text", scan_batch, _FINDINGS_TYPE, 1 << 22)
    )
    return scanned_df.withColumn("redacted", coalesce("redacted", "text"))


def find_frequent_identifiers(docs: DataFrame, limit: int = 2000) -> list[str]:
    """Return the top ``limit`` words and identifiers that occur in multiple sensitive texts.

    Words are shorter than any secret, and compound identifiers such as ``api_client`` must consist
    of alphabetic segments, so a leaked key does not qualify just by being duplicated.
    """

    def extract(texts: pa.Array) -> pa.Array:
        names = [[] for _ in range(len(texts))]
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, SENSITIVE_KEYWORD_PATTERN)
        ):
            matches = set(
                _IDENTIFIER_RE.findall(texts[index].as_py().decode(errors="replace"))
            )
            names[index] = [
                name for name in matches if len(name) <= _MAX_IDENTIFIER_LENGTH
            ]
        return pa.array(names, pa.list_(pa.string()))

    names_df = docs.select(
        map_texts("text", extract, pa.list_(pa.string()), 1 << 22).alias("names")
    )
    counts_df = names_df.select(explode("names").alias("name")).groupBy("name").count()
    top_df = counts_df.where("count > 1").orderBy(desc("count"), "name").limit(limit)
    return [row.name for row in top_df.collect()]


def build_identifier_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build the compression dictionary.

    Identifiers are reversed so that the first ones end up last, where they are cheapest to encode.
    """
    variants = [
        case(word)
        for case in (str.upper, str.title, str.lower)
        for word in COMMON_WORDS
    ]
    return "_".join([*variants, *reversed(identifiers)]).encode()


class PrimedCompressor:
    """A compressor primed with a dictionary's strings and character frequencies.

    The dictionary comes from :func:`build_identifier_dictionary`. zstandard stores short inputs
    uncompressed, so each input is prefixed with a sample of dictionary characters, digits and
    numeric separators. This makes it build an entropy table with short codes for those characters.
    """

    def __init__(self, dictionary: bytes):
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Set a minimum match length because shorter matches occur by chance.
        params = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=1 << 16, min_match=_MIN_MATCH_LENGTH
        )
        self._zstd = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        draw = random.Random(0).choices
        self._sample = bytes(
            draw(dictionary, k=_LETTER_SAMPLE_SIZE) + draw(_SIGNS, k=_SIGN_SAMPLE)
        )

    def size(self, text: str) -> int:
        return len(self._zstd.compress(self._sample + text.encode()))


def compute_novelty(
    compressor: PrimedCompressor,
    text: str,
    start: int,
    end: int,
    excluded: Sequence[Span] = (),
) -> float:
    """Return the compressed size a substring adds to its context, relative to random letters.

    The ``excluded`` spans, which must be sorted, are removed from the context.
    """
    windows = (end, end + _CONTEXT_SIZE), (max(0, start - _CONTEXT_SIZE), start)
    context = "\n".join(
        _slice_excluding_spans(text, *window, excluded) for window in windows
    )
    alphabets = string.ascii_lowercase * (
        (end - start) // len(string.ascii_lowercase) + 1
    )
    letters = "".join(random.Random(0).sample(alphabets, len(alphabets)))
    base_size, size, random_size = (
        compressor.size(context + t) for t in ("", text[start:end], letters)
    )
    return (
        (size - base_size - _NOISE_BYTES)
        / (end - start)
        * len(letters)
        / max(random_size - base_size, 1)
    )


def format_secrets(secrets: Column) -> Column:
    """Format secrets as a comma-separated list of ``kind:start:end`` entries."""
    parts = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(parts, ",")


def _scan_texts(
    dictionary: bytes, min_novelty: float, marker: str, texts: pa.Array
) -> pa.Array:
    compressor = PrimedCompressor(dictionary)
    # Prefilter with Arrow's regex engine, which rejects non-matching texts 20x faster than Python's.
    patterns = [*SECRET_PATTERNS.values(), SENSITIVE_KEYWORD_PATTERN]
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern in patterns]
    )
    findings = [([], None)] * len(texts)
    for index in np.flatnonzero(match_mask.any(axis=1)):
        text = texts[index].as_py().decode(errors="replace")
        *pattern_hits, is_sensitive = match_mask[index]
        matches = [
            m
            for kind, hit in zip(SECRET_PATTERNS, pattern_hits)
            if hit
            for m in _find_pattern_matches(kind, text)
        ]
        value_spans = {match.span(1) for _, match in matches}
        novel_spans = (
            _find_novel_spans(compressor, text, value_spans, min_novelty)
            if is_sensitive
            else []
        )
        secrets = [(kind, *match.span()) for kind, match in matches]
        secrets += [("novel", *span) for span in novel_spans]
        if secrets:
            secrets.sort(key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0])))
            findings[index] = secrets, _redact_spans(
                text, sorted([*value_spans, *novel_spans]), marker
            )
    return pa.array(findings, _FINDINGS_TYPE)


def _find_pattern_matches(kind: str, text: str) -> Iterator[tuple[str, re.Match[str]]]:
    for match in re.finditer(SECRET_PATTERNS[kind], text, re.ASCII):
        if len(match[1]) >= MIN_LENGTHS[kind]:
            yield kind, match


def _find_novel_spans(
    compressor: PrimedCompressor, text: str, known_spans: set[Span], least: float
) -> list[Span]:
    """Return all occurrences of candidates with novelty >= ``least``, except ``known_spans``."""
    novel_values = set()
    for span, duplicate_spans in _find_candidates(text):
        value = text[slice(*span)]
        if span not in known_spans and value not in novel_values:
            if compute_novelty(compressor, text, *span, duplicate_spans) >= least:
                novel_values.add(value)
    matches = _CANDIDATE_RE.finditer(text) if novel_values else ()
    return [
        match.span()
        for match in matches
        if match[0] in novel_values and match.span() not in known_spans
    ]


def _find_candidates(text: str) -> Iterator[tuple[Span, list[Span]]]:
    """Yield each candidate span in the sensitive lines, with the spans to exclude from its context.

    These are nearby full or partial duplicates, which would make the candidate compress well.
    """
    matches = (
        match
        for line in _find_sensitive_lines(text)
        for match in _CANDIDATE_RE.finditer(text, *line)
    )
    spans = [match.span() for match in matches if len(match[0]) >= MIN_LENGTHS["novel"]]
    values = [text[start:end] for start, end in spans]
    for (start, end), value in zip(spans, values):
        first_index = bisect(spans, start - _CONTEXT_SIZE, key=lambda span: span[1])
        nearby = range(
            first_index, bisect(spans, end + _CONTEXT_SIZE, key=lambda span: span[0])
        )
        related_spans = [
            spans[i] for i in nearby if value in values[i] or values[i] in value
        ]
        yield (start, end), sorted(
            {*related_spans, *_find_value_occurrences(text, start, end)}
        )


def _find_value_occurrences(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield occurrences of a substring that overlap its context and are not used as identifiers."""
    value = text[start:end]
    cursor = max(0, start - _CONTEXT_SIZE - len(value))
    stop = end + _CONTEXT_SIZE + len(value)
    while (match_start := text.find(value, cursor, stop)) >= 0:
        cursor = match_start + len(value)
        if not _IDENTIFIER_USAGE_RE.match(text, cursor):
            yield match_start, cursor


def _slice_excluding_spans(
    text: str, start: int, end: int, excluded: Sequence[Span]
) -> str:
    inner_bounds = (min(bound, end) for span in excluded for bound in span)
    bounds = [*accumulate([start, *inner_bounds, end], max)]
    return "".join(text[begin:stop] for begin, stop in zip(bounds[::2], bounds[1::2]))


def _find_sensitive_lines(text: str) -> Iterator[Span]:
    """Yield the span of each line that has a keyword or is in the text or PEM block after one."""
    start = 0
    after_keyword = False
    in_block = False
    in_pem = False
    for line in text.split("\n"):
        if line.strip():
            has_keyword = bool(_SENSITIVE_KEYWORD_RE.search(line))
            in_block = in_block or after_keyword or has_keyword
            after_keyword = has_keyword
            if in_block or in_pem:
                yield start, start + len(line)
            in_pem = (
                in_pem or has_keyword and "-----BEGIN " in line
            ) and "-----END " not in line
        else:
            in_block = False
        start += len(line) + 1


def _redact_spans(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
