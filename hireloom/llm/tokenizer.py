"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from hireloom.llm.arrays import split_at_boundaries

# Pre-tokenization pattern for byte-level BPE. The group lets the regex engine avoid backtracking
# for everything except whitespace.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONG_RUN_CHARS = 2048

# Boundaries where byte-level BPE splits regardless of context: between a letter or digit and
# whitespace or common punctuation, and between an ASCII letter and a digit.
_WORD_END = re.compile(r"(?<=[^\W_])[ \t\r\n.,;:!?/+=，。、]|(?<=[A-Za-z])[0-9]")
_STRETCH_CHARS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition, so executors do not need the tokenizer file."""

    definition: str
    size: int
    byte_ranks: dict[bytes, int] | None
    added_tokens: list[str]

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that holds every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function giving the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids nine times as fast.
        Long texts are chunked at word boundaries. Only chunks with an added token or a very long
        word or whitespace run fall back to ``tokenizers``, which needs far more memory.
        """
        get_tokenizer = cache(lambda: Tokenizer.from_str(self.definition))

        def encode_with_tokenizers(text: str) -> np.ndarray:
            return np.array(
                get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if not self.byte_ranks:
            return encode_with_tokenizers
        tiktoken_encoding = tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.byte_ranks,
            special_tokens={},
        )

        def encode_chunk(text: str) -> np.ndarray:
            if _has_long_run(text) or any(token in text for token in self.added_tokens):
                return encode_with_tokenizers(text)
            return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())

        def encode(text: str) -> np.ndarray:
            chunks = split_at_boundaries(text, _WORD_END, _STRETCH_CHARS)
            return np.concatenate([encode_chunk(chunk) for chunk in chunks])

        return encode


def load_vocabulary(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``.

    Any truncation or padding configured in the file is disabled.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    spec = json.loads(path.read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
    size = max([*ids, *added_tokens.values()]) + 1
    return Vocabulary(
        json.dumps(spec), size, _extract_byte_ranks(spec), list(added_tokens)
    )


def _extract_byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(map(_spans_word_boundary, spec["added_tokens"]))
    ):
        return None
    # Printable Latin-1 bytes other than space map to themselves; the rest map to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 0x100)
    )

    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    if not vocab.keys() >= set(tokens) or np.any(
        np.diff([vocab[token] for token in merged_tokens]) <= 0
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _spans_word_boundary(token: dict) -> bool:
    """Check whether splitting text at a word boundary could change how an added token matches."""
    return (
        token["rstrip"]
        or token["single_word"]
        or bool(_WORD_END.search(token["content"]))
    )


def _has_long_run(text: str) -> bool:
    """Check whether any aligned block of ``_LONG_RUN_CHARS`` characters has fewer than two words."""
    starts = range(0, len(text) - _LONG_RUN_CHARS + 1, _LONG_RUN_CHARS)
    return any(
        len(text[start : start + _LONG_RUN_CHARS].split(None, 1)) < 2
        for start in starts
    )
