import os
import random
from collections import Counter
from itertools import pairwise, product
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from hireloom.llm.arrays import mix64
from hireloom.llm.hilbert import compute_hilbert_keys
from hireloom.llm.packing import assemble_sequences, pack_along_curve
from hireloom.llm.reports import packing_report
from hireloom.llm.tokenizer import load_vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, corpus, generate_text, table


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(vocabulary):
    assert vocabulary.byte_ranks
    return vocabulary.encoder()


def sort_and_check_contiguous(pieces, sequence_length: int) -> list:
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'ll", "<|endoftext|>", " " * 5000])
    )
)
def test_fast_encoder_matches_reference_tokenizer(encode, plain_ids, parts):
    assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.sampled_from([*" \n\t.,/=。'_a1é語²", "'ll", "<|endoftext|>"])
    )
)
def test_chunking_at_word_boundaries_preserves_token_ids(encode, plain_ids, parts):
    with patch("hireloom.llm.tokenizer._STRETCH_CHARS", 1):
        assert encode("".join(parts)).tolist() == plain_ids("".join(parts))


def test_word_bpe_tokenizer_is_not_detected_as_byte_level():
    word_vocabulary = load_vocabulary("word_bpe_49k.json")
    assert (
        word_vocabulary.byte_ranks is None
        and len(word_vocabulary.encoder()("Two words")) == 2
    )


def test_sequences_contain_every_document_exactly_once(spark, vocabulary, plain_ids):
    rows = [*EDGE_CASE_ROWS, (9, generate_text(60_000, 1)), (10, "-" * 300_000)]
    extra_cols = [
        lit("extra").alias(name) for name in ("key", "weight", "ids", "range", "start")
    ]
    packed_df = pack_along_curve(
        table(spark, rows).select("*", *extra_cols), vocabulary, 64
    )

    documents = []
    for piece in sort_and_check_contiguous(packed_df.collect(), 64):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [(row[0], [*plain_ids(row[1]), 0]) for row in rows]
    assert Counter(map(repr, documents)) == Counter(
        repr((n, len(ids), ids)) for n, ids in expected
    )

    token_stream = [token for _, _, ids in documents for token in ids]
    sequences = (
        assemble_sequences(packed_df, 64, pad_id=7).orderBy("sequence_id").collect()
    )
    pad_length = (
        0 if (len(token_stream) % 64).bit_count() <= 1 else -len(token_stream) % 64
    )
    assembled_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert assembled_ids.tolist() == token_stream + [7] * pad_length


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, vocabulary):
    languages = random.Random(0).choices(list(SYLLABLES), k=300)
    docs_df = corpus(
        spark, [generate_text(150, n, lang) for n, lang in enumerate(languages)]
    )
    pieces = sort_and_check_contiguous(
        pack_along_curve(docs_df, vocabulary).collect(), 1024
    )
    packed_languages = [languages[piece.doc_id] for piece in pieces if piece.start == 0]
    assert sum(a == b for a, b in pairwise(packed_languages)) > 0.85 * len(
        packed_languages
    )
    repartitioned_pieces = pack_along_curve(
        docs_df.repartition(3), vocabulary, task_tokens=6000
    ).collect()
    assert sort_and_check_contiguous(repartitioned_pieces, 1024) == pieces


def test_documents_are_sorted_by_copy_index_and_hilbert_key(
    spark, vocabulary, plain_ids
):
    texts = [generate_text(40, n, lang) for n, lang in enumerate([*SYLLABLES] * 40)]
    features = [(mix64(np.array(plain_ids(text))) % 2048).astype(int) for text in texts]
    counts = np.array(
        [np.bincount(doc_features, minlength=2048) for doc_features in features]
    )
    projection = np.random.default_rng(0).standard_normal((6, 2048))
    points = np.sqrt(counts / counts.sum(axis=1, keepdims=True)) @ projection.T
    keys = compute_hilbert_keys(128 / (1 + np.exp(-1.7 * points)), 7)
    copies = sorted(
        (copy_index, keys[n], n)
        for n in range(len(texts))
        for copy_index in range(1 + n % 3)
    )

    docs_df = table(spark, sorted((n, texts[n]) for *_, n in copies)).repartition(3)
    pieces = sort_and_check_contiguous(
        pack_along_curve(docs_df, vocabulary, task_tokens=999).collect(), 1024
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        n for *_, n in copies
    ]
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)


def test_duplicates_do_not_skew_partitions(spark, vocabulary):
    packed_df = pack_along_curve(
        corpus(spark, ["the same text"] * 2000), vocabulary, task_tokens=800
    )
    partition_sizes = packed_df.groupBy(spark_partition_id()).sum("length").collect()
    assert max(row[1] for row in partition_sizes) <= 1200


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_along_curve(corpus(spark, []), vocabulary).collect() == []


def test_report_matches_reference_tokens_on_sample_data(
    spark, sample_dir, sample_docs, plain_ids
):
    token_ids = {
        doc["doc_id"]: np.array([*plain_ids(doc["text"]), 0], "<u4")
        for doc in sample_docs
    }
    pieces = sort_and_check_contiguous(
        packing_report(spark, sample_dir).collect(), 1024
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
