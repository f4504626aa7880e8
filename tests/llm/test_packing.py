"""Tests for tokenization, Hilbert curve keys and sequence packing in Hilbert order."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayline.llm import packing, queries
from stayline.llm.byte_bpe import ByteBpe
from stayline.llm.documents import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents

FRAGMENTS = [
    *" \n\t\xa0\u2003\x85a'.,!|7é×ω日",
    "  ",
    "it",
    "'s",
    "<|endoftext|>",
    "internationalisation" * 6,
]


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ByteBpe(Path(path).read_bytes())


def assert_contiguous(pieces, seq_len):
    """Assert that the pieces fit their sequences with no gaps or overlaps, and return them in stream order."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    starts = itertools.accumulate((piece.length for piece in pieces), initial=0)
    for piece, start in zip(pieces, starts, strict=False):
        assert (piece.sequence_id, piece.offset) == divmod(
            start, seq_len
        ) and 0 < piece.length <= seq_len - piece.offset
    return pieces


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = packing.compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(
    spark, path, ids_of, as_if_large
):
    packed_df = packing.pack_documents(documents(spark, EDGE_CASE_ROWS), path, 100)
    pieces = assert_contiguous(packed_df.collect(), 100)
    assert pieces == assert_contiguous(
        packing.pack_documents(
            documents(spark, EDGE_CASE_ROWS[::-1], 1), path, 100
        ).collect(),
        100,
    )
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )
    rebuilt = []
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, []))
        assert piece.start == len(rebuilt[-1][1])
        rebuilt[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert bag((doc_id, *ids) for doc_id, ids in rebuilt) == bag(
        (doc_id, *ids_of(text), 1) for doc_id, text in EDGE_CASE_ROWS
    )

    token_stream = [token_id for _, ids in rebuilt for token_id in ids]
    sequences = (
        packing.assemble_sequences(packed_df, -1, 100).orderBy("sequence_id").collect()
    )
    assert [token_id for row in sequences for token_id in row.input_ids][
        : len(token_stream)
    ] == token_stream


@pytest.mark.parametrize(("n_documents", "padding"), [(3, 5), (4, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, n_documents, padding
):
    packed_df = packing.pack_documents(
        documents(spark, [(i, "") for i in range(n_documents)]), path, 8
    )
    ones = [1] * n_documents
    assert packing.assemble_sequences(packed_df, 0, 8).collect() == [
        (0, ones + [0] * padding, list(range(n_documents)), ones)
    ]


def test_packing_query_places_similar_documents_together(
    spark, medium_dir, given_rows, ids_of
):
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in given_rows
    }
    pieces = assert_contiguous(
        queries.run_sequence_packing(spark, medium_dir).collect(), 2048
    )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    language_by_doc = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    languages = [language_by_doc[piece.doc_id] for piece in pieces if piece.start == 0]
    random_match_rate = sum(
        (languages.count(lang) / len(languages)) ** 2 for lang in set(languages)
    )
    assert (
        np.mean([left == right for left, right in itertools.pairwise(languages)])
        > random_match_rate + 0.3
    )


def test_empty_table(spark, path):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(documents(spark, []), path), 0
        ).collect()
        == []
    )
