"""Tests for SentencePiece encoding with BPE dropout: library parity, batched vs. queue-based merging, round trips."""

from pathlib import Path
from unittest import mock

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm import merges, piece_model, queries
from stayline.llm.documents import resolve_vocabulary_path
from stayline.llm.merge_dropout import decode_pieces, encode_pieces
from stayline.plans.small import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents

TEXTS = st.lists(
    st.text(
        st.sampled_from("aeinst  \n.é日🙂") | st.characters(exclude_categories=["Cs"])
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path):
    return piece_model.PieceModel(Path(path).read_bytes())


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_texts(model, texts, dropout):
    ids, offsets = model.encode(
        [text.encode() for text in texts], np.arange(len(texts)) << 32, dropout
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None)
@given(TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [
        *(text.replace("▁", "") for text in texts),
        "internationalisation" * 20,
        " " * 150,
    ]
    assert encode_texts(model, texts, 0) == [library.encode(text) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1]))
def test_batched_merges_match_queue_based_merges_and_decode_losslessly(
    model, library, texts, dropout
):
    batched_ids = encode_texts(model, texts, dropout)
    with mock.patch.object(merges, "_LONGEST_SHORT_CHUNK", 0):
        assert encode_texts(model, texts, dropout) == batched_ids
    assert [library.decode(ids) for ids in batched_ids] == texts


def test_merges_are_skipped_at_dropout_rate(model):
    lengths = [len(ids) for ids in encode_texts(model, ["a"] * 20_000, 0.1)]
    assert lengths.count(2) / len(lengths) == pytest.approx(0.1, abs=0.01)


def test_edge_case_rows_round_trip_and_ids_depend_on_seed_not_partitioning(spark, path):
    def collect_ids(seed, num_partitions):
        actual = encode_pieces(
            documents(spark, EDGE_CASE_ROWS, num_partitions), path, seed=seed
        ).collect()
        assert all(row.lossless for row in actual)
        return bag((row.doc_id, tuple(row.ids)) for row in actual)

    assert collect_ids(1, 1) == collect_ids(1, 4) != collect_ids(2, 4)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), path), path
    )
    assert bag(decoded_df.collect()) == bag(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_decode_handles_null_special_and_invalid_ids(spark, path, library):
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("hi"), None, -5, 10**6, 2]),
        (4, [library["<0xC3>"]]),
    ]
    decoded_df = decode_pieces(
        create_local_df(spark, rows, "doc_id long, ids array<int>"), path
    )
    assert sorted(decoded_df.collect()) == [(1, ""), (2, ""), (3, "hi"), (4, "�")]


def test_bpe_dropout_query_applies_dropout_losslessly(
    spark, medium_dir, given_rows, library
):
    actual = {
        row.doc_id: row.ids
        for row in queries.run_bpe_dropout(spark, medium_dir).collect()
    }
    assert all(library.decode(actual[doc_id]) == text for doc_id, text in given_rows)
    assert (
        np.mean([actual[doc_id] != library.encode(text) for doc_id, text in given_rows])
        > 0.9
    )


def test_empty_table(spark, path):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), path), path).collect() == []
    )
