"""Test that sequence packing round-trips to the exact token IDs produced by the tokenizer."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aneroid.llm import packing, queries
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    edge_case_documents,
    prose,
)

PIECES = [
    "a",
    "é",
    "'s",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "1",
    ".",
    "я",
    "<|endoftext|>",
]
PIECES += ["the", "'", "ll", ",", "_", "*", "|>", "<", "\r", "²", "”"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_path())


def _ids(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=2000)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    ids = packing._load_encoder(queries.tokenizer_path()).encode(pa.array(texts), 0)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids.values, ids.bounds[1:-1])
    ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path)
        .encode("Two  Words\nhere", add_special_tokens=False)
        .ids
    )
    assert packing._CachingEncoder(path).encode(
        pa.array(["Two  Words\nhere"]), 7
    ).values.tolist() == [*expected, 7]


def test_packing_round_trips_documents_and_fills_sequences(spark, tokenizer):
    rows = (
        [(n, prose(n, 37 * n)) for n in range(30)]
        + [(99, prose(99, 50_000))]
        + edge_case_documents()
    )
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows), queries.tokenizer_path()
    )
    ids_by_doc = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.start, piece.offset) == (
            len(ids_by_doc[piece.doc_id]),
            len(ids_by_sequence[piece.sequence_id]),
        )
        assert (
            piece.length == len(_ids(piece.ids)) > 0
            and piece.start + piece.length <= piece.doc_tokens
        )
        ids_by_doc[piece.doc_id] += _ids(piece.ids)
        ids_by_sequence[piece.sequence_id] += _ids(piece.ids)
    assert ids_by_doc == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        for i, t in rows
    }
    assert {len(ids_by_sequence[n]) for n in range(len(ids_by_sequence) - 1)} == {1024}

    for sequence in packing.assemble_sequences(pieces_df).collect():
        ids = ids_by_sequence[sequence.sequence_id]
        assert _ids(sequence.ids) == ids + [0] * (1024 - len(ids))
        assert (
            sequence.n_tokens
            == len(ids)
            == sum(piece.length for piece in sequence.boundaries)
        )
    first_piece = (
        queries.piece_checksums(pieces_df).where("doc_id = 1 AND start = 0").first()
    )
    assert first_piece.ids_crc32 == zlib.crc32(
        np.array(ids_by_doc[1][: first_piece.length], "<u4").tobytes()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "")]
    pieces_df = packing.pack_documents(
        make_documents_df(spark, rows), queries.tokenizer_path()
    )
    [sequence] = packing.assemble_sequences(pieces_df).collect()
    assert len(sequence.boundaries) == 5 and len(_ids(sequence.ids)) == 8
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), queries.tokenizer_path()
        ).collect()
        == []
    )


def test_query_returns_checksum_for_each_piece(spark, tokenizer, tmp_path):
    ids = tokenizer.encode(prose(1, 500), add_special_tokens=False).ids + [0]
    pieces_df = queries.packed_pieces(
        spark, write_data_dir(spark, tmp_path, [(7, prose(1, 500))])
    )
    chunks = [
        np.array(ids[start : start + 1024], "<u4") for start in range(0, len(ids), 1024)
    ]
    expected = [
        (7, 1024 * n, len(chunk), zlib.crc32(chunk), len(ids), n, 0)
        for n, chunk in enumerate(chunks)
    ]
    assert sorted(map(tuple, pieces_df.collect())) == expected
