"""Tests for tokenizer alignment against a reference that encodes whole texts and aligns token by token."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aneroid.llm import queries, token_alignment
from aneroid.llm.arrays import RaggedArray
from aneroid.llm.paired_tokens import TokenizerPair, tokenizer_pair
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)

PARTS = [
    *"aB7 '.,;\n\t\r\x00\x1fé中😀  \u0085▁",
    " the",
    "'s",
    "  ",
    "\n\n",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


def _tokenizer_paths() -> tuple[str, str]:
    return queries.tokenizer_path(), queries.tokenizer_path(
        file=queries.PIECE_MODEL_FILE
    )


@cache
def _reference_tokenizers():
    byte_tokenizer = Tokenizer.from_file(_tokenizer_paths()[0])
    byte_tokenizer.encode_special_tokens = True
    rank_lines = (
        Path(_tokenizer_paths()[0]).with_suffix(".tiktoken").read_bytes().splitlines()
    )
    id_to_bytes = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_lines)
    }
    return (
        byte_tokenizer,
        id_to_bytes,
        SentencePieceProcessor(model_file=_tokenizer_paths()[1]),
    )


def _aligned_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    byte_tokenizer, id_to_bytes, sp_model = _reference_tokenizers()
    a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = sp_model.encode(text)
    pieces = zip(b_ids, map(sp_model.id_to_piece, b_ids))
    a_bytes = [id_to_bytes[n] for n in a_ids]
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if sp_model.is_byte(n)
            else p.replace("▁", " ").encode()
        )
        for n, p in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {end: n for n, end in enumerate(accumulate(map(len, s), initial=0))}
        for s in (a_bytes, b_bytes)
    )
    return [
        (a_ids[a_index[x] : a_index[y]], b_ids[b_index[x] : b_index[y]])
        for x, y in pairwise(sorted(a_index.keys() & b_index))
    ]


def _brute_force(rows: list[tuple]) -> list[tuple]:
    groups = [_aligned_token_groups(text) for _, text in rows]
    links = [
        Counter((x, y) for a, b in doc_groups for x in a for y in b)
        for doc_groups in groups
    ]
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = Counter()
    result = []
    for (x, _), count in doc_freq.items():
        max_doc_freq[x] = max(max_doc_freq[x], count)
    for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        token_counts = [
            sum(len(group[side]) for group in doc_groups) for side in (0, 1)
        ]
        n_best = sum(
            n
            for pair, n in doc_links.items()
            if doc_freq[pair] == max_doc_freq[pair[0]]
        )
        count_sum = sum(n * doc_freq[pair] for pair, n in doc_links.items())
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        result.append(
            (
                doc_id,
                *token_counts,
                len(doc_groups),
                doc_links.total(),
                n_best,
                count_sum,
                digest,
            )
        )
    return result


def _corpus() -> list[tuple]:
    texts = [
        prose(1, 30),
        prose(1, 30),
        prose(2, 120_000),
        "a ▁ b",
        " two  spaces ",
        "".join(PARTS).replace("▁", ""),
    ]
    texts += ["=" * 3001, "b" + "ab" * 700, " " * 999, "0123456789" * 40]
    return [*enumerate(texts), (0, texts[0]), (None, "no id"), *edge_case_documents()]


@settings(max_examples=400)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for side, ids in enumerate(
        tokenizer_pair(*_tokenizer_paths()).encode(pa.array(texts, pa.string()))
    ):
        expected = [
            [n for group in _aligned_token_groups(text) for n in group[side]]
            for text in texts
        ]
        assert [
            ids.values[start:end].tolist() for start, end in pairwise(ids.bounds)
        ] == expected


@given(st.lists(st.tuples(*[st.sets(st.integers(1, 59))] * 2), max_size=4))
def test_group_ends_finds_all_shared_token_boundaries(boundary_pairs):
    def build_token_lengths(side: int) -> RaggedArray:
        lengths = [
            np.diff([0, *sorted(boundaries[side]), 60]) for boundaries in boundary_pairs
        ]
        return RaggedArray(
            np.concatenate([np.zeros(0, int), *lengths]),
            np.cumsum([0, *map(len, lengths)]),
        )

    expected = sorted(
        60 * n + boundary
        for n, (a, b) in enumerate(boundary_pairs)
        for boundary in a & b | {60}
    )
    for side, end_mask in enumerate(
        token_alignment.group_ends(build_token_lengths(0), build_token_lengths(1))
    ):
        assert (
            np.cumsum(build_token_lengths(side).values)[end_mask].tolist() == expected
        )


def test_long_span_without_shared_boundary_forms_one_group_with_aggregated_links(
    monkeypatch,
):
    n, bounds = 1_000_000, np.array([0, 1_000_000])
    end_masks = token_alignment.group_ends(
        *(RaggedArray(np.array([k, *[2] * (n - 2), 4 - k]), bounds) for k in (1, 2))
    )
    assert [np.flatnonzero(mask).tolist() for mask in end_masks] == [[n - 1]] * 2
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 30)
    groups = token_alignment._TokenGroups(
        np.arange(n) % 10, end_masks[0], np.zeros(n, int), bounds
    )
    blocks = list(token_alignment._links(groups, groups))
    assert (
        len(blocks) > 1
        and np.concatenate([weights for _, _, weights in blocks]).tolist()
        == [n * n // 100] * 100
    )


def test_aligned_tokens_query_matches_brute_force(spark, tmp_path, sample_dir):
    rows = _corpus() + list(
        map(tuple, queries.read(spark, sample_dir).select("doc_id", "text").collect())
    )
    result = queries.aligned_tokens(spark, write_data_dir(spark, tmp_path, rows))
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(_brute_force(rows))


def test_scores_are_independent_of_broadcast_limit(spark):
    aligned = token_alignment.align(
        make_documents_df(spark, _corpus()), *_tokenizer_paths()
    )
    table = token_alignment.translation_table(aligned)
    expected = [row[4:7] for row in _brute_force(_corpus())]
    for max_broadcast in (0, 100):
        scores = token_alignment.score_links(aligned, table, max_broadcast)
        assert to_sorted_tuples(scores.drop("row_id").collect()) == to_sorted_tuples(
            expected
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_handles_empty_input_and_documents_without_tokens(spark, tmp_path, rows):
    result = queries.aligned_tokens(spark, write_data_dir(spark, tmp_path, rows))
    assert to_sorted_tuples(result.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            queries.tokenizer_path(file="word_bpe_49k.json"), _tokenizer_paths()[1]
        )
