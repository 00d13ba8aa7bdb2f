"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aneroid.llm import arrays, queries, substring_dedup, suffix_dedup
from aneroid.llm.repeats import minimizers, find_shared_anchors
from aneroid.llm.staging import Workspace
from aneroid.session import setting
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    COLLIDING_WORDS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)


def _corpus() -> list[tuple]:
    passage = prose(1, 60)
    base = prose(2, 300)
    rng = random.Random(3)
    rows = [
        (100 + n, f"{prose(10 + n, n % 30)} {passage} {prose(-n - 1, n % 7)}")
        for n in range(60)
    ]
    rows += [(200 + n, replace_random_words(base, n, n)) for n in range(12)]
    rows += [
        (300 + n, " ".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(12)
    ]
    rows += [
        (400, base),
        (-5, passage.replace(" ", "\n\t")),
        (401, "la " * 3000),
        (402, "la " * 19),
    ]
    rows += [
        (403, "la " * 19),
        (404, "é" * 40),
        (405, "è" + "é" * 30),
        (406, prose(4, 25) * 3),
    ]
    rows += [(407, " ".join(base.split()[:19])), (408, " ".join(base.split()[280:]))]
    rows += [
        (500, prose(5, 60_000)),
        (499, prose(5, 30_000) + " end"),
        (2**62, base + " tail"),
    ]
    return (
        rows
        + edge_case_documents()
        + [(400, base), (201, replace_random_words(base, 1, 1)), (None, base)]
    )


def _removal_masks(
    rows: list[tuple], tokenize, window_size: int, within_document: bool
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        tokens, seen_in_doc = tokenize(text or ""), set()
        masks[doc_id] = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            window = tokens[start : start + window_size]
            if window in seen or (within_document and window in seen_in_doc):
                masks[doc_id][start : start + window_size] = [True] * window_size
            seen_in_doc.add(window)
        seen |= seen_in_doc
    return masks


def _words(text: str) -> tuple[bytes, ...]:
    return tuple(text.encode().split())


@pytest.mark.parametrize(("k", "hash_bits"), [(20, 64), (3, 64), (20, 1)])
def test_remove_repeated_words_matches_brute_force(spark, k, hash_bits):
    rows = _corpus() + [
        (600 + n, f"{COLLIDING_WORDS[n > 0]} {prose(6, 19)}") for n in range(3)
    ]
    masks = _removal_masks(rows, _words, k, True)
    expected = []
    for doc_id, text in rows:
        words = _words(text or "")
        mask = masks.get(doc_id, [False] * len(words))
        expected.append(
            (
                doc_id,
                len(words),
                sum(mask),
                tuple(w for w, removed in zip(words, mask) if not removed),
            )
        )
    result = substring_dedup.remove_repeated_words(
        make_documents_df(spark, rows), k, hash_bits
    ).collect()
    assert to_sorted_tuples(
        (*row[:3], _words(row.text)) for row in result
    ) == to_sorted_tuples(expected)
    assert {row.text for row in result if row.doc_id == -5} == {dict(rows)[-5]}


def test_repeated_words_query_matches_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(str(Path(sample_dir) / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(queries.REPEATED_WORDS_SQL).to_arrow_table()
    assert_same_table(queries.repeated_words(spark, sample_dir).toArrow(), expected)


def test_build_unitigs_splits_paths_at_branches(spark):
    paths = {1: [1, 2, 3, 4, 5], 2: [1, 2, 3, 4, 5], 3: [9, 3, 4, 5]}
    rows = [
        (edge, (path + [None])[pos + 1], doc_id, pos)
        for doc_id, path in paths.items()
        for pos, edge in enumerate(path)
    ]
    occurrences = spark.createDataFrame(
        rows, "edge LONG, follower LONG, doc_id LONG, position INT"
    )
    unitigs = substring_dedup.build_unitigs(
        substring_dedup.find_repeated_edges(occurrences), k=20
    )
    assert to_sorted_tuples(unitigs.collect()) == [(1, 1, 2, 0, 21), (1, 3, 3, 2, 22)]


def _without_repeated_bytes(rows: list[tuple]) -> list[tuple]:
    masks = _removal_masks(rows, str.encode, 50, False)
    expected = []
    for doc_id, text in rows:
        data = (text or "").encode()
        mask = masks.get(doc_id, [False] * len(data))
        n_spans = sum(
            current and not previous for previous, current in zip([False, *mask], mask)
        )
        retained_bytes = bytes(byte for byte, removed in zip(data, mask) if not removed)
        expected.append((doc_id, len(data), sum(mask), n_spans, retained_bytes))
    return expected


@pytest.mark.parametrize("per_shard", [suffix_dedup.SNIPPETS_PER_SHARD, 200])
def test_remove_repeated_bytes_matches_brute_force(spark, monkeypatch, per_shard):
    monkeypatch.setattr(suffix_dedup, "SNIPPETS_PER_SHARD", per_shard)
    rows = _corpus()
    result = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows)
    ).collect()
    actual = [(*row[:4], bytes(row.kept)) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(_without_repeated_bytes(rows))


def test_periodic_text_is_deduplicated_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SNIPPETS_PER_SHARD", 200)
    monkeypatch.setattr(suffix_dedup, "_SNIPPETS_PER_PACK", 1)
    rng = random.Random(7)
    patterns = [
        "=",
        "la ",
        "ab",
        "é",
        "a longer period that is still shorter than 50. ",
    ]
    texts = (
        "|".join(
            rng.choice(patterns) * rng.choice([10, 17, 49, 50, 400]) for _ in range(4)
        )
        for _ in range(25)
    )
    rows = [*enumerate(texts), (30, "=" * 20_000), (31, "+" * 20_000)]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        result = suffix_dedup.remove_repeated_bytes(
            make_documents_df(spark, rows)
        ).collect()
    actual = [(*row[:4], bytes(row.kept)) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(_without_repeated_bytes(rows))


def test_periodic_text_does_not_skew_shards(spark):
    docs = make_documents_df(spark, [(1, "=" * 20_000), (2, "la " * 9000)]).select(
        "doc_id", "text"
    )
    anchors = find_shared_anchors(docs, arrays.utf8_bytes, 50, 25, 50_000)
    snippets = suffix_dedup.extract_anchored_snippets(docs, anchors, 50, 25)
    assert snippets.dropna(subset="key").count() < 50


def _stored_snippets(spark, monkeypatch, rows: list[tuple]) -> list:
    """Run byte deduplication, assert that it matches brute force, and return the staged snippets."""
    snippets, original_store = [], Workspace.store

    def spy_store(workspace, name, table):
        stored = original_store(workspace, name, table)
        if name == "snippets":
            snippets.extend(stored.collect())
        return stored

    monkeypatch.setattr(Workspace, "store", spy_store)
    result = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows)
    ).collect()
    actual = [(*row[:4], bytes(row.kept)) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(_without_repeated_bytes(rows))
    return snippets


def test_duplicated_passages_produce_few_snippets_with_little_overlap(
    spark, monkeypatch
):
    texts = [prose(n, 2000) for n in range(3)]
    rows = list(
        enumerate(
            texts + [replace_random_words(text, n, 10) for n, text in enumerate(texts)]
        )
    )
    snippets = _stored_snippets(spark, monkeypatch, rows)
    n_bytes = sum(len(text) for _, text in rows)
    assert 0 < len(snippets) < n_bytes / 200
    assert sum(len(row.bytes or b"") for row in snippets) < 1.3 * n_bytes


def test_long_periodic_text_produces_few_snippets(spark, monkeypatch):
    rows = [
        (1, "=" * 250_000),
        (2, "ab " * 40_000 + "=" * 70_000),
        (3, "b " + "ab " * 25_000),
    ]
    snippets = _stored_snippets(spark, monkeypatch, rows)
    assert 0 < len(snippets) < 200
    assert sum(len(row.bytes or b"") for row in snippets) < 10_000


def test_line_repeated_only_within_one_document_produces_no_snippets(
    spark, monkeypatch
):
    rows = [(n, "\n".join([prose(n, 100)] * 3)) for n in range(4)]
    assert _stored_snippets(spark, monkeypatch, rows) == []


def test_passage_frequent_in_only_one_task_is_detected_in_other_tasks(spark):
    passage = prose(1, 30)
    rows = [(n, f"{prose(10 + n, 20)} {passage} {prose(50 + n, 20)}") for n in range(6)]
    rows.append((3000, " ".join(f"{passage} {n}" for n in range(20))))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result = suffix_dedup.remove_repeated_bytes(
            make_documents_df(spark, rows)
        ).collect()
    actual = [(*row[:4], bytes(row.kept)) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(_without_repeated_bytes(rows))


def test_repeated_bytes_query_matches_brute_force_on_sample_documents(
    spark, sample_dir
):
    rows = list(
        map(tuple, queries.read(spark, sample_dir).select("doc_id", "text").collect())
    )
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in _without_repeated_bytes(rows)
    ]
    assert to_sorted_tuples(
        queries.repeated_bytes(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "remove",
    [substring_dedup.remove_repeated_words, suffix_dedup.remove_repeated_bytes],
)
def test_handles_empty_input_and_duplicate_doc_ids(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    rows = [(1, prose(1, 40)), (1, prose(2, 40)), (2, prose(1, 40)), (3, prose(2, 40))]
    result = remove(make_documents_df(spark, rows)).collect()
    assert sorted((row.n_removed > 0, row.doc_id == 1) for row in result) == [
        (False, False),
        (False, True),
        (False, True),
        (True, False),
    ]


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_dedup.suffix_array(np.array(symbols, np.int64)).tolist() == expected


@given(
    st.lists(st.integers(1, 2), min_size=1, max_size=25),
    st.integers(1, 8),
    st.integers(1, 60),
)
def test_suffix_array_sorts_to_given_depth(pattern, n_repeats, depth):
    symbols = pattern * n_repeats + pattern[::-1] + pattern * n_repeats
    order = suffix_dedup.suffix_array(np.array(symbols), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(symbols))) and prefixes == sorted(prefixes)


def test_suffix_array_supports_large_alphabet():
    symbols = random.Random(1).choices([1, 7, 3_000_000], k=200)
    expected = sorted(range(200), key=lambda start: symbols[start:])
    assert suffix_dedup.suffix_array(np.array(symbols)).tolist() == expected


@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=5))
def test_identical_windows_share_a_minimizer(texts):
    units = arrays.utf8_bytes(pa.array(texts))
    positions, _ = minimizers(units, 6, 3)
    shared_offsets: dict[bytes, set] = {}
    for start in np.flatnonzero(units.fits(6)):
        offsets = {pos - start for pos in positions if start <= pos <= start + 3}
        window = units.values[start : start + 6].tobytes()
        shared_offsets[window] = shared_offsets.get(window, offsets) & offsets
    assert all(shared_offsets.values())


@given(
    st.lists(
        st.sampled_from([0, 1, 7, 2**59 - 1, 2**59, 2**61, 2**63 - 1, -1]), max_size=12
    )
)
def test_argsort_keys_sorts_with_or_without_unused_bits(keys):
    order = arrays.argsort_keys(np.array(keys, np.int64))
    assert sorted(order) == list(range(len(keys))) and [
        keys[index] for index in order
    ] == sorted(keys)


@given(st.lists(st.text("a \0", min_size=3, max_size=9), min_size=1, max_size=4))
def test_flag_repeated_prefixes_distinguishes_trailing_null_bytes_and_spaces(texts):
    flags = suffix_dedup.flag_repeated_prefixes(
        arrays.utf8_bytes(pa.array(texts)), np.arange(len(texts)), 3
    )
    assert flags.tolist() == [
        pos + 3 <= len(text)
        and any(text[pos : pos + 3] in earlier for earlier in texts[:row])
        for row, text in enumerate(texts)
        for pos in range(len(text))
    ]
