"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import pytest

from aneroid.llm import near_dedup, queries
from tests.llm.corpora import (
    COLLIDING_WORDS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)


def _shingles(text: str | None) -> set[str]:
    words = [word.decode() for word in (text or "").encode().lower().split()]
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


def _brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: _shingles(text) for doc_id, text in rows if doc_id is not None}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if not shingles[a].isdisjoint(shingles[b]) and 100 * len(
            shingles[a] & shingles[b]
        ) >= 75 * len(shingles[a] | shingles[b]):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if c == max_id else c for doc_id, c in components.items()
            }
    return [
        (i, len(_shingles(text)), components.get(i), components.get(i) == i)
        for i, text in rows
    ]


def _corpus() -> list[tuple]:
    base = prose(1, 400)
    shared_passage = prose(2, 80)
    words = prose(3, 900).split()
    rows = [(n, replace_random_words(base, n, 3 + n % 12)) for n in range(70)] + [
        (70, base),
        (71, base.upper()),
    ]
    rows += [
        (100 + n, f"{prose(100 + n, 4 + n % 25)} {shared_passage}") for n in range(60)
    ]
    rows += [(300 - n, " ".join(words[20 * n : 20 * n + 200])) for n in range(30)]
    rows += [(400 + n, prose(400 + n, 150)) for n in range(20)]
    # Pairs with Jaccard similarity exactly at the 0.75 threshold, and just below it.
    rows += [
        (500, prose(5, 8)),
        (501, prose(5, 7)),
        (502, prose(6, 404)),
        (503, prose(6, 304)),
    ]
    rows += [
        (504, prose(7, 404)),
        (505, prose(7, 303)),
        (506, "É b"),
        (507, "é B"),
        (508, "é  b"),
    ]
    rows += [
        (600, prose(8, 40_000)),
        (-600, replace_random_words(prose(8, 40_000), 1, 500)),
    ]
    rows += [
        (700 + n, text)
        for n, text in enumerate([*COLLIDING_WORDS, *map(prose, range(40), [1] * 40)])
    ]
    return rows + edge_case_documents() + [(70, base), (None, base)]


@pytest.mark.parametrize(
    ("block_size", "hash_bits"), [(near_dedup.BLOCK_SIZE, 64), (8, 64), (8, 4)]
)
def test_groups_match_brute_force(spark, monkeypatch, block_size, hash_bits):
    monkeypatch.setattr(near_dedup, "BLOCK_SIZE", block_size)
    rows = _corpus()
    result = near_dedup.near_copies(
        make_documents_df(spark, rows),
        near_dedup.SimilarityConfig(word_hash_bits=hash_bits),
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(_brute_force(rows))


@pytest.mark.parametrize("has_centre", [True, False])
def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch, has_centre):
    comparison_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    base = prose(1, 300)
    # Document 0 comes first in the candidate lists. If has_centre is False, it matches no other document.
    rows = [
        (0, replace_random_words(base, 0, 2 if has_centre else 14)),
        (7, prose(2, 30)),
    ]
    rows += [(n, replace_random_words(base, n, 2)) for n in range(1, 600)]
    result = near_dedup.near_copies(make_documents_df(spark, rows)).collect()
    assert len(result) == 601
    assert len({row.component_id for row in result if row.doc_id == 7}) == 1
    assert sum(row.component_id == (0 if has_centre else 1) for row in result) >= 598
    assert sum(comparison_counts) < (700 if has_centre else 3000)


def test_prunes_templated_pages_and_finds_pairs_at_threshold(spark, monkeypatch):
    comparison_counts = []
    original_confirmed = near_dedup._confirmed
    original_tiles = near_dedup._tiles

    def make_spy(func, id_column: str):
        return lambda df, *args: comparison_counts.append(
            df.where(f"{id_column} >= 0").count()
        ) or func(df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", make_spy(original_confirmed, "dst"))
    monkeypatch.setattr(near_dedup, "_tiles", make_spy(original_tiles, "doc_id"))
    # Jaccard similarity is 0.70 between any two pages, and exactly 0.75 within each near-duplicate pair.
    pages = [(n, f"{prose(0, 244)} {prose(1 + n, 51)}") for n in range(1200)]
    pairs = [(-1 - n, prose(5000 + n // 2, 404 if n % 2 else 304)) for n in range(1000)]
    result = near_dedup.near_copies(make_documents_df(spark, pages + pairs)).collect()
    assert {row.doc_id for row in result if row.kept} == {
        *range(1200),
        *range(-1000, 0, 2),
    }
    assert sum(comparison_counts) < 1200


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = list(
        map(tuple, queries.read(spark, sample_dir).select("doc_id", "text").collect())
    )
    assert to_sorted_tuples(
        queries.near_copy_groups(spark, sample_dir).collect()
    ) == to_sorted_tuples(_brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.near_copies(make_documents_df(spark, [])).collect() == []
