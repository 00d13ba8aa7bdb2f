"""Tests for secret scanning and the scan ledger. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from aneroid.llm import queries, secret_scan, skew
from aneroid.llm.secret_scan import BASE_RULES, Rule, read_ledger, scan_versions
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)

HEX = "0123456789abcdef" * 2
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _brute_force(text: str) -> list[tuple]:
    matches_by_kind = [
        (
            "assign",
            [m for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 8],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]),
    ]
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, (kind, matches) in enumerate(matches_by_kind)
        for m in matches
    )


@pytest.fixture(
    params=[None, skew.BITMAP_WORDS, 1],
    ids=["few blobs", "many blobs", "crowded bitmap"],
)
def every_plan(request, monkeypatch) -> None:
    if request.param:
        monkeypatch.setattr(secret_scan, "MAX_BROADCAST_BLOBS", 0)
        monkeypatch.setattr(skew, "BITMAP_WORDS", request.param)


def test_split_by_key_membership_separates_most_non_members_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BITMAP_WORDS", 8)
    df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("key"))
    splits = skew.split_by_key_membership(
        df, df.where("key IS NULL OR key < 50"), "key"
    )
    non_members, candidates = ([key for (key,) in split.collect()] for split in splits)
    assert {None, *range(1, 50)} < set(candidates) and len(candidates) < 200
    assert sorted(key or 0 for key in non_members + candidates) == list(range(1000))


def test_findings_match_brute_force(spark, tmp_path, every_plan):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEF",
        "abcd",
        HEX[:16],
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ] + edge_case_documents()
    rows += [(400, f"{prose(1, 100_000)} passwd={HEX}"), (None, HEX), (5, rows[5][1])]
    rows += [(1000 + n, f"a copy of {HEX}") for n in range(700)]
    result = scan_versions(
        make_documents_df(spark, rows), str(tmp_path / "ledger"), rules=BASE_RULES
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.findings))) for row in result
    ) == to_sorted_tuples((doc_id, _brute_force(text or "")) for doc_id, text in rows)


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, tmp_path, every_plan):
    ledger_path = str(tmp_path / "ledger")
    schema = "commit STRING, path STRING, text STRING"

    def scan(rows: list[tuple], rules) -> tuple[dict, int]:
        result = scan_versions(
            spark.createDataFrame(rows, schema), ledger_path, ("commit", "path"), rules
        )
        kinds_by_version = {
            (row.commit, row.path): [f.kind for f in row.findings]
            for row in result.collect()
        }
        return (
            kinds_by_version,
            read_ledger(spark, ledger_path).select(F.explode("rules")).count(),
        )

    history = [
        ("c1", "a", f"key {HEX}"),
        ("c2", "a", "key removed"),
        ("c2", "b", f"key {HEX}"),
    ]
    first_scan = scan(history, BASE_RULES)
    assert first_scan == (
        {("c1", "a"): ["hex"], ("c2", "a"): [], ("c2", "b"): ["hex"]},
        2 * 3,
    )
    assert scan(history, BASE_RULES) == first_scan

    history += [("c3", "c", f"key {HEX}"), ("c3", "a", "new")]
    kinds_by_version, n_scans = scan(
        history,
        (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{40,}"), Rule("word", "removed")),
    )
    assert n_scans == 2 * 3 + 2 * 2 + 4
    assert {version: kinds for version, kinds in kinds_by_version.items() if kinds} == {
        ("c2", "a"): ["word"]
    }


def test_additional_secret_formats_are_detected_and_redacted(spark, tmp_path):
    rows = [
        (1, f"é token = '{HEX}' then ghp_{'aZ1' * 12}."),
        (2, "see https://user:made-up-pw@example.org/x and Bearer " + "z" * 30),
        (3, "nothing here"),
        (4, None),
    ]
    docs = make_documents_df(spark, rows).select("doc_id", "text")
    scanned = docs.join(scan_versions(docs, str(tmp_path / "ledger")), "doc_id")
    redacted = scanned.select(
        "doc_id", secret_scan.redact(F.col("text"), F.col("findings"), "#")
    )
    assert dict(redacted.collect()) == {
        1: "é #' then #.",
        2: "see https#example.org/x and Bearer " + "z" * 30,
        3: "nothing here",
        4: None,
    }
    assert (
        scan_versions(make_documents_df(spark, []), str(tmp_path / "other")).collect()
        == []
    )


def test_rules_avoid_catastrophic_backtracking_on_near_matches():
    prefixes = [
        "eyJ-",
        "eyJ-aaaaaaaa.eyJ-",
        "token ",
        "://a:",
        "-----BEGIN A",
        "xoxb-",
        "AIza-",
        "Bearer ",
    ]
    for prefix in (*prefixes, "ghp_", "a" * 31 + " "):
        start_time = time.process_time()
        for rule in secret_scan.RULES:
            list(rule.spans(prefix * (1_000_000 // len(prefix))))
        assert time.process_time() - start_time < 10


def test_secret_spans_query_counts_and_lists_spans(spark, tmp_path):
    text = f"é token={HEX} AKIA{'A' * 12} eyJ-aaaaaaaa.eyJaaaaaaaa.bbbbbbbb"
    base_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in _brute_force(text)
    )
    assert to_sorted_tuples(
        queries.secret_spans(
            spark, write_data_dir(spark, tmp_path, [(1, text), (2, None)])
        ).collect()
    ) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},jwt:{text.index('eyJ')}:{len(text)}",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
