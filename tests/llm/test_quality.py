"""Test text statistics against brute force, and learned quality rules against held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from aneroid.llm import quality, queries
from tests.llm.corpora import (
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _brute_force(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "#", "é|", "😀", " ", " ", " ", "\n", "\r\n", " ", "A"]
    rows = [(n, "".join(rng.choices(parts, k=3 * n))) for n in range(120)]
    rows += [
        (200, prose(1, 100_000, 40)),
        (201, "la " * 50_000),
        (202, "a a a"),
        (203, "a a a a"),
    ]
    rows += [
        (204, f"{prose(2, 25)} {prose(2, 25)} {prose(3, 50)}"),
        (None, "x"),
        (202, "a a a"),
    ]
    rows += edge_case_documents()
    stats_df = quality.compute_text_statistics(make_documents_df(spark, rows))
    assert to_sorted_tuples(
        stats_df.select("doc_id", *COUNTS).collect()
    ) == to_sorted_tuples((doc_id, *_brute_force(text)) for doc_id, text in rows)
    assert not re.search(
        "Python|Arrow|Pandas", stats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sequential_covering_recovers_known_rules_despite_label_noise(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.randrange(101), rng.randrange(101), rng.randrange(101))
        for n in range(3000)
    ]
    features_df = spark.createDataFrame(rows, "doc_id LONG, a LONG, b LONG, c LONG")
    is_low_quality = F.expr("a > 80 OR (b > 60 AND c <= 30)")
    noisy_df = features_df.withColumn(
        "quality", (is_low_quality == (F.col("doc_id") % 50 == 0)).cast("int")
    )
    model = quality.learn_rules(noisy_df, ("a", "b", "c"))
    assert (
        features_df.where(model.rejection().isNotNull() != is_low_quality).count() < 45
    )
    assert len(model.rules) <= 4


def test_held_out_predictions_match_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    classified_df = quality.classify_quality(
        queries.read(spark, sample_dir), labels_df.where("doc_id % 4 != 0")
    )
    held_out = (
        classified_df.join(labels_df, "doc_id")
        .where("doc_id % 4 = 0 AND n_words >= 50")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in held_out) >= 0.96 * len(
        held_out
    )


def test_applies_only_base_rule_without_usable_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, prose(1, 60)), (1, prose(1, 60)), (2, None), (None, prose(2, 60))]
    )
    labels_df = spark.createDataFrame(
        [(1, None), (None, 0), (2, 0), (2, 1)], "doc_id LONG, quality INT"
    )
    result = (
        quality.classify_quality(docs_df, labels_df).select("doc_id", "kept").collect()
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [(1, True), (1, True), (2, False), (None, True)]
    )
    assert (
        quality.classify_quality(make_documents_df(spark, []), labels_df).collect()
        == []
    )


def test_breaks_ties_by_feature_order_and_does_not_limit_rule_count(spark):
    features = [f"f{n}" for n in range(14)]
    feature_exprs = [
        f"int(id % 26 = {min(n, 12)}) * 10 AS {name}" for n, name in enumerate(features)
    ]
    training_df = spark.range(520).selectExpr(
        "id AS doc_id", "int(id % 26 > 12) AS quality", *feature_exprs
    )
    rules = quality.learn_rules(training_df, features).rules
    assert sorted(" AND ".join(map(str, rule)) for rule in rules) == sorted(
        f"{name} > 5" for name in features[:13]
    )


def test_query_reports_statistics_and_rejects_base_rule_failures(spark, sample_dir):
    texts = dict(queries.read(spark, sample_dir).select("doc_id", "text").collect())
    result = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: tuple(row[name] for name in COUNTS) for row in result} == {
        doc_id: _brute_force(text) for doc_id, text in texts.items()
    }
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in result
    )
