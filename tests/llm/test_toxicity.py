"""Tests for positive-unlabelled (PU) toxicity classification. The insults are made-up words."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.llm import queries, toxicity
from tests.llm.corpora import (
    write_data_dir,
    make_documents_df,
    to_sorted_tuples,
    edge_case_documents,
    prose,
)

INSULTS = ["grobnik", "snärfle", "зюзик"]


def _presence(features: np.ndarray) -> toxicity.PresenceMatrix:
    return toxicity.PresenceMatrix(len(features), *np.nonzero(features))


def _corpus() -> list[tuple]:
    """Build a corpus in which every fifth document is toxic."""
    return [
        (n, prose(n, 10 + n % 90, 300) + f" {INSULTS[n % 3]}" * (n % 5 == 0))
        for n in range(1500)
    ]


def _ids(spark, ids):
    return spark.createDataFrame([(n,) for n in ids], "doc_id BIGINT")


def test_pu_risks_match_supervised_risks_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.random((40, 5)) < 0.4
    parameters = rng.normal(size=6)
    margins = features @ parameters[:-1] + parameters[-1]

    def evaluate_risks(weights: np.ndarray):
        return toxicity.compute_risks(
            weights, _presence(features[:10]), _presence(features), 0.25
        )

    supervised_risks = (
        np.log1p(np.exp(-margins[:10])).sum() / 40,
        np.log1p(np.exp(margins[10:])).sum() / 40,
    )
    for term, (risk, gradient) in enumerate(evaluate_risks(parameters)):
        assert risk == pytest.approx(supervised_risks[term])
        numerical_gradient = [
            (evaluate_risks(parameters + step)[term][0] - risk) / 1e-7
            for step in np.eye(6) * 1e-7
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_overfitting_cannot_drive_risk_below_zero():
    toxic = _presence(np.eye(50, dtype=bool))
    unlabelled = _presence(np.zeros((200, 50), bool))
    parameters = toxicity.train(toxic, unlabelled, 50, 0.3)
    assert (
        toxicity.compute_risks(np.append(np.full(50, 20), -5), toxic, unlabelled, 0.3)[
            1
        ][0]
        < -4
    )
    assert toxicity.compute_risks(parameters, toxic, unlabelled, 0.3)[1][
        0
    ] == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize("bounds", [{}, {"max_examples": 60, "max_unlabelled": 500}])
def test_flags_unlabelled_toxic_documents_without_false_positives(spark, bounds):
    rows = _corpus() + edge_case_documents()
    rows += [
        (None, "SNÄRFLE!"),
        (-5, f"{prose(1, 200_000, 300)} “Зюзик”"),
        _corpus()[0],
    ]
    docs = make_documents_df(spark, rows)
    model = toxicity.fit(
        docs, _ids(spark, [*range(0, 500, 5), 0, None, 77_777]), 0.2, **bounds
    )
    scored = toxicity.score(docs, model).select("doc_id", "toxicity").collect()
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert {doc_id for doc_id, score in scored if score >= 0.5} == {
        None,
        *range(-5, 1500, 5),
    }


def test_held_out_accuracy(spark, larger_sample_dir):
    scored = queries.toxicity_scores(spark, larger_sample_dir).where("held_out")
    rates_df = (
        scored.join(queries.read(spark, larger_sample_dir, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rate_by_label = dict(rates_df.collect())
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    true_label = (F.col("doc_id") % 5 == 0).cast("int")
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    results = []
    for name, label in [
        ("true", true_label),
        ("flipped", F.when(held_out, 1 - true_label).otherwise(true_label)),
    ]:
        labels = _ids(spark, range(900)).withColumn("toxic", label)
        data_dir = write_data_dir(spark, tmp_path / name, _corpus(), labels=labels)
        results.append(
            to_sorted_tuples(queries.toxicity_scores(spark, data_dir).collect())
        )
    assert results[0] == results[1] and [row[3] for row in results[0]] == [
        row[0] % 5 == 0 for row in results[0]
    ]


def test_handles_missing_positive_examples_and_empty_input(spark):
    docs = make_documents_df(spark, edge_case_documents())
    for positive_ids in ([], [9000]):
        scores = (
            toxicity.score(docs, toxicity.fit(docs, _ids(spark, positive_ids), 0.1))
            .select("toxicity")
            .collect()
        )
        assert [score for (score,) in scores] == pytest.approx(
            [0.1] * len(edge_case_documents()), abs=0.01
        )
    empty_df = make_documents_df(spark, [])
    assert (
        toxicity.score(
            empty_df, toxicity.fit(empty_df, _ids(spark, [1]), 0.0)
        ).collect()
        == []
    )
