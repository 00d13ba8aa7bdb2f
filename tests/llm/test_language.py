"""Test language identification on held-out and mixed-language documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aneroid.llm import language, queries
from tests.llm.corpora import make_documents_df, edge_case_documents


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> language.LanguageModel:
    return language.fit(queries.read(spark, sample_dir).where(~queries.held_out()))


def _identify_languages(spark, model, rows) -> dict:
    return dict(
        language.identify_languages(make_documents_df(spark, rows), model)
        .select("doc_id", "language")
        .collect()
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    rows = predictions_df.join(queries.read(spark, sample_dir), "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 250
    assert all(0 <= row.score <= 1 for row in rows)


def test_estimates_language_proportions_in_mixed_documents(spark, sample_dir, model):
    docs_df = queries.read(spark, sample_dir).where(
        queries.held_out() & ~F.col("text").rlike("[|!#@]")
    )
    text_by_lang = dict(
        docs_df.where("n_chars > 3000")
        .groupBy("lang")
        .agg(F.min_by("text", "doc_id"))
        .collect()
    )
    rows = [
        (1, text_by_lang["en"][:2100] + " " + text_by_lang["fr"][:900]),
        (2, text_by_lang["de"][:3000]),
    ]
    rows += [
        (
            3,
            " ".join(
                text_by_lang[lang][:size]
                for lang, size in (("es", 1500), ("de", 900), ("en", 600))
            ),
        )
    ]
    predictions = _identify_languages(spark, model, rows)
    assert predictions[1].proportions == pytest.approx({"en": 0.7, "fr": 0.3}, abs=0.06)
    assert predictions[2].proportions == {"de": 1.0} and predictions[2].score > 0.99
    assert predictions[3].proportions == pytest.approx(
        {"es": 0.5, "de": 0.3, "en": 0.2}, abs=0.06
    )


def test_handles_edge_case_texts_without_affecting_other_rows(spark, model):
    rows = edge_case_documents(0) + [
        (20, "12 + 3 €"),
        (21, "der und die " * 100_000),
        (None, "the of and"),
    ]
    predictions = _identify_languages(spark, model, rows)
    assert [tuple(predictions[n]) for n in (0, 1, 2, 20)] == [("und", 0.0, {})] * 4
    assert (predictions[21].lang, predictions[None].lang) == ("de", "en")
    assert all(
        predictions[n] == predictions[n + 7] and predictions[n].lang in model.languages
        for n in range(3, 7)
    )
    assert _identify_languages(spark, model, []) == {}


def test_handles_tied_scores_and_empty_training_data(spark):
    def fit_model(rows):
        return language.fit(spark.createDataFrame(rows, "lang STRING, text STRING"))

    tied_model = fit_model(
        [("b", "same words"), ("a", "same words"), (None, "other"), ("c", None)]
    )
    prediction = _identify_languages(spark, tied_model, [(1, "same")])[1]
    assert (tied_model.languages, prediction.lang, prediction.score) == (
        ("a", "b"),
        "a",
        0.5,
    )
    assert _identify_languages(spark, fit_model([]), [(1, "words")])[1].lang == "und"


def test_scores_separate_unknown_scripts_and_gibberish_from_good_documents(
    spark, sample_dir, model
):
    # Synthetic Chinese and Russian sentences, plus random consonants.
    gibberish = "".join(random.Random(1).choices("bcdfghjklmnpqrstvwxz   ", k=600))
    texts = [
        "今天的天气很好，我们去河边散步。" * 9,
        "Сегодня река вышла из берегов и затопила луга. " * 9,
        gibberish,
    ]
    assert all(
        prediction.score < 0.2
        for prediction in _identify_languages(spark, model, enumerate(texts)).values()
    )
    labels_df = queries.read(spark, sample_dir, "labels")
    high_quality_df = (
        queries.read(spark, sample_dir).join(labels_df, "doc_id").where("quality = 1")
    )
    assert (
        language.identify_languages(high_quality_df, model)
        .where("language.score < 1 / 3")
        .count()
        <= 0.005 * high_quality_df.count()
    )


def test_selected_languages_match_brute_force_em_over_all_subsets(
    spark, sample_dir, model
):
    long_texts = [
        row.text
        for row in queries.read(spark, sample_dir)
        .where("n_chars > 1500")
        .orderBy("doc_id")
        .head(30)
    ]
    texts = [
        " ".join(
            text[: 200 + 150 * k]
            for k, text in enumerate(long_texts[n : n + 1 + n % 3])
        )
        for n in range(24)
    ]
    predictions = _identify_languages(spark, model, enumerate(texts))
    block = model.block(0)
    for doc_id, text in enumerate(texts):
        (scores, _), sizes = block.segments(pa.array([text]))
        likelihood = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-9
        candidates = []
        for subset in (s for size in range(1, 5) for s in combinations(range(4), size)):
            subset_likelihood = likelihood[:, subset]
            weights = np.ones(len(subset)) / len(subset)
            for _ in range(200):
                weights = (
                    sizes
                    @ (
                        subset_likelihood
                        * weights
                        / (subset_likelihood @ weights)[:, None]
                    )
                    / sizes.sum()
                )
            penalised_score = np.log(subset_likelihood @ weights).sum() - len(
                subset
            ) * language.PENALTY * (1 + np.log(len(sizes)))
            candidates.append(
                (penalised_score, [model.languages[n] for n in subset], weights)
            )
        assert predictions[doc_id].proportions == pytest.approx(
            dict(zip(*max(candidates)[1:])), abs=0.01
        )


def test_supports_hundreds_of_languages(spark):
    # Each synthetic language repeats its own small vocabulary.
    texts = [
        "".join(random.Random(n).choices("abcdefghijklmnopqrstuvwxyz    ", k=40)) * 6
        for n in range(300)
    ]
    training_rows = [(f"l{n:03d}", text) for n, text in enumerate(texts)]
    model = language.fit(
        spark.createDataFrame(training_rows, "lang STRING, text STRING")
    )
    predictions = _identify_languages(
        spark,
        model,
        [*enumerate(texts), (-1, texts[3] + texts[140] * 2 + texts[299]), (-2, None)],
    )
    assert (
        all(
            predictions[n].lang == f"l{n:03d}" and predictions[n].score > 0.9
            for n in range(300)
        )
        and predictions[-2].lang == "und"
    )
    assert predictions[-1].proportions == pytest.approx(
        {"l003": 0.25, "l140": 0.5, "l299": 0.25}, abs=0.05
    )
