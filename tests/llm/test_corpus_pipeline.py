"""Test the corpus pipeline stages in order, using synthetic documents and a fake credential."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import CLASHING_COLUMNS, replace_random_words, prose

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BENCHMARK_ITEM = prose(99, 30)


def _write_data_dir(spark, path, rows) -> str:
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {c: F.lit(1) for c in CLASHING_COLUMNS.split()}
    )
    docs_df.write.parquet(str(path / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_filters_or_updates_expected_documents(spark, tmp_path):
    texts = {n: prose(n, 200) for n in range(1, 7)} | {
        10: None,
        11: "123 456",
        12: replace_random_words(prose(1, 200), 1, 2),
        13: f"{prose(13, 50)} {BENCHMARK_ITEM}",
        14: f"{prose(14, 50)} password=made-up-value end",
        15: prose(15, 30_000),
        None: prose(16, 50),
    }
    rows = [
        (n, text, None if n == 2 else "xx", None, len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = _write_data_dir(spark, tmp_path, [*rows, rows[2]])
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == spark.createDataFrame([], SCHEMA).dtypes
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    dropped_ids = [
        before - after
        for before, after in zip([set(texts), *ids_by_stage], ids_by_stage)
    ]
    assert dropped_ids == [{10, 11}, {12, None}, {13}, set()]
    final_docs = {row.doc_id: row for row in docs_df.collect()}
    assert (
        docs_df.count() == len(final_docs)
        and final_docs[2].lang == "xx"
        and final_docs[3].text == texts[3]
    )
    assert final_docs[14].text.endswith(" [SECRET] end") and final_docs[
        14
    ].n_chars == len(final_docs[14].text)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(final_docs)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_data_dir(spark, tmp_path, [])).collect() == []
    )


def test_language_filter_drops_all_documents_when_none_are_labelled(spark, tmp_path):
    docs_df = spark.createDataFrame([(1, prose(1, 50), None, None, None)], SCHEMA)
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path)).collect()
        == []
    )
