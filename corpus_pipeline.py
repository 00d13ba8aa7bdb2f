"""From raw documents to packed training sequences.

The pipeline drops documents with no clear language, removes near-duplicates, and drops documents
that contain a benchmark item. It then masks secrets and packs the texts. Each stage is materialized
in the shared folder, so losing an executor means recomputing at most one stage.

Every stage reads very long texts without truncation, drops any column outside ``COLUMNS`` regardless
of its name, and returns no rows for empty input.

    spark-submit --py-files aneroid.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.llm import decontamination, language, near_dedup, packing, secret_scan
from aneroid.llm.columns import sha256_digest, sanitise_text
from aneroid.llm.queries import held_out, read, tokenizer_path
from aneroid.llm.skew import split_by_key_membership
from aneroid.llm.staging import Workspace, small_batches
from aneroid.session import build_session, new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 1 / 3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confidently identified language, and fill in null ``lang`` values.

    The model is fitted on the documents' own labels; without any, all documents are dropped. Null or
    empty texts are dropped, ties are broken by language name, and duplicate rows are treated alike.
    """
    identified = language.identify_languages(
        docs.select(*COLUMNS), language.fit(docs.where(~held_out()))
    )
    high_confidence = identified.where(F.col("language.score") >= MIN_LANGUAGE_SCORE)
    return high_confidence.withColumn(
        "lang", F.coalesce("lang", "language.lang")
    ).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the lowest id in each near-duplicate group. Rows with a null id are dropped."""
    with small_batches(spark):
        canonical_docs = near_dedup.near_copies(docs).where("kept")
    return (
        docs.select(*COLUMNS)
        .join(canonical_docs, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose id matches a document containing a benchmark item. The match is null-safe."""
    with small_batches(spark):
        contaminated = decontamination.find_overlaps(
            docs, read(spark, sf_dir, "benchmark"), every_item=False
        )
    contaminated = contaminated.select(F.col("doc_id").alias("leaked"))
    return docs.select(*COLUMNS).join(
        contaminated, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti"
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each secret and update ``n_chars``. All rows and null values are preserved."""
    scanned = secret_scan.scan_versions(docs, new_scratch_path(spark, "ledger"))
    flagged_versions = Workspace(spark, "masking").store(
        "leaky", scanned.where(F.size("findings") > 0).distinct()
    )
    clean_docs, candidate_docs = split_by_key_membership(
        docs.select(*COLUMNS), flagged_versions, "doc_id"
    )
    same_version = F.col("doc_id").eqNullSafe(F.col("leaked")) & (
        sha256_digest(sanitise_text()) == F.col("blob")
    )
    with_findings = candidate_docs.join(
        flagged_versions.withColumnRenamed("doc_id", "leaked"), same_version, "left"
    )
    masked = with_findings.withColumn(
        "text", secret_scan.redact(F.col("text"), F.col("findings"))
    )
    n_chars = F.when(F.col("findings").isNull(), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return clean_docs.unionByName(
        masked.withColumn("n_chars", n_chars).select(*COLUMNS)
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments of 1024-token sequences, treating null text as empty."""
    with small_batches(spark):
        return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data folder's ``documents`` and return the packed segments."""
    workspace = Workspace(spark, "pipeline")
    docs, previous_stages = read(spark, sf_dir), []
    for name, stage in STAGES:
        docs = workspace.store(name, stage(spark, docs, sf_dir))
        workspace.discard(*previous_stages)
        previous_stages = [name]
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the packed sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    segments = run(build_session("corpus-pipeline"), args.data_dir)
    packing.assemble_sequences(segments).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
