"""Queries that run the text operators with production settings on the tables in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
Where an operator returns full texts or token ids, its query reports their sizes and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.llm import (
    html_extraction,
    language,
    licences,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_alignment,
    toxicity,
    whitening,
)
from aneroid.session import new_scratch_path
from aneroid.sources.datasets import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Embeddings are quantized to integers before whitening, with a step of 1/1024 and this zero point.
EMBEDDING_STEPS, EMBEDDING_ORIGIN = 1024, 100_000
N_COMPONENTS = 8

# DuckDB SQL equivalent of repeated_words, over a view named documents.
REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelling
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def held_out() -> Column:
    """Return a predicate for the third of documents held out from language identification training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def piece_checksums(pieces_df: DataFrame) -> DataFrame:
    """Return each piece's boundaries and the CRC-32 of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return piece_checksums(
        packing.pack_documents(read(spark, data_dir), tokenizer_path())
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rule and the learned rules."""
    classified_df = quality.classify_quality(
        read(spark, data_dir), read(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, starting the scan from an empty ledger."""
    scanned_df = secret_scan.scan_versions(
        read(spark, data_dir), new_scratch_path(spark, "ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language proportions, training on two thirds of the corpus."""
    docs_df = read(spark, data_dir)
    return language.identify_languages(
        docs_df, language.fit(docs_df.where(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.to_json("language.proportions").alias("proportions"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return each document's word counts and a digest of the remaining text."""
    deduped_df = substring_dedup.remove_repeated_words(read(spark, data_dir))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    digest = F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read(spark, data_dir, "pages")
    extracted_df = html_extraction.extract_main_text(
        pages_df, html_extraction.fit(pages_df)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return near_dedup.near_copies(read(spark, data_dir))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of verbatim notices."""
    notices_df = licences.find_notices(read(spark, data_dir))
    verbatim_notices = F.filter("notices", lambda notice: notice["verbatim"])

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return notices_df.select(
        "doc_id",
        "n_words",
        F.size(verbatim_notices).cast("long").alias("n_base"),
        F.array_min(verbatim_notices["start"]).alias("first_word"),
        F.array_max(verbatim_notices["start"]).alias("last_word"),
        format_labels(verbatim_notices["label"]).alias("base_labels"),
        format_labels(F.concat("notices.label", "tags")).alias("labels"),
        F.greatest(
            F.array_max("notices.score"), (F.size("tags") > 0).cast("double")
        ).alias("score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte spans seen in earlier documents and return counts and a digest of the remaining bytes."""
    deduped_df = suffix_dedup.remove_repeated_bytes(read(spark, data_dir))
    return deduped_df.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    aligned_df = token_alignment.align(
        read(spark, data_dir), tokenizer_path(), tokenizer_path(file=PIECE_MODEL_FILE)
    )
    scores_df = token_alignment.score_links(
        aligned_df, token_alignment.translation_table(aligned_df)
    )
    formatted_df = token_alignment.format_groups(
        aligned_df, lambda groups: F.sha2(groups, 256)
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.col("groups"))
        .otherwise("")
        .alias("groups_sha256")
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return formatted_df.join(scores_df, "row_id").select("doc_id", *count_cols, digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the positive labels in an 80% split.

    The other labels in the training split are used only to estimate the class prior.
    """
    docs_df = read(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels_df = read(spark, data_dir, "labels").where(~is_held_out)
    is_toxic = F.col("toxic") == 1
    prior = train_labels_df.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return toxicity.score(
        docs_df, toxicity.fit(docs_df, train_labels_df.where(is_toxic), prior)
    ).select(
        "doc_id",
        F.nvl(is_held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def _scaled_squared_deviation(vectors_df: DataFrame, count: int) -> Column:
    """Compute the exact squared distance from ``count * x`` to the sum of all vectors; null on long overflow."""
    totals_df = (
        vectors_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .orderBy("pos")
    )
    sums = F.lit([total for _, total in totals_df.collect()]).cast("array<bigint>")
    diffs = F.zip_with(
        "x",
        sums,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's whitened values on the leading components, with fit diagnostics."""

    def quantize(value: Column) -> Column:
        return F.try_add(
            F.floor(value.cast("double") * EMBEDDING_STEPS), F.lit(EMBEDDING_ORIGIN)
        )

    embeddings_df = read(spark, data_dir, "embeddings").where(
        whitening.is_usable(F.col("embedding"))
    )
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("x")
    )
    model = whitening.fit(vectors_df, "x", N_COMPONENTS)
    valid_df = vectors_df.where(
        whitening.is_usable(F.col("x")) & (F.size("x") == len(model.mean))
    )
    whitened_df = whitening.whiten(
        valid_df.withColumn(
            "deviation", _scaled_squared_deviation(valid_df, model.count)
        ),
        model,
        "x",
    )
    components_df = whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return components_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )
