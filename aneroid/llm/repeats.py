"""Candidate filtering for the search for duplicate text windows.

Neither of the two steps causes false negatives. Exact duplicates of an earlier document are excluded
first, since all their windows repeat. Of the rest, only windows containing a *shared anchor* remain:
each window selects its n-gram with the smallest hash (its minimizer), and identical windows select
identical n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm.arrays import RaggedArray, hash_ngrams, run_start_mask, rebatch_by_size
from aneroid.llm.columns import sha256_digest, sanitise_text
from aneroid.llm.skew import KeyOccurrences, find_repeated_occurrences
from aneroid.llm.staging import Workspace

_VERSION_KEY = ["doc_id", "digest"]
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _document_versions(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "doc_id",
        sha256_digest(sanitise_text()).alias("digest"),
        sanitise_text().alias("text"),
    )


@dataclass(frozen=True)
class Corpus:
    """Documents classified as exact duplicates or ``originals``; ``n_bytes`` is the originals' total text size."""

    docs: DataFrame
    roles: DataFrame
    originals: DataFrame
    n_bytes: int

    def with_findings(self, findings_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text`` and ``is_copy``, left-joined with its findings."""
        annotations_df = self.roles.join(findings_df, "doc_id", "left")
        joined_df = (
            _document_versions(self.docs)
            .join(annotations_df, _VERSION_KEY, "left")
            .drop("digest")
        )
        return joined_df.fillna({"is_copy": False})


def deduplicate_documents(docs_df: DataFrame, workspace: Workspace) -> Corpus:
    """Deduplicate documents by text, keeping the lowest id, and store the result as ``originals``.

    Duplicate rows count as one document. If different texts share an id, the one with the smallest
    SHA-256 is canonical; the others are excluded from deduplication, as are rows with a null id.
    """
    versions_df = _document_versions(docs_df.where(F.col("doc_id").isNotNull()))
    version = F.struct("digest", F.octet_length("text").alias("n_bytes"))
    canonical_df = (
        versions_df.select("doc_id", version.alias("v"))
        .groupBy("doc_id")
        .agg(F.min("v").alias("v"))
    )
    canonical_df = workspace.store("owners", canonical_df.select("doc_id", "v.*"))
    min_ids_df = canonical_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(False).alias("is_copy")
    )
    roles_df = workspace.store(
        "roles",
        canonical_df.join(min_ids_df, _VERSION_KEY, "left").fillna({"is_copy": True}),
    )
    workspace.discard("owners")
    unique_df = roles_df.where(~F.col("is_copy"))
    originals_df = (
        versions_df.join(unique_df, _VERSION_KEY, "left_semi")
        .dropDuplicates(_VERSION_KEY)
        .drop("digest")
    )
    n_bytes = unique_df.agg(F.sum("n_bytes")).first()[0] or 0
    return Corpus(
        docs_df,
        roles_df.drop("n_bytes"),
        workspace.store("originals", originals_df),
        n_bytes,
    )


def minimizers(
    tokens: RaggedArray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all window minimizers, breaking ties by leftmost position."""
    hashes = hash_ngrams(tokens.values, ngram_size)
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    valid_minima = minima[tokens.fits(window_size)[: len(minima)]]
    positions = (valid_minima[run_start_mask(valid_minima)] & _POSITION_MASK).view(
        np.int64
    )
    return positions, hashes[positions].view(np.int64)


def find_shared_anchors(
    originals_df: DataFrame,
    tokenize: Callable[[pa.Array], RaggedArray],
    window_size: int,
    ngram_size: int,
    n_tokens: int,
) -> DataFrame:
    """Return ``(key, doc_id, position)`` for each repeated minimizer in a corpus of about ``n_tokens`` tokens."""

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[KeyOccurrences]:
        for batch in rebatch_by_size(batches):
            tokens = tokenize(batch["text"])
            positions, keys = minimizers(tokens, window_size, ngram_size)
            row_indices = tokens.owners(positions)
            yield KeyOccurrences(
                keys,
                batch["doc_id"].to_numpy()[row_indices],
                positions - tokens.bounds[row_indices],
            )

    return find_repeated_occurrences(
        originals_df, extract_minimizers, 2 * n_tokens // (window_size - ngram_size + 2)
    )
