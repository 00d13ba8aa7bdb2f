"""Word-level substring deduplication using a compacted De Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. A path
of repeated edges that no occurrence enters or leaves midway is compacted into one *unitig*, whose
source is its first occurrence. Edges are identified by hash, so every occurrence is verified against
the original text and removed only if an earlier one has the same words. After a hash collision, the
occurrences of a unitig can differ in content, and those variants are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm import arrays
from aneroid.llm.repeats import deduplicate_documents, find_shared_anchors
from aneroid.llm.skew import salted_join
from aneroid.llm.staging import Workspace

WINDOW_WORDS = 20
_BYTES_PER_WORD = 6


def _span_digest(words: list[bytes], start: int, count: int) -> bytes:
    return hashlib.blake2b(
        b" ".join(words[start : start + count]), digest_size=16
    ).digest()


def edge_occurrences(
    unique_docs: DataFrame, anchors: DataFrame, k: int, ngram_size: int, hash_bits: int
) -> DataFrame:
    """Return ``(edge, follower, doc_id, position)`` for each window that contains a shared anchor.

    ``follower`` is the edge starting at the next word, or null if the text ends or that edge cannot repeat.
    """

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            words = arrays.word_hashes(batch["text"], hash_bits)
            rows, positions = arrays.flatten_lists(batch["anchors"])
            offsets = words.bounds[rows] + positions.to_numpy()
            has_anchor = arrays.range_coverage_mask(
                len(words.values),
                np.maximum(offsets - (k - ngram_size), 0),
                offsets + 1,
            )
            is_candidate = has_anchor & words.fits(k)
            starts = np.flatnonzero(is_candidate)
            edge_hashes = arrays.hash_ngrams(words.values, k).view(np.int64)
            doc_rows = words.owners(starts)
            yield pa.record_batch(
                {
                    "edge": edge_hashes[starts],
                    "follower": pa.array(
                        edge_hashes[starts + 1], mask=~is_candidate[starts + 1]
                    ),
                    "doc_id": batch["doc_id"].take(doc_rows),
                    "position": (starts - words.bounds[doc_rows]).astype(np.int32),
                }
            )

    anchors_by_doc = anchors.groupBy("doc_id").agg(
        F.collect_list("position").alias("anchors")
    )
    schema = "edge BIGINT, follower BIGINT, doc_id BIGINT, position INT"
    return unique_docs.join(anchors_by_doc, "doc_id").mapInArrow(extract_edges, schema)


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated edge with its count, its first occurrence and its successor, if unique."""
    n = F.count("*")
    has_unique_successor = (F.count("follower") == n) & (
        F.min("follower") == F.max("follower")
    )
    edges = occurrences.groupBy("edge").agg(
        n.alias("multiplicity"),
        F.min(F.struct("doc_id", "position")).alias("source"),
        F.when(has_unique_successor, F.min("follower")).alias("follower"),
    )
    return edges.where(F.col("multiplicity") > 1).select(
        "edge", "multiplicity", "follower", "source.*"
    )


def build_unitigs(edges: DataFrame, k: int) -> DataFrame:
    """Return each maximal nonbranching path's first ``edge``, ``multiplicity``, source and ``n_words``.

    An edge extends a path if it is the only successor of an edge with the same multiplicity. The two
    then always occur together, so a path's edges are contiguous in its source document, and one
    join and one ordered pass can compact paths of any length.
    """
    successors = edges.dropna(subset="follower").selectExpr(
        "follower edge", "multiplicity", "true inner"
    )
    flagged_edges = edges.join(successors, ["edge", "multiplicity"], "left")
    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_edge = F.last(
        F.when(F.col("inner").isNull(), F.col("edge")), ignorenulls=True
    ).over(running_window)
    return (
        flagged_edges.withColumn("edge", first_edge)
        .groupBy("doc_id", "edge", "multiplicity")
        .agg(
            F.min("position").alias("position"),
            (F.count("*") + (k - 1)).cast("int").alias("n_words"),
        )
    )


def _with_span_digest(spans: DataFrame, unique_docs: DataFrame) -> DataFrame:
    """Add a digest of its words, ``spelling``, to each ``(edge, doc_id, position, n_words)`` span."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            rows, flat_spans = arrays.flatten_lists(batch["spans"])
            edge, position, n_words = flat_spans.flatten()
            digests, cached_row = [], None
            for row, start, count in np.stack(
                [rows, position, n_words], axis=1
            ).tolist():
                if row != cached_row:
                    words = batch["text"][row].as_py().encode().split()
                    cached_row = row
                digests.append(_span_digest(words, start, count))
            columns = [
                edge,
                batch["doc_id"].take(rows),
                position,
                n_words,
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["edge", "doc_id", "position", "n_words", "spelling"]
            )

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("edge", "position", "n_words")).alias("spans")
    )
    schema = "edge BIGINT, doc_id BIGINT, position INT, n_words INT, spelling BINARY"
    return unique_docs.join(spans_by_doc, "doc_id").mapInArrow(compute_digests, schema)


def _first_occurrences(hashed_spans: DataFrame) -> DataFrame:
    """Return the earliest span for each edge and digest."""
    first = F.min(F.struct("doc_id", "position", "n_words")).alias("first")
    return hashed_spans.groupBy("edge", "spelling").agg(first).select("edge", "first.*")


def _verify_repeats(
    spans: DataFrame, unique_docs: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Return the unitig occurrences, or windows within them, whose exact words also occur earlier."""
    join_keys = ["doc_id", "position"]
    hashed_spans = workspace.store("spelled", _with_span_digest(spans, unique_docs))
    sources = workspace.store("sources", _first_occurrences(hashed_spans))
    repeats = hashed_spans.join(sources, join_keys, "left_anti")
    collisions = sources.groupBy("edge").count().where("count > 1")
    if collisions.isEmpty():
        return repeats
    starts = F.explode(
        F.sequence("position", F.col("position") + F.col("n_words") - k)
    ).alias("position")
    candidates = sources.join(collisions, "edge", "left_semi").select(
        "edge", "doc_id", starts, F.lit(k).alias("n_words")
    )
    windows = workspace.store("windows", _with_span_digest(candidates, unique_docs))
    return repeats.unionByName(
        windows.join(_first_occurrences(windows), join_keys, "left_anti")
    )


def _remove_repeated_words(rows: DataFrame, k: int) -> DataFrame:
    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            text = arrays.utf8_bytes(batch["text"])
            starts, _ = arrays.find_word_spans(text, arrays.NOT_SPACE)
            words = arrays.RaggedArray(starts, np.searchsorted(starts, text.bounds))
            n_words = np.diff(words.bounds)
            is_removed = np.repeat(
                batch["is_copy"].to_numpy(False) & (n_words >= k), n_words
            )
            rows, spans = arrays.flatten_lists(batch["spans"])
            span_starts = words.bounds[rows] + spans.field("position").to_numpy()
            is_removed |= arrays.range_coverage_mask(
                len(is_removed),
                span_starts,
                span_starts + spans.field("n_words").to_numpy(),
            )
            removed_idx = np.flatnonzero(is_removed)
            doc_rows = words.owners(removed_idx)
            ends = np.minimum(
                np.append(starts, len(text.values))[removed_idx + 1],
                text.bounds[doc_rows + 1],
            )
            deduped_text = arrays.drop_masked(
                text,
                arrays.range_coverage_mask(len(text.values), starts[removed_idx], ends),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "n_removed": np.bincount(doc_rows, minlength=len(batch)),
                    "text": arrays.to_binary_array(deduped_text).cast(pa.string()),
                }
            )

    return rows.mapInArrow(
        remove_spans, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"
    )


def remove_repeated_words(
    docs: DataFrame, k: int = WINDOW_WORDS, hash_bits: int = 64
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    A word and its trailing whitespace are removed if the word is in a window of ``k`` words that also
    occurs earlier, either in a document with a smaller id or in the same document. Words are split
    on ASCII whitespace, and windows are matched against the input, before any removal. ``hash_bits``,
    the hash width per word, affects only performance.

    Null text is treated as empty. Duplicate rows count as one document and get the same result. Rows
    with a null id are returned unchanged, as are all but one of the distinct texts that share an id.
    Very long texts are searched in full, other columns are ignored, and empty input returns no rows.
    """
    if k < 2:
        raise ValueError("a window needs at least two words")
    workspace = Workspace(docs.sparkSession, "repeated_words")
    corpus = deduplicate_documents(docs, workspace)
    ngram_size = k // 2
    n_words = corpus.n_bytes // _BYTES_PER_WORD
    anchors = find_shared_anchors(
        corpus.originals,
        partial(arrays.word_hashes, bits=hash_bits),
        k,
        ngram_size,
        n_words,
    )
    anchors = workspace.store("anchors", anchors.drop("key"))
    occurrences = workspace.store(
        "occurrences",
        edge_occurrences(corpus.originals, anchors, k, ngram_size, hash_bits),
    )
    edges = workspace.store("edges", find_repeated_edges(occurrences))
    unitigs = workspace.store(
        "unitigs", build_unitigs(edges, k).select("edge", "multiplicity", "n_words")
    )
    workspace.discard("anchors", "edges")

    location = F.struct("doc_id", "position")
    matches = salted_join(
        occurrences.drop("follower"),
        unitigs,
        "edge",
        weight="multiplicity",
        spread=location,
    )
    matches = workspace.store("met", matches.drop("multiplicity"))
    workspace.discard("occurrences", "unitigs")
    repeats = _verify_repeats(matches, corpus.originals, k, workspace)
    span = F.struct("position", "n_words")
    spans = workspace.store(
        "spans", repeats.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    )
    workspace.discard("originals", "met", "spelled", "sources", "windows")
    return _remove_repeated_words(corpus.with_findings(spans), k)
