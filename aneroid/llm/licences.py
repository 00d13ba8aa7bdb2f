"""Detect licence notices using a positional index of their rarest words.

For each notice, the index stores the words with the highest inverse document frequency (IDF) in the
corpus and their offsets. Each occurrence of an indexed word votes for the start position it implies.
Positions with enough total weight are verified against the notice's required phrases.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.llm.columns import let, sanitise_text
from aneroid.llm.licence_notices import NOTICES, Notice

INDEXED_WORDS = 4
MIN_SCORE = 0.5
# Maximum number of words by which a required phrase may fall outside the notice's candidate span.
SLACK = 4
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN_SIGN = "\u212a"
# Patterns to capture an SPDX tag's expression, then strip its exceptions, operators and version suffixes.
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:[ \t(]*+([\w.+-]++(?:[ )]++(?:AND|OR|WITH)[ (]++[\w.+-]++){0,99}+)"
_SPDX_STRIP_PATTERN = (
    r"(?<=[ )])(?:with[ (]+[\w.+-]+|and|or)(?![\w.+-])|-only\b|-or-later\b|\.0\b"
)
_DOCUMENT_COLUMNS = ("doc_id", "checksum", "n_words", "tags")
_MATCH_COLUMNS = (*_DOCUMENT_COLUMNS, "notice", "label", "verbatim", "start")
_POSTING_SCHEMA = (
    "word STRING, notice INT, offset INT, weight DOUBLE, length INT, label STRING, "
    "phrases ARRAY<STRING>, verbatim BOOLEAN"
)


class _Posting(NamedTuple):
    word: str
    notice: int
    offset: int
    weight: float
    length: int
    label: str
    phrases: list[str]
    verbatim: bool


def _extract_words() -> Column:
    # The Kelvin sign is the only character outside A-Z that lower() maps to an ASCII letter.
    lowercased = F.lower(
        F.replace(sanitise_text(), F.lit(_KELVIN_SIGN), F.lit("\u00b0"))
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _extract_spdx_tags() -> Column:
    """Return the licence IDs in SPDX tags, normalised to the label format and joined by commas."""
    expressions = F.lower(
        F.array_join(
            F.regexp_extract_all(sanitise_text(), F.lit(_SPDX_TAG_PATTERN), 1), " "
        )
    )
    licence_ids = F.regexp_extract_all(
        F.regexp_replace(expressions, _SPDX_STRIP_PATTERN, ""),
        F.lit(r"\w(?:[\w.-]*\w)?"),
        0,
    )
    is_tagged = F.contains("text", F.lit("SPDX")) | F.contains("text", F.lit("spdx"))
    return F.when(
        is_tagged, F.array_join(F.sort_array(F.array_distinct(licence_ids)), ",")
    ).otherwise("")


def _count_document_frequencies(
    docs: DataFrame, notices: Sequence[Notice]
) -> tuple[int, dict[str, int]]:
    """Return the document count and the document frequency of each notice word found in the corpus."""
    vocabulary = sorted({word for notice in notices for word in notice.wording.split()})
    # Append a null sentinel to every document so that the same aggregation gives the document count.
    matched_words = F.array_append(
        F.array_intersect(_extract_words(), F.lit(vocabulary)), F.lit(None)
    )
    counts_df = (
        docs.select(F.explode(matched_words).alias("word")).groupBy("word").count()
    )
    frequencies = dict(counts_df.collect())
    return frequencies.pop(None, 0), frequencies


def _build_postings(docs: DataFrame, notices: Sequence[Notice]) -> list[_Posting]:
    """Build index postings for each notice's rarest words, weighted by normalised IDF.

    The rarest required word is always indexed, so every notice that is present gets a vote. Notices
    with a required word that is missing from the corpus cannot match and are skipped.
    """
    n_docs, frequencies = _count_document_frequencies(docs, notices)
    postings = []
    for notice_id, (label, wording, phrases) in enumerate(notices):
        words, required_phrases = wording.split(), list(phrases or [wording])
        required_words = set(" ".join(required_phrases).split())
        if not required_words <= frequencies.keys():
            continue
        candidate_offsets = [
            offset for offset, word in enumerate(words) if word in frequencies
        ]
        idf = {
            offset: math.log(1 + n_docs / frequencies[words[offset]])
            for offset in candidate_offsets
        }
        ranked_offsets = sorted(candidate_offsets, key=idf.get, reverse=True)
        anchor = next(
            offset for offset in ranked_offsets if words[offset] in required_words
        )
        other_offsets = [
            offset
            for offset in ranked_offsets
            if offset != anchor and idf[offset] >= idf[anchor] / 2
        ]
        indexed_offsets = [anchor, *other_offsets][:INDEXED_WORDS]
        total_idf = sum(idf[offset] for offset in indexed_offsets)
        metadata = (len(words), label, required_phrases, not phrases)
        postings += [
            _Posting(
                words[offset], notice_id, offset, idf[offset] / total_idf, *metadata
            )
            for offset in indexed_offsets
        ]
    return postings


def _compute_position_votes(docs: DataFrame, postings: list[_Posting]) -> DataFrame:
    """Return the implied notice ``start`` and a ``verified`` flag for each indexed word occurrence.

    A document with no indexed words is kept as a single row with null match columns.
    """
    indexed_words = sorted({posting.word for posting in postings})
    context_radius = SLACK + max((posting.length for posting in postings), default=0)

    def find_occurrences(words: Column) -> Column:
        def with_context(position: Column) -> Column:
            context_start = F.greatest(position - context_radius, F.lit(0))
            context = F.slice(words, context_start + 1, 2 * context_radius + 1)
            fields = {
                "place": position,
                "word": words[position],
                "first": context_start,
                "context": context,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        positions = F.transform(
            words, lambda word, position: F.when(word.isin(indexed_words), position)
        )
        occurrences = F.transform(F.array_compact(positions), with_context)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), occurrences.alias("found")
        )

    def pad_with_spaces(text: Column) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    # Keep only a context window per occurrence, so that the full text is not carried downstream.
    occurrence_cols = F.inline(F.array(let(_extract_words(), find_occurrences)))
    occurrences_df = docs.select(
        "doc_id",
        F.xxhash64(sanitise_text()).alias("checksum"),
        _extract_spdx_tags().alias("tags"),
        occurrence_cols,
    )
    postings_array = F.from_json(
        F.lit(json.dumps([p._asdict() for p in postings])),
        f"ARRAY<STRUCT<{_POSTING_SCHEMA}>>",
    )
    index_df = F.broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(F.inline(postings_array))
    )
    votes_df = occurrences_df.select(*_DOCUMENT_COLUMNS, F.inline_outer("found")).join(
        index_df, "word", "left"
    )
    votes_df = votes_df.withColumn(
        "start", (F.col("place") - F.col("offset")).cast("long")
    )

    relative_start = F.col("start") - F.col("first")
    slack = F.when(F.col("verbatim"), 0).otherwise(SLACK)
    span_start = F.greatest(relative_start - slack, F.lit(0))
    span_length = F.greatest(
        relative_start + F.col("length") + slack - span_start, F.lit(0)
    )
    span_text = pad_with_spaces(
        F.array_join(
            F.slice("context", (span_start + 1).cast("int"), span_length.cast("int")),
            " ",
        )
    )
    is_verified = F.forall(
        "phrases", lambda phrase: F.contains(span_text, pad_with_spaces(phrase))
    )
    return votes_df.select(
        *_MATCH_COLUMNS, "offset", "weight", is_verified.alias("verified")
    ).distinct()


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, SPDX ``tags`` and ``notices`` sorted by position.

    Each notice is ``(start, label, verbatim, score)``: its zero-based word offset, its licence, whether
    it requires an exact match, and the fraction of its indexed weight found at the expected positions.
    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.

    A null text has no words and no notices. Rows are deduplicated on ``doc_id`` (including nulls)
    and ``text``. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    candidates_df = (
        _compute_position_votes(docs, _build_postings(docs, notices))
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            F.least(F.round(F.sum("weight"), 6), F.lit(1.0)).alias("score"),
            F.bool_or("verified").alias("verified"),
        )
    )
    notice_struct = F.struct(
        F.greatest("start", F.lit(0)).alias("start"), "label", "verbatim", "score"
    )
    accepted_notice = F.when(
        F.col("verified") & (F.col("score") >= MIN_SCORE), notice_struct
    )
    matched_notices = F.sort_array(F.collect_list(accepted_notice)).alias("notices")
    tags = F.array_remove(F.split("tags", ","), "")
    return (
        candidates_df.groupBy(*_DOCUMENT_COLUMNS)
        .agg(matched_notices)
        .withColumn("tags", tags)
        .drop("checksum")
    )
