"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams. A document is modelled as a mixture in which
each short segment has one language. Expectation-maximisation estimates the proportions, and a
language is added to the mixture only if it improves the log likelihood by more than a penalty.
Segments that fit no language better than random n-grams are *out of distribution* and lower the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm.arrays import (
    RaggedArray,
    concat_ranges,
    rebatch_by_size,
    iter_text_slices,
    utf8_bytes,
)
from aneroid.llm.columns import sanitise_text
from aneroid.llm.staging import Workspace
from aneroid.session import materialize, ship_package

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
BUCKET_BITS = 16
# Number of languages broadcast at a time. Each language's lookup table takes half a megabyte.
LANGUAGES_PER_BLOCK = 128
SEGMENT_BYTES = 32
PENALTY = 4.0
# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.001
_N_BUCKETS = 1 << BUCKET_BITS
_DOC_COUNT_SLOT = len(NGRAM_ORDERS) * _N_BUCKETS
_EM_STEPS = 12
# Compensates for overlapping n-grams counting each byte several times.
_TEMPERING_FACTOR = 1 / max(NGRAM_ORDERS)
_MIN_LIKELIHOOD = 1e-9
_LOG_ZERO = -1e9
_SPACE = ord(" ")
_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_SHORTLIST_SCHEMA = "ARRAY<ARRAY<DOUBLE>>"
_PREDICTION_SCHEMA = "lang STRING, score DOUBLE, proportions MAP<STRING, DOUBLE>"


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _compute_ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets.

    Letters are lowercased and each run of other ASCII characters is collapsed to one space. The last
    four bytes are packed into one integer, so the n-gram order cannot exceed four.
    """
    padding = max(NGRAM_ORDERS) - 1
    encoded = utf8_bytes(pc.utf8_lower(texts))
    data = np.insert(_LETTERS.take(encoded.values), encoded.bounds[1:], _SPACE)
    starts = encoded.bounds + np.arange(len(encoded.bounds))
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = np.add.reduceat(keep_mask, starts[:-1], dtype=np.int64)
    bounds = np.append(0, np.cumsum(lengths))
    # Left-pad each text with spaces so that n-grams do not cross text boundaries.
    padded = np.insert(data[keep_mask], np.repeat(bounds[:-1], padding), _SPACE).astype(
        np.uint32
    )
    n_windows = len(padded) - padding
    windows = sum(
        padded[padding - lag : padding - lag + n_windows] << 8 * lag for lag in range(4)
    )
    padding_starts = bounds[1:-1] + padding * np.arange(len(lengths) - 1)
    windows = np.delete(
        windows, concat_ranges(padding_starts, np.full(len(padding_starts), padding))
    )
    ngrams = (windows & np.uint32((1 << 8 * order) - 1) for order in NGRAM_ORDERS)
    return [
        ngram * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS) for ngram in ngrams
    ], bounds


@dataclass(frozen=True)
class _LanguageBlock:
    """Log probabilities of the n-gram buckets, per order, for the language IDs in ``numbers``."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    floors: np.ndarray
    numbers: np.ndarray
    log_grams: np.ndarray

    def segments(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Segment each text and return the segments' per-language log likelihoods and sizes in bytes."""
        buckets, bounds = _compute_ngram_buckets(texts)
        counts = -(-np.diff(bounds) // SEGMENT_BYTES)
        starts = np.repeat(bounds[:-1], counts) + SEGMENT_BYTES * concat_ranges(
            counts * 0, counts
        )
        scores = np.zeros((len(starts), len(self.numbers)))
        for tables, bucket_ids in zip(self.log_grams, buckets):
            bucket_ids = bucket_ids.astype(np.intp)
            for lang_index, table in enumerate(tables):
                scores[:, lang_index] += np.add.reduceat(table.take(bucket_ids), starts)
        sizes = np.diff(starts, append=bounds[-1])
        return (
            RaggedArray(scores * _TEMPERING_FACTOR, np.append(0, np.cumsum(counts))),
            sizes,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: sorted language names, their log priors and the stored n-gram ``counts``.

    A segment is out of distribution for a language if its log likelihood per byte is below that language's floor.
    """

    languages: tuple[str, ...]
    log_prior: np.ndarray
    floors: np.ndarray
    counts: DataFrame

    def block(self, start: int) -> _LanguageBlock:
        """Build the lookup tables for up to ``LANGUAGES_PER_BLOCK`` languages from index ``start``."""
        names = self.languages[start : start + LANGUAGES_PER_BLOCK]
        grouped_counts = self.counts.where(F.col("lang").isin(*names)).groupBy("lang")
        table = grouped_counts.agg(
            F.collect_list(F.struct("slot", "n")).alias("counts")
        ).toArrow()
        counts = np.zeros((len(names), _DOC_COUNT_SLOT + 1))
        for name, slots in zip(table["lang"].to_pylist(), table["counts"]):
            counts[names.index(name), slots.values.field("slot").to_numpy()] = (
                slots.values.field("n").to_numpy()
            )
        ngram_counts = (
            counts[:, :-1]
            .reshape(len(names), len(NGRAM_ORDERS), _N_BUCKETS)
            .swapaxes(0, 1)
        )
        # Smooth after normalising so that unseen n-grams have the same probability in every language.
        probs = (
            ngram_counts / ngram_counts.sum(axis=2, keepdims=True)
            + _SMOOTHING / _N_BUCKETS
        )
        log_probs = np.ascontiguousarray(np.log(probs), np.float32)
        return _LanguageBlock(
            self.languages,
            self.log_prior,
            self.floors,
            start + np.arange(len(names)),
            log_probs,
        )


def fit(labelled_docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of rows with a non-null ``lang`` and a letter in ``text``."""

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(slots)), "slot": slots, "n": counts[slots]}
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in rebatch_by_size(batches):
            batch = batch.filter(_has_letter(batch["text"]))
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = [
                    np.bincount(b, minlength=_N_BUCKETS)
                    for b in _compute_ngram_buckets(texts)[0]
                ]
                totals[lang] = totals.get(lang, 0) + np.concatenate(
                    [*counts, [len(texts)]]
                )
                if len(totals) == LANGUAGES_PER_BLOCK:
                    yield from flush_counts(totals)
        yield from flush_counts(totals)

    workspace = Workspace(labelled_docs.sparkSession, "languages")
    training_df = labelled_docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitise_text().alias("text")
    )
    partial_counts_df = training_df.mapInArrow(
        count_ngrams, "lang STRING, slot BIGINT, n BIGINT"
    )
    counts_df = workspace.store(
        "counts", partial_counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    )

    # The baseline floor assumes uniformly random n-grams. A language with little training data will
    # encounter unseen n-grams at about its singleton rate (Good-Turing), so its floor is lowered.
    grouped_counts = counts_df.groupBy(
        "lang", F.expr(f"slot div {_N_BUCKETS}").alias("kind")
    )
    summary = sorted(
        grouped_counts.agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect()
    )
    totals, singletons = (
        np.array([row[2:] for row in summary], float)
        .reshape(-1, len(NGRAM_ORDERS) + 1, 2)
        .T
    )
    unseen_factor = np.maximum(singletons[:-1] / totals[:-1] / _SMOOTHING, 1)
    floors = -_TEMPERING_FACTOR * np.log(_N_BUCKETS * unseen_factor).sum(axis=0)
    languages = tuple(dict.fromkeys(row.lang for row in summary))
    return LanguageModel(
        languages, np.log(totals[-1] / max(totals[-1].sum(), 1)), floors, counts_df
    )


def _expectation_maximisation(
    likelihood: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    allowed_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture proportions over its allowed languages, and its log likelihood."""
    starts = np.cumsum(counts) - counts
    proportions = allowed_mask / allowed_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = likelihood * np.repeat(proportions, counts, axis=0)
        proportions = np.add.reduceat(
            joint * (sizes / joint.sum(axis=1))[:, None], starts
        )
        proportions /= proportions.sum(axis=1, keepdims=True)
    marginal = (likelihood * np.repeat(proportions, counts, axis=0)).sum(axis=1)
    return proportions, np.add.reduceat(np.log(marginal), starts)


def _estimate_mixtures(
    segments: RaggedArray, sizes: np.ndarray, log_prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's language proportions and the confidence in its top language."""
    scores, bounds = segments
    starts, counts = bounds[:-1], np.diff(bounds)
    likelihood = np.exp(scores - scores.max(axis=1, keepdims=True)) + _MIN_LIKELIHOOD
    monolingual_loglik = np.add.reduceat(np.log(likelihood), starts)
    proportions = np.eye(scores.shape[1])[
        (monolingual_loglik + log_prior).argmax(axis=1)
    ]
    loglik = (monolingual_loglik * proportions).sum(axis=1)
    penalty = PENALTY * (1 + np.log(counts))

    # The log likelihood is at most 0, so only documents below -penalty can gain from another language.
    active_docs = np.flatnonzero(-loglik > penalty)
    for _ in range(scores.shape[1] - 1):
        if not len(active_docs):
            break
        segment_indices = concat_ranges(starts[active_docs], counts[active_docs])
        active_likelihood = likelihood[segment_indices]
        n_segments = counts[active_docs]
        marginal = (
            active_likelihood * np.repeat(proportions[active_docs], n_segments, axis=0)
        ).sum(axis=1, keepdims=True)
        potential_gain = np.add.reduceat(
            np.log(np.maximum(active_likelihood / marginal, 1)),
            np.cumsum(n_segments) - n_segments,
        )
        allowed_mask = proportions[active_docs] > 0
        allowed_mask[
            np.arange(len(active_docs)),
            np.where(allowed_mask, -1, potential_gain).argmax(axis=1),
        ] = True
        new_proportions, new_loglik = _expectation_maximisation(
            active_likelihood, sizes[segment_indices], n_segments, allowed_mask
        )
        improved = new_loglik - loglik[active_docs] > penalty[active_docs]
        active_docs = active_docs[improved]
        proportions[active_docs], loglik[active_docs] = (
            new_proportions[improved],
            new_loglik[improved],
        )

    top_lang = proportions.argmax(axis=1)
    joint = likelihood * np.repeat(proportions, counts, axis=0)
    responsibility = joint[
        np.arange(len(joint)), np.repeat(top_lang, counts)
    ] / joint.sum(axis=1)
    log_posterior = (
        np.add.reduceat(scores * responsibility[:, None], starts) + log_prior
    )
    odds = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
    return proportions, odds[np.arange(len(odds)), top_lang] / odds.sum(axis=1)


def _score_candidate_languages(
    block: _LanguageBlock, texts: pa.Array, shortlists: pa.Array
) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return each text's candidate language IDs (shortlist plus block), segment scores and segment sizes."""
    (scores, bounds), sizes = block.segments(texts)
    width = pc.max(pc.list_value_length(shortlists)).as_py() or 0
    lang_ids = np.zeros((len(texts), width), int)
    prev_scores = np.full((len(scores), width), _LOG_ZERO)
    for row, shortlist in enumerate(
        shortlists.to_numpy(zero_copy_only=False) if width else ()
    ):
        stacked = np.stack(shortlist, axis=1)
        (
            lang_ids[row, : len(shortlist)],
            prev_scores[bounds[row] : bounds[row + 1], : len(shortlist)],
        ) = (stacked[0], stacked[1:])
    lang_ids = np.hstack([lang_ids, np.tile(block.numbers, (len(texts), 1))])
    return lang_ids, RaggedArray(np.hstack([prev_scores, scores]), bounds), sizes


def _update_shortlists(
    block: _LanguageBlock, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Return each text's selected languages and the runner-up, each as ``[lang_id, *segment_scores]``."""
    has_letter = _has_letter(texts)
    shortlists = [[] for _ in texts]
    if has_letter.any():
        lang_ids, segments, sizes = _score_candidate_languages(
            block, texts.filter(has_letter), earlier.filter(has_letter)
        )
        keep_mask = (
            _estimate_mixtures(segments, sizes, block.log_prior[lang_ids])[0] > 0
        )
        runners_up = np.where(
            keep_mask, -np.inf, np.add.reduceat(segments.values, segments.bounds[:-1])
        ).argmax(axis=1)
        keep_mask[np.arange(len(keep_mask)), runners_up] = True
        for i, (row, scores) in enumerate(
            zip(
                np.flatnonzero(has_letter),
                np.split(segments.values, segments.bounds[1:-1]),
            )
        ):
            shortlists[row] = list(np.vstack([lang_ids[i], scores]).T[keep_mask[i]])
    return pa.array(shortlists, pa.list_(pa.list_(pa.float64())))


def _predict_languages(
    block: _LanguageBlock, texts: pa.Array, shortlists: pa.Array
) -> pa.Array:
    is_scorable = _has_letter(texts) & bool(block.languages)
    names = pa.array([*block.languages, UNDETERMINED])
    top_lang = np.full(len(texts), len(block.languages))
    score = np.zeros(len(texts))
    lang_ids = np.zeros((0, 0), int)
    proportions = np.zeros((0, 0))
    if is_scorable.any():
        lang_ids, segments, sizes = _score_candidate_languages(
            block, texts.filter(is_scorable), shortlists.filter(is_scorable)
        )
        (scores, bounds), (proportions, confidence) = segments, _estimate_mixtures(
            segments, sizes, block.log_prior[lang_ids]
        )
        floors = (
            np.repeat(block.floors[lang_ids], np.diff(bounds), axis=0) * sizes[:, None]
        )
        recognised_bytes, total_bytes = np.add.reduceat(
            [sizes * (scores > floors).any(axis=1), sizes], bounds[:-1], axis=1
        )
        top_lang[is_scorable] = lang_ids[
            np.arange(len(lang_ids)), proportions.argmax(axis=1)
        ]
        score[is_scorable] = np.clip(
            proportions.max(axis=1) * confidence * recognised_bytes / total_bytes, 0, 1
        )
    rows, cols = np.nonzero(proportions)
    offsets = np.searchsorted(
        np.flatnonzero(is_scorable)[rows], np.arange(len(texts) + 1)
    ).astype(np.int32)
    proportions_map = pa.MapArray.from_arrays(
        offsets, names.take(lang_ids[rows, cols]), proportions[rows, cols]
    )
    fields = [names.take(top_lang), pa.array(score), proportions_map]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "proportions"])


def _apply_language_block(
    docs: DataFrame,
    block: _LanguageBlock,
    score_fn: Callable[..., pa.Array],
    schema: str,
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(schema)
    def score_texts(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_fn(broadcast_block.value, texts[chunk], earlier[chunk])
                for chunk in iter_text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so that a downstream filter on its result does not re-evaluate it.
    scored_df = docs.withColumn(
        "language", score_texts.asNondeterministic()(sanitise_text(), "language")
    )
    if score_fn is _update_shortlists:
        scored_df = materialize(scored_df)
        broadcast_block.destroy()
    return scored_df


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace a ``language`` struct column with fields ``lang``, ``score`` and ``proportions``.

    ``lang`` is the language with the largest proportion, with ties broken by name. ``score`` is the
    product of that proportion, the probability that this part of the text is in ``lang`` rather than
    another known language, and the fraction of the text that is in distribution. Each block of
    languages takes one pass over the data and is compared with each text's best candidates so far.

    Only ``text`` is read, row by row and without truncation. If it is null or has no letters, or the
    model is empty, ``lang`` is ``und`` with score 0 and no proportions. Empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn("language", F.array().cast(_SHORTLIST_SCHEMA))
    *earlier_starts, last_start = range(
        0, max(len(model.languages), 1), LANGUAGES_PER_BLOCK
    )
    for start in earlier_starts:
        docs = _apply_language_block(
            docs, model.block(start), _update_shortlists, _SHORTLIST_SCHEMA
        )
    return _apply_language_block(
        docs, model.block(last_start), _predict_languages, _PREDICTION_SCHEMA
    )
