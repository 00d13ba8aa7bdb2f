"""Scoring toxicity from confirmed toxic examples and unlabelled text, with no clean examples.

Moderation confirms what is toxic, but rarely what is not. Unlabelled text is a mixture, with a
known share of toxic documents, the *prior*. So the loss on clean text can be estimated as the loss
on unlabelled text less the prior's share of that on the examples. A model that learns its examples
by heart drives that estimate below zero. Non-negative positive-unlabelled learning (Kiryo et al.,
2017) holds it at zero, and steps back whenever it has fallen below.

The classifier is logistic, over whether a text has each of the words that the examples use
markedly more often than the whole corpus does. Its weights are never negative, so no amount of
harmless text can hide an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm import arrays
from aneroid.llm.columns import sanitise_text
from aneroid.llm.counting import KeyCounts, count_keys
from aneroid.llm.staging import Workspace
from aneroid.llm.words import hash_words
from aneroid.session import ship_package

# The classifier is fitted on at most this many confirmed and unlabelled documents, drawn by a hash
# of their ids. Word frequencies are counted over the whole corpus.
MAX_EXAMPLES = 50_000
MAX_UNLABELLED = 200_000
MAX_WORDS = 4096
# A word is a feature if this many examples have it, this many times as many as by chance, and with
# this G statistic. The model keeps the MAX_WORDS with the highest.
MIN_EXAMPLES_PER_WORD = 2
MIN_LIFT = 1.5
MIN_SURPRISE = 10.0
STEPS, STEP_SIZE = 400, 0.1
# The L1 penalty on each weight, in units of one example's loss.
PENALTY = 0.2


@dataclass(frozen=True)
class PresenceMatrix:
    """A sparse table of ``n_rows`` texts: text ``rows[i]`` has the word ``columns[i]``."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        """Each text's sum of its words' weights and the bias, which is the last parameter."""
        return (
            np.bincount(self.rows, parameters[self.columns], self.n_rows)
            + parameters[-1]
        )

    def mean_gradient(self, slopes: np.ndarray, n_words: int) -> np.ndarray:
        """The gradient of a mean loss that has these ``slopes`` at the texts' margins."""
        return np.append(
            np.bincount(self.columns, slopes[self.rows], n_words), slopes.sum()
        ) / max(self.n_rows, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the ``words`` that count, and their weights followed by the bias."""

    words: np.ndarray
    parameters: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        return _sigmoid(
            build_presence_matrix(texts, pd.Index(self.words)).margins(self.parameters)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _distinct_text_word_pairs(
    words: arrays.RaggedArray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text and the number of one of its words; -1 is no number."""
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs = np.sort((rows << 32 | numbers)[numbers >= 0])
    return np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 32)


def build_presence_matrix(texts: pa.Array, vocabulary: pd.Index) -> PresenceMatrix:
    """Which words of the vocabulary each whole text has."""
    rows = [np.zeros(0, int)]
    columns = [np.zeros(0, int)]
    for part in arrays.iter_text_slices(texts):
        words = hash_words(texts[part])
        owners, numbers = _distinct_text_word_pairs(
            words, vocabulary.get_indexer(words.values.view(np.int64))
        )
        rows.append(owners + part.start)
        columns.append(numbers)
    return PresenceMatrix(len(texts), np.concatenate(rows), np.concatenate(columns))


def compute_risks(
    parameters: np.ndarray,
    toxic: PresenceMatrix,
    unlabelled: PresenceMatrix,
    prior: float,
) -> list[tuple[float, np.ndarray]]:
    """The logistic risk on toxic text and the prior-corrected one on clean text, each with its gradient."""
    n_words = len(parameters) - 1
    known = toxic.margins(parameters)
    mixed = unlabelled.margins(parameters)
    missed = np.logaddexp(0, -known).mean(), toxic.mean_gradient(
        -_sigmoid(-known), n_words
    )
    rightly_flagged = np.logaddexp(0, known).mean(), toxic.mean_gradient(
        _sigmoid(known), n_words
    )
    flagged = np.logaddexp(0, mixed).mean(), unlabelled.mean_gradient(
        _sigmoid(mixed), n_words
    )
    return [
        (prior * missed[0], prior * missed[1]),
        (
            flagged[0] - prior * rightly_flagged[0],
            flagged[1] - prior * rightly_flagged[1],
        ),
    ]


def _log_odds(prior: float) -> float:
    share = min(max(prior, 1e-9), 1 - 1e-9)
    return float(np.log(share / (1 - share)))


def train(
    toxic: PresenceMatrix, unlabelled: PresenceMatrix, n_words: int, prior: float
) -> np.ndarray:
    """The weights and the bias that minimise the non-negative risk, by projected Adam steps."""
    parameters = np.append(np.zeros(n_words), _log_odds(prior))
    penalty = np.append(np.full(n_words, PENALTY * prior / toxic.n_rows), 0)
    drift, spread = np.zeros((2, n_words + 1))
    for step in range(1, STEPS + 1):
        (_, toxic_gradient), (clean_risk, clean_gradient) = compute_risks(
            parameters, toxic, unlabelled, prior
        )
        gradient = penalty + (
            toxic_gradient + clean_gradient if clean_risk >= 0 else -clean_gradient
        )
        drift += 0.1 * (gradient - drift)
        spread += 0.01 * (gradient**2 - spread)
        direction = (
            drift / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= STEP_SIZE * min(1, 3 * (1 - step / STEPS)) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters


def _document_frequencies(texts: DataFrame) -> DataFrame:
    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        for batch in arrays.rebatch_by_size(batches):
            words = hash_words(batch["text"])
            numbers, hashes = pd.factorize(words.values)
            yield hashes, np.bincount(
                _distinct_text_word_pairs(words, numbers)[1], minlength=len(hashes)
            )

    return count_keys(texts.select("text"), tallies)


def _select_vocabulary(
    examples: DataFrame, n_examples: int, texts: DataFrame, n_texts: int
) -> np.ndarray:
    """The words that most clearly occur in more examples than their share of the corpus would give."""
    seen = _document_frequencies(examples).where(F.col("n") >= MIN_EXAMPLES_PER_WORD)
    usual = _document_frequencies(texts).select(
        "key", (F.col("n") * (n_examples / n_texts)).alias("expected")
    )
    surprise = F.expr("2 * (n * ln(n / expected) - n + expected)")
    telling = seen.join(usual, "key").where(
        (F.col("n") > MIN_LIFT * F.col("expected")) & (surprise >= MIN_SURPRISE)
    )
    return (
        telling.orderBy(surprise.desc(), "key")
        .limit(MAX_WORDS)
        .toArrow()["key"]
        .to_numpy()
    )


def _sample_presence_matrix(
    texts: DataFrame, words: np.ndarray, limit: int
) -> PresenceMatrix:
    """The words of the ``limit`` texts with the lowest ``draw``."""

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = build_presence_matrix(batch["text"], pd.Index(words))
            bounds = np.searchsorted(found.rows, np.arange(found.n_rows + 1))
            numbers = pa.ListArray.from_arrays(bounds, found.columns.astype(np.int32))
            yield pa.record_batch({"draw": batch["draw"], "words": numbers})

    numbered = texts.select("draw", "text").mapInArrow(
        number_words, "draw DOUBLE, words ARRAY<INT>"
    )
    lists = numbered.orderBy("draw", "words").limit(limit).toArrow()["words"]
    rows, columns = arrays.flatten_lists(lists.combine_chunks())
    return PresenceMatrix(len(lists), rows, columns.to_numpy())


def fit(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Learn from the documents whose ``doc_id`` is in ``confirmed``, and from all as unlabelled text.

    ``prior`` is the share of all documents that are toxic, confirmed or not. The weights are fitted
    on at most ``max_examples`` and ``max_unlabelled`` documents.

    A null text is empty, a repeated row counts each time, and other columns are ignored. Null and
    unknown ids in ``confirmed`` are passed over. With no example, every text scores the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be a share, from 0 to 1")
    workspace = Workspace(docs.sparkSession, "toxicity")
    draw = (F.xxhash64(F.col("doc_id").cast("long")) / 2.0**64 + 0.5).alias("draw")
    texts = docs.select("doc_id", draw, sanitise_text().alias("text"))
    chosen = (
        confirmed.select("doc_id", draw)
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .drop("draw")
    )
    examples = workspace.store(
        "examples", texts.join(F.broadcast(chosen), "doc_id", "left_semi")
    )
    words = np.zeros(0, np.int64)
    parameters = np.array([_log_odds(prior)])
    if n_examples := examples.count():
        n_texts = texts.count()
        words = _select_vocabulary(examples, n_examples, texts, n_texts)
        drawn = texts.where(F.col("draw") <= max_unlabelled / n_texts)
        toxic = _sample_presence_matrix(examples, words, max_examples)
        parameters = train(
            toxic,
            _sample_presence_matrix(drawn, words, max_unlabelled),
            len(words),
            prior,
        )
    workspace.discard("examples")
    return ToxicityModel(words, parameters)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add, or replace, ``toxicity``: from 0 to 1, the chance that the row's whole text is toxic.

    Only ``text`` is read, row by row, so equal texts tie. A null or empty text scores as any
    without a telling word, and a very long one by all its words. No rows give no rows.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    # Marked so that later uses of the score do not compute it a second time.
    return docs.withColumn("toxicity", toxicity.asNondeterministic()(sanitise_text()))
