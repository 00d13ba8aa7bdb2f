"""Quality rules learned from labelled documents, as a decision list of threshold conditions.

Sequential covering learns one rule at a time. Each rule is grown by adding the threshold with the
highest FOIL gain on two thirds of the labelled rows, then pruned on the remaining third. Covered
rows are removed before the next rule is learned. Every count is a Spark aggregate over all labelled
rows, and the final list compiles to a single ``CASE WHEN``.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.llm.columns import let, sanitise_text
from aneroid.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Features are integers from 0 to 100, so their histograms stay small at any scale.
FEATURES = (
    "symbol_percent",
    "capital_percent",
    "digit_percent",
    "non_letter_percent",
    "repeat_percent",
    "dup_line_percent",
    "distinct_word_percent",
    "mean_word_length",
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, is_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with a truncated hash in the high bits and the
    position in the low bits. Only those with a duplicate hash are then sorted and compared as text.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed_value: Column) -> Column:
        position = packed_value.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(position)).alias("words"),
            position.alias("place"),
        )

    positions = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    packed = F.transform(
        positions, lambda pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), 31) + pos
    )
    candidates = let(
        F.sort_array(packed),
        lambda arr: _find_adjacent_duplicates(arr, lambda x: F.shiftright(x, 31)),
    )
    sorted_ngrams = F.sort_array(F.transform(candidates, unpack_ngram))
    duplicates = let(
        sorted_ngrams,
        lambda ngrams: _find_adjacent_duplicates(ngrams, lambda ngram: ngram["words"]),
    )
    covered = F.transform(
        duplicates,
        lambda ngram: F.array(*(ngram["place"] + i for i in range(_WINDOW_WORDS))),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _percent(numerator_col: str, denominator_col: str) -> Column:
    return F.floor(100 * F.col(numerator_col) / F.greatest(denominator_col, F.lit(1)))


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``FEATURES`` and whether it fails the fixed base rule.

    Words are split on ASCII whitespace. A text fails the base rule if it has fewer than 50 words, or
    if more than half of its words are in repeated trigrams. A null text has no words, so all its
    counts are 0. Rows are processed independently, including duplicates and rows with a null id.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs_df.select("doc_id", sanitise_text().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            "unusual": F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""),
        }
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("unusual", f"[^{char_class}]+", ""))

    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(r"#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_non_letters": F.length(F.regexp_replace("unusual", r"\p{L}+", "")),
    }
    counts_df = tokenized_df.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    mean_word_length = F.floor(F.col("word_chars") / F.greatest(n_words, F.lit(1)))
    return counts_df.withColumns(
        {
            "symbol_percent": _percent("n_symbols", "word_chars"),
            "capital_percent": _percent("n_capitals", "word_chars"),
            "digit_percent": _percent("n_digits", "word_chars"),
            "non_letter_percent": _percent("n_non_letters", "word_chars"),
            "repeat_percent": _percent("n_repeat_words", "n_words"),
            "dup_line_percent": _percent("n_dup_lines", "n_lines"),
            "distinct_word_percent": _percent("n_distinct_words", "n_words"),
            "mean_word_length": F.least(mean_word_length, F.lit(100)),
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        }
    )


class Condition(NamedTuple):
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: int

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def _matches_rule(rule: Rule) -> Column:
    return reduce(
        operator.and_, (F.expr(str(condition)) for condition in rule), F.lit(True)
    )


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def rejection(self) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule), " AND ".join(map(str, rule))
            )
        return case_expr


def _candidate_splits(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[float, int, Condition]]:
    """Yield each split's FOIL gain, false positive count and condition, using a single aggregation."""
    values_df = df.select(
        "bad", "good", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    bins = sorted(
        values_df.groupBy("feature", "value").agg(F.sum("bad"), F.sum("good")).collect()
    )
    for feature_index, histogram in groupby(bins, key=operator.itemgetter(0)):
        _, values, bad_counts, good_counts = zip(*histogram)
        total_bad = sum(bad_counts)
        total_good = sum(good_counts)
        thresholds = [(low + high) // 2 for low, high in zip(values, values[1:])]
        for threshold, bad_below, good_below in zip(
            thresholds, accumulate(bad_counts), accumulate(good_counts)
        ):
            side_counts = {
                False: (bad_below, good_below),
                True: (total_bad - bad_below, total_good - good_below),
            }
            for above, (true_pos, false_pos) in side_counts.items():
                if true_pos:
                    lift = (
                        true_pos
                        * (total_bad + total_good)
                        / ((true_pos + false_pos) * total_bad)
                    )
                    yield true_pos * math.log2(lift), false_pos, Condition(
                        features[feature_index], above, threshold
                    )


def _grow_rule(df: DataFrame, features: Sequence[str]) -> Rule:
    """Add conditions until no good row matches or the best gain no longer exceeds its description length."""
    rule: Rule = ()
    while splits := list(_candidate_splits(df.where(_matches_rule(rule)), features)):
        gain, false_pos, condition = max(splits, key=operator.itemgetter(0))
        if gain <= (math.log2(len(splits)) if rule else 0):
            break
        rule += (condition,)
        if not false_pos:
            break
    return rule


def _prune_rule(df: DataFrame, rule: Rule, min_support: int) -> Rule:
    """Return the best prefix on the pruning fold, or an empty rule if none has enough support and precision."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    agg_exprs = [
        F.coalesce(F.sum(F.when(_matches_rule(prefix), F.col(label))), F.lit(0))
        for prefix in prefixes
        for label in ("bad", "good")
    ]
    counts_by_fold = {
        row[0]: row[1:] for row in df.groupBy("pruning").agg(*agg_exprs).collect()
    }
    grow_counts, prune_counts = (
        counts_by_fold.get(fold, [0] * len(agg_exprs)) for fold in (False, True)
    )
    candidates = []
    for i, prefix in enumerate(prefixes):
        n_bad, n_good = prune_counts[2 * i : 2 * i + 2]
        total_bad = n_bad + grow_counts[2 * i]
        total_good = n_good + grow_counts[2 * i + 1]
        if n_bad >= n_good and total_bad >= max(min_support, 2 * total_good):
            candidates.append(
                ((n_bad - n_good) / (n_bad + n_good + 2), -len(prefix), prefix)
            )
    return max(candidates, default=((),))[-1]


def learn_rules(
    labelled_df: DataFrame, features: Sequence[str] = FEATURES, *, min_support: int = 3
) -> DecisionList:
    """Learn a decision list over integer ``features`` that rejects rows whose ``quality`` is 0.

    Rules are added until one fails the pruning test.

    Rows with a null ``quality`` or feature are dropped, and folds are assigned by hashing ``doc_id``.
    Ties favour the earlier feature, the lower threshold and the shorter rule. If there are no bad
    rows or no good rows, the list is empty and rejects nothing.
    """
    is_bad = F.col("quality") == 0
    is_pruning_fold = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")
    grouped = labelled_df.dropna(subset=["quality", *features]).groupBy(
        is_pruning_fold, *features
    )
    remaining_df = materialize(
        grouped.agg(F.count_if(is_bad).alias("bad"), F.count_if(~is_bad).alias("good"))
    )
    rules: list[Rule] = []
    while True:
        unpruned_rule = _grow_rule(remaining_df.where(~F.col("pruning")), features)
        rule = unpruned_rule and _prune_rule(remaining_df, unpruned_rule, min_support)
        if not rule:
            break
        rules.append(rule)
        remaining_df = remaining_df.where(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def classify_quality(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each row's statistics, a ``kept`` flag and the matching learned rule in ``rejected_by``.

    ``labels_df`` has ``doc_id`` and ``quality`` (0 means bad). Rules are learned from rows that pass the
    base rule, and a document with conflicting labels counts as bad. Long texts are not truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    stats_df = materialize(compute_text_statistics(docs_df))
    doc_labels_df = labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_rules(
        stats_df.where(~F.col("base_failed")).join(doc_labels_df, "doc_id")
    )
    classified_df = stats_df.withColumn("rejected_by", rules.rejection())
    return classified_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
