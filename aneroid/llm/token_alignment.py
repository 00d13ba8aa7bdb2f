"""Align two tokenizations of the same text for cross-tokenizer model distillation.

A *shared boundary* is a byte offset where a token ends in both tokenizations, and the tokens between
two such boundaries form a *group*. Groups are found by divide and conquer: search for a shared boundary
near the middle of an interval, then recurse on both halves. An interval without one is a group.

Within a group, every A token is *linked* to every B token. Counting the documents in which each
pair of ids is linked gives a translation table between the two vocabularies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.llm import arrays
from aneroid.llm.arrays import RaggedArray
from aneroid.llm.columns import sanitise_text
from aneroid.llm.counting import KeyCounts, count_keys, sum_by_key
from aneroid.llm.paired_tokens import TOKEN_ID_DTYPE, tokenizer_pair
from aneroid.llm.staging import Workspace
from aneroid.session import setting, ship_package

LINKS_AT_ONCE = 1 << 20
MAX_BROADCAST_PAIRS = 1_000_000

# Two token ids and a slice's row index are packed into a 64-bit key, allowing vocabularies of two million.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_PACKED_COLUMNS = ("a_ids", "a_closes", "b_ids", "b_closes")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_SEPARATORS = (",", "|", ";", "")
# Aligned rows are several times larger than their texts, so send them to Python in smaller batches.
_SMALL_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _materialize(df: DataFrame, name: str) -> DataFrame:
    with setting(df.sparkSession, *_SMALL_BATCH_CONF):
        return Workspace(df.sparkSession, "token_alignment").store(name, df)


def _cuts_near_middle(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the A and B token indices at the shared boundary nearest each A interval's midpoint, or -1.

    A's token end offsets are looked up in B's by binary search, working outwards from the midpoint in
    batches that double in size, so a long interval without a shared boundary takes few iterations.
    """
    boundaries = np.full((2, len(low)), -1)
    pending = np.arange(len(low))
    n_probed = 0
    while len(pending):
        steps = np.arange(n_probed, 2 * n_probed + 1)
        first = low[pending, None]
        last = high[pending, None] - 2
        a_tokens = np.clip(
            (first + last) // 2 + np.where(steps % 2, steps + 1, -steps) // 2,
            first,
            last,
        )
        ends = a_ends[a_tokens]
        b_tokens = np.searchsorted(b_ends, ends)
        matches = np.flatnonzero(b_ends[b_tokens] == ends)
        nearest = matches[arrays.run_start_mask(matches // len(steps))]
        resolved = pending[nearest // len(steps)]
        boundaries[0, resolved], boundaries[1, resolved] = a_tokens.take(
            nearest
        ), b_tokens.take(nearest)
        n_probed += len(steps)
        pending = pending[
            (boundaries[0, pending] < 0) & ((last - first).ravel() >= n_probed)
        ]
    return boundaries


def _bisect_intervals(
    a_ends: np.ndarray, b_ends: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the shared boundaries within intervals of A (row 0) and B (row 1) tokens, per recursion level."""
    splittable = np.flatnonzero((highs - lows > 1).all(axis=0))
    if not len(splittable):
        return
    boundaries = _cuts_near_middle(
        a_ends, b_ends, lows[0, splittable], highs[0, splittable]
    )
    found_idx = np.flatnonzero(boundaries[0] >= 0)
    boundaries = boundaries.take(found_idx, axis=1)
    split_idx = splittable[found_idx]
    yield boundaries
    halves = (lows.take(split_idx, axis=1), boundaries + 1), (
        boundaries + 1,
        highs.take(split_idx, axis=1),
    )
    yield from _bisect_intervals(
        a_ends, b_ends, *(np.stack(pair, axis=2).reshape(2, -1) for pair in halves)
    )


def group_ends(a: RaggedArray, b: RaggedArray) -> list[np.ndarray]:
    """Return a mask per side of the tokens that end a group. ``a`` and ``b`` hold token byte lengths."""
    end_masks = [np.zeros(len(side.values), bool) for side in (a, b)]
    bounds = np.stack([a.bounds, b.bounds])
    nonempty_rows = np.flatnonzero(np.diff(a.bounds))
    lows = bounds[:, nonempty_rows]
    highs = bounds[:, nonempty_rows + 1]
    for a_tokens, b_tokens in (
        highs - 1,
        *_bisect_intervals(np.cumsum(a.values), np.cumsum(b.values), lows, highs),
    ):
        end_masks[0][a_tokens] = end_masks[1][b_tokens] = True
    return end_masks


def align(docs: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """Tokenize each document with a byte-level BPE (A) and a SentencePiece model (B) and align the tokens.

    Both encode the full text with a leading space and treat special tokens as plain text. The
    materialized result has a unique ``row_id``, ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``,
    and the token ids as little-endian uint32 in ``a_ids`` and ``b_ids``. ``a_closes`` and
    ``b_closes`` hold one byte per token, set to 1 if the token ends a group.

    Every row is a separate document, even with a null or duplicate id, and other columns are
    ignored. A text has no tokens if it is null, empty, or not reproduced byte for byte by both
    tokenizers. Very long texts are aligned in full, and empty input returns no rows.
    """
    if (
        max(map(len, tokenizer_pair(byte_level_path, sentencepiece_path).token_bytes))
        > _ID_MASK
    ):
        raise ValueError(f"a vocabulary may have at most {_ID_MASK} entries")
    ship_package(docs.sparkSession)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level_path, sentencepiece_path)
        for batch in arrays.rebatch_by_size(batches, arrays.SLICE_BYTES // 2):
            sides = pair.encode(batch["text"])
            lengths = (
                RaggedArray(sizes.take(ids.values), ids.bounds)
                for ids, sizes in zip(sides, pair.token_bytes)
            )
            end_masks = group_ends(*lengths)
            n_groups = np.diff(
                np.searchsorted(np.flatnonzero(end_masks[0]), sides[0].bounds)
            )
            columns = {"doc_id": batch["doc_id"], "n_groups": n_groups}
            for name, ids, flags in zip("ab", sides, end_masks):
                packed = RaggedArray(
                    ids.values.view(np.uint8), ids.bounds * TOKEN_ID_DTYPE.itemsize
                )
                columns[f"n_{name}"] = np.diff(ids.bounds)
                columns[f"{name}_ids"] = arrays.to_binary_array(packed)
                columns[f"{name}_closes"] = arrays.to_binary_array(
                    RaggedArray(flags.view(np.uint8), ids.bounds)
                )
            yield pa.record_batch(columns)

    token_fields = ", ".join(
        f"n_{name} BIGINT, {name}_ids BINARY, {name}_closes BINARY" for name in "ab"
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    aligned = texts.mapInArrow(
        align_batches, f"doc_id BIGINT, n_groups BIGINT, {token_fields}"
    )
    return _materialize(
        aligned.withColumn("row_id", F.monotonically_increasing_id()), "aligned"
    )


class _TokenGroups(NamedTuple):
    """One tokenizer's tokens for a slice of rows, with groups numbered consecutively across the slice."""

    ids: np.ndarray
    closes: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, token id and occurrence count of each distinct ``(group, id)`` pair."""
        keys, counts = np.unique(self.groups << _ID_BITS | self.ids, return_counts=True)
        return keys >> _ID_BITS, keys & _ID_MASK, counts


def _unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenGroups, _TokenGroups]]:
    def unpack_side(rows: pa.RecordBatch, name: str) -> _TokenGroups:
        end_mask = arrays.utf8_bytes(rows[f"{name}_closes"])
        groups = np.cumsum(end_mask.values, dtype=np.int64) - end_mask.values
        return _TokenGroups(
            arrays.utf8_bytes(rows[f"{name}_ids"]).values.view(TOKEN_ID_DTYPE),
            end_mask.values,
            groups,
            end_mask.bounds,
        )

    for batch in batches:
        for row_slice in arrays.iter_text_slices(
            batch["a_ids"], arrays.SLICE_BYTES // 2
        ):
            yield batch[row_slice], unpack_side(batch[row_slice], "a"), unpack_side(
                batch[row_slice], "b"
            )


def _links(
    a: _TokenGroups, b: _TokenGroups
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of links as ascending row indices, packed id pairs and link counts.

    Duplicate ids within a group are counted before pairing, so a long periodic group produces few pairs.
    All pairs for a given A id are in the same block.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_sizes = np.bincount(b_groups)
    b_starts = (np.cumsum(b_sizes) - b_sizes)[a_groups]
    fanout = b_sizes[a_groups]
    first_groups = np.append(a.groups, len(b_sizes))[a.bounds]
    rows = np.repeat(
        np.arange(len(a.bounds) - 1), np.diff(np.searchsorted(a_groups, first_groups))
    )
    n_blocks = fanout.sum() // LINKS_AT_ONCE + 1
    for block in range(n_blocks):
        block_fanout = fanout if n_blocks == 1 else fanout * (a_ids % n_blocks == block)
        left = np.repeat(np.arange(len(block_fanout)), block_fanout)
        right = arrays.concat_ranges(b_starts, block_fanout)
        yield rows[left], a_ids[left] << _ID_BITS | b_ids[right], a_counts[
            left
        ] * b_counts[right]


def translation_table(aligned: DataFrame) -> DataFrame:
    """Count the aligned rows in which each id pair is linked, as ``(a_id, b_id, n_docs, is_best)``.

    ``is_best`` marks the pairs with the highest count for their A id, including ties.
    """
    ship_package(aligned.sparkSession)

    def count_docs_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        for _, a, b in _unpack_batches(batches):
            for rows, pairs, _ in _links(a, b):
                pair_row_keys = np.sort(pairs << _ID_BITS | rows)
                deduped_pairs = (
                    pair_row_keys[arrays.run_start_mask(pair_row_keys)] >> _ID_BITS
                )
                run_starts = np.flatnonzero(arrays.run_start_mask(deduped_pairs))
                yield deduped_pairs[run_starts], np.diff(
                    run_starts, append=len(deduped_pairs)
                )

    table = count_keys(
        aligned.select(*_PACKED_COLUMNS), count_docs_per_pair
    ).selectExpr(
        f"int(key >> {_ID_BITS}) AS a_id",
        f"int(key & {_ID_MASK}) AS b_id",
        "n AS n_docs",
        f"n = max(n) OVER (PARTITION BY key >> {_ID_BITS}) AS is_best",
    )
    return _materialize(table, "pairs")


def _broadcast_count_threshold(table: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    n_pairs = 0
    for bit_length, n in sorted(
        table.groupBy(F.length(F.bin("n_docs"))).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + n) > max_pairs:
            return 1 << bit_length
    return 1


def score_links(
    aligned: DataFrame, table: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Return, per ``row_id``, the number of links, how many are best in ``table``, and their summed counts.

    Up to ``max_broadcast`` of the most frequent pairs are broadcast and the rest are joined, so the join
    has no hot keys. Pairs missing from the table count as 0, and rows without tokens get zeros.
    """
    spark = aligned.sparkSession
    threshold = _broadcast_count_threshold(table, max_broadcast)
    ship_package(spark)
    pair_stats = table.selectExpr(
        f"(bigint(a_id) << {_ID_BITS}) | b_id AS pair",
        "n_docs",
        "bigint(is_best) AS best",
    )
    frequent_pairs = pair_stats.where(F.col("n_docs") >= threshold).toArrow()
    broadcast_pairs = spark.sparkContext.broadcast(
        [frequent_pairs[name].to_numpy() for name in ("pair", "best", "n_docs")]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_pairs.value[0])
        stats = [np.append(column, 0) for column in broadcast_pairs.value[1:]]
        for batch, a, b in _unpack_batches(batches):
            sums = np.zeros((len(_SCORE_COLUMNS), len(batch)), np.int64)
            for rows, pairs, weights in _links(a, b):
                lookup_idx, run_starts = index.get_indexer(pairs), np.flatnonzero(
                    arrays.run_start_mask(rows)
                )
                for total, factor in zip(
                    sums, (lookup_idx >= 0, *(stat[lookup_idx] for stat in stats))
                ):
                    total[rows[run_starts]] += np.add.reduceat(
                        weights * factor, run_starts
                    )
                rare_idx = np.flatnonzero(lookup_idx < 0)
                keys, n_links = sum_by_key(
                    pairs[rare_idx] << _ID_BITS | rows[rare_idx], weights[rare_idx]
                )
                unscored = [
                    batch["row_id"].take(keys & _ID_MASK),
                    keys >> _ID_BITS,
                    n_links,
                    0 * keys,
                    0 * keys,
                ]
                yield pa.record_batch(unscored, ["row_id", "pair", *_SCORE_COLUMNS])
            scored = [batch["row_id"], pa.nulls(len(batch), pa.int64()), *sums]
            yield pa.record_batch(scored, ["row_id", "pair", *_SCORE_COLUMNS])

    schema = ", ".join(f"{name} BIGINT" for name in ("row_id", "pair", *_SCORE_COLUMNS))
    partials = _materialize(
        aligned.select("row_id", *_PACKED_COLUMNS).mapInArrow(score_batches, schema),
        "scores",
    )
    broadcast_pairs.destroy()
    rare_scores = partials.where(F.col("pair").isNotNull()).join(
        pair_stats.where(F.col("n_docs") < threshold), "pair", "left"
    )
    rare_scores = rare_scores.selectExpr(
        "row_id", "n_links", "n_links * nvl(best, 0)", "n_links * nvl(n_docs, 0)"
    )
    all_scores = partials.where(F.col("pair").isNull()).drop("pair").union(rare_scores)
    return all_scores.groupBy("row_id").agg(
        *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    )


@lru_cache(maxsize=4)
def _id_strings(count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(count)
            for separator in _SEPARATORS
        ]
    )


def format_groups(
    aligned: DataFrame, transform: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Replace the packed columns with a ``groups`` string of ids, formatted as ``a1,a2|b1;a3|b2,b3``.

    The result is materialized, so pass ``transform`` to shorten these long strings before they are stored.
    """
    ship_package(aligned.sparkSession)
    passthrough_schema = aligned.drop(*_PACKED_COLUMNS).schema

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, a, b in _unpack_batches(batches):
            bounds = a.bounds + b.bounds
            stride = len(_SEPARATORS)
            a_group_ends = np.flatnonzero(a.closes) + 1
            b_group_starts = np.append(0, np.flatnonzero(b.closes) + 1)
            codes = np.empty(bounds[-1], np.int64)
            codes[np.arange(len(a.ids)) + b_group_starts[a.groups]] = (
                a.ids * stride + a.closes
            )
            codes[np.arange(len(b.ids)) + a_group_ends[b.groups]] = (
                b.ids * stride + 2 * b.closes
            )
            codes[bounds[1:][np.diff(bounds) > 0] - 1] += 1
            text = arrays.utf8_bytes(
                _id_strings(1 << int(codes.max(initial=0) // stride).bit_length()).take(
                    codes
                )
            )
            groups = arrays.to_binary_array(
                RaggedArray(text.values, text.bounds[bounds])
            ).view(pa.string())
            yield batch.select(passthrough_schema.names).append_column("groups", groups)

    formatted = aligned.mapInArrow(
        format_batches, f"{passthrough_schema.toDDL()}, groups STRING"
    )
    return _materialize(
        formatted.withColumn("groups", transform(F.col("groups"))), "groups"
    )
