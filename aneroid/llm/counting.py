"""Corpus-wide counts of 64-bit keys, with map-side aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm.arrays import run_start_mask

MAX_BUFFERED_KEYS = 1 << 20

# Parallel arrays of keys and their occurrence counts.
KeyCounts = tuple[np.ndarray, np.ndarray]


def sum_by_key(keys: np.ndarray, weights: np.ndarray) -> KeyCounts:
    """Return the distinct keys in ascending order and the total weight of each."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(weights[order], group_starts)


def count_keys(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[KeyCounts]]
) -> DataFrame:
    """Return ``(key, n)`` totals of the partial counts that ``count_fn`` yields for each partition.

    Each task buffers a bounded number of keys and shuffles each key once, regardless of its frequency.
    """

    def merge_counts(partial_counts: list[KeyCounts]) -> pa.RecordBatch:
        keys, counts = sum_by_key(*map(np.concatenate, zip(*partial_counts)))
        return pa.record_batch({"key": keys.view(np.int64), "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for key_counts in count_fn(batches):
            buffer.append(key_counts)
            num_buffered += len(key_counts[0])
            if num_buffered >= MAX_BUFFERED_KEYS:
                yield merge_counts(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield merge_counts(buffer)

    return (
        df.mapInArrow(count_partition, "key BIGINT, n BIGINT")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
