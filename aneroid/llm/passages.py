"""Find anchors shared between documents, keyed so that a duplicated passage stays together.

Identical windows are co-located by any key that is the same for all occurrences of their anchor. Using
the anchor's own hash would scatter a passage into overlapping snippets totalling five times its size.
Instead, the key identifies the *tile* (fixed-size chunk of text) where the anchor first occurs, so
neighbouring anchors in a passage share a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aneroid.llm import arrays
from aneroid.llm.repeats import minimizers
from aneroid.llm.skew import RECORDS_PER_BUCKET, group_count

TILE_BYTES = 512
# An anchor that occurs more often than this, overall or within one batch, is *common* and keeps its own key.
COMMON_IN_ALL, COMMON_IN_PACK = 64, 8
# Hash texts in slices small enough for their arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_ANCHOR_DTYPES = {
    "key": np.int64,
    "doc_id": np.int64,
    "position": np.int32,
    "flag": np.bool_,
}
PACKED_ANCHOR_SCHEMA = ", ".join(
    ["part INT", *(f"{name} BINARY" for name in _ANCHOR_DTYPES)]
)


def concat_in_batches(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate the chunks column by column into batches of about ``RECORDS_PER_BUCKET`` records."""
    pending, n_records = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_records += len(chunk[0])
        if n_records >= RECORDS_PER_BUCKET:
            yield list(map(np.concatenate, zip(*pending)))
            pending, n_records = [], 0
    if n_records:
        yield list(map(np.concatenate, zip(*pending)))


def pack_anchors(partition_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
    """Pack ``(key, doc_id, position, flag)`` anchors into one row of binary arrays per partition id."""
    order = arrays.argsort_keys(partition_ids.astype(np.int64))
    run_starts = np.flatnonzero(arrays.run_start_mask(partition_ids[order]))
    columns = {"part": pa.array(partition_ids[order[run_starts]].astype(np.int32))}
    for (name, dtype), values in zip(_ANCHOR_DTYPES.items(), fields):
        values = values.astype(dtype, copy=False)[order]
        bounds = np.append(run_starts, len(values)) * values.itemsize
        columns[name] = arrays.to_binary_array(
            arrays.RaggedArray(values.view(np.uint8), bounds)
        )
    return pa.record_batch(columns)


def unpack_anchors(packs: pa.Table) -> list[np.ndarray]:
    """Unpack rows of packed anchors into ``key``, ``doc_id``, ``position`` and ``flag`` arrays."""
    return [
        arrays.utf8_bytes(packs[name].combine_chunks()).values.view(dtype)
        for name, dtype in _ANCHOR_DTYPES.items()
    ]


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the keys, and the start and length of each run of equal keys in that order."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    return order, run_starts, np.diff(run_starts, append=len(keys))


def _partition_anchors(
    key: np.ndarray, doc_id: np.ndarray, position: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack anchors into buckets by key. Common keys are salted, except one occurrence that flags the key's bucket."""
    order, run_starts, run_lengths = _group_equal_keys(key)
    is_common = np.zeros(len(key), bool)
    is_common[order[np.repeat(run_lengths > COMMON_IN_PACK, run_lengths)]] = True
    partition_key = np.where(is_common, doc_id + position, key)
    unsalted_rows = order[run_starts[run_lengths > COMMON_IN_PACK]]
    partition_key[unsalted_rows] = key[unsalted_rows]
    return pack_anchors(
        arrays.splitmix64(partition_key.view(np.uint64)) % np.uint64(n_buckets),
        key,
        doc_id,
        position,
        is_common,
    )


def _assign_anchor_keys(packs: pa.Table) -> pa.Table:
    """Return a bucket's common anchors with their own key, and its other multi-document anchors with a tile key."""
    key, doc_id, position, is_flagged = unpack_anchors(packs)
    order, run_starts, run_lengths = _group_equal_keys(key)
    key = key[order]
    doc_id = doc_id[order]
    position = position[order]
    is_common = np.repeat(
        np.logical_or.reduceat(is_flagged[order], run_starts)
        | (run_lengths > COMMON_IN_ALL),
        run_lengths,
    )
    min_doc_id = np.minimum.reduceat(doc_id, run_starts)
    keep_mask = is_common | np.repeat(
        np.maximum.reduceat(doc_id, run_starts) > min_doc_id, run_lengths
    )
    min_doc_positions = np.where(
        doc_id == np.repeat(min_doc_id, run_lengths), position, np.iinfo(np.int32).max
    )
    tile_index = (
        np.minimum.reduceat(min_doc_positions, run_starts) // TILE_BYTES
    ).astype(np.uint64)
    tile_key = arrays.splitmix64(
        arrays.splitmix64(min_doc_id.view(np.uint64)) + tile_index
    ).view(np.int64)
    key = np.where(is_common, key, np.repeat(tile_key, run_lengths))
    return pa.table(
        {
            "key": key[keep_mask],
            "doc_id": doc_id[keep_mask],
            "position": position[keep_mask],
        }
    )


def find_passage_anchors(
    docs: DataFrame, window_size: int, ngram_size: int, n_bytes: int
) -> DataFrame:
    """Return ``(key, doc_id, position)`` for the minimizers of texts totalling about ``n_bytes``.

    Every minimizer shared by two or more documents is included, with one key for all its occurrences.
    """
    n_buckets = group_count(
        docs.sparkSession,
        2 * n_bytes // (window_size - ngram_size + 2),
        RECORDS_PER_BUCKET,
    )

    def extract_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        text = arrays.utf8_bytes(batch["text"])
        positions, keys = minimizers(text, window_size, ngram_size)
        row_indices = text.owners(positions)
        return (
            keys,
            batch["doc_id"].to_numpy()[row_indices],
            positions - text.bounds[row_indices],
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in concat_in_batches(
            map(extract_occurrences, arrays.rebatch_by_size(batches, _SLICE_BYTES))
        ):
            yield _partition_anchors(*occurrences, n_buckets)

    by_bucket = docs.mapInArrow(partition_batches, PACKED_ANCHOR_SCHEMA).groupBy("part")
    return by_bucket.applyInArrow(
        _assign_anchor_keys, "key BIGINT, doc_id BIGINT, position INT"
    )
