"""Flat NumPy representations of text as bytes and words, with span and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
_HASH_BASE = 0x9E3779B97F4A7C15


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously; the i-th is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each given position in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of start positions where a window of ``length`` values stays within one sequence."""
        mask = np.ones(len(self.values), bool)
        ends = self.bounds[1:]
        tail_starts = np.maximum(ends - length + 1, self.bounds[:-1])
        mask[concat_ranges(tail_starts, ends - tail_starts)] = False
        return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit integer keys in ascending order.

    If the keys have enough unused bits, each index is packed into its key, since ``np.sort`` is
    much faster than ``np.argsort``.
    """
    bits = len(keys).bit_length()
    if not len(keys) or keys.min() < 0 or keys.max() >> (63 - bits):
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of about ``max_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 16, dtype=np.int64
    )
    slice_starts = np.flatnonzero(run_start_mask(end_offsets // max_bytes)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch["text"], max_bytes)
        )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_binary_array(sequences: RaggedArray) -> pa.Array:
    """Convert byte sequences to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(sequences.bounds.astype(np.int32)),
        pa.py_buffer(sequences.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sequences.bounds) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return polynomial hash prefix sums and the inverse powers that shift a span's sum to position 0."""
    powers, inverses = _hash_powers(max(2 * SLICE_BYTES, len(values) + 1))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums, inverses


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span ``values[start:end]``."""
    sums, inverses = _prefix_sums(values)
    return splitmix64(
        (sums[ends] - sums[starts]) * inverses[starts]
        + splitmix64((ends - starts).view(np.uint64))
    )


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span ``data[start:end]``. Spans must be non-empty.

    Each 8-byte block is mixed with its distance from the span's end before the blocks are summed.
    A plain polynomial hash modulo 2^64 would make whole families of long words collide.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        remaining = (span_ends - offsets).view(np.uint64)
        return splitmix64(
            (blocks[offsets] << (np.uint64(64) - 8 * np.minimum(remaining, 8)))
            ^ (remaining * np.uint64(_HASH_BASE))
        )

    hashes = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], counts) + 8 * concat_ranges(
        np.ones_like(counts), counts
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(offsets, np.repeat(ends[long_spans], counts)),
        np.cumsum(counts) - counts,
    )
    return hashes


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram at each position. The last ``n - 1`` hashes are not meaningful."""
    sums, inverses = _prefix_sums(np.append(values, np.zeros(n - 1, values.dtype)))
    return splitmix64((sums[n:] - sums[:-n]) * inverses[: len(values)])


def find_word_spans(
    text: RaggedArray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each maximal run of bytes marked in ``is_word_byte``."""
    in_word = is_word_byte.take(text.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text.bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_hashes(texts: pa.Array, bits: int = 64) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words."""
    text_bytes = utf8_bytes(texts)
    starts, ends = find_word_spans(text_bytes, NOT_SPACE)
    hashes = hash_byte_spans(text_bytes.values, starts, ends) >> np.uint64(64 - bits)
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.bounds))


def range_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any of the ranges."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts, np.append(0, max_ends[:-1]))
    mask = np.zeros(length, bool)
    mask[concat_ranges(starts, np.maximum(max_ends - starts, 0))] = True
    return mask


def drop_masked(sequences: RaggedArray, drop_mask: np.ndarray) -> RaggedArray:
    """Return the sequences without the values marked in ``drop_mask``."""
    dropped_before = np.searchsorted(np.flatnonzero(drop_mask), sequences.bounds)
    return RaggedArray(sequences.values[~drop_mask], sequences.bounds - dropped_before)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each element's parent row index and the elements."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()
