"""Byte-level deduplication across documents, using suffix arrays built with a difference cover.

Suffixes are sharded by the anchor in their leading bytes, so suffixes with a long common prefix land
in the same shard. Adjacent suffixes in a passage are shuffled together as one snippet. Each shard
sorts its suffixes by the DC3 algorithm of Kärkkäinen and Sanders and compares adjacent prefixes. In
a run of equal prefixes, all but those from the earliest document are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from aneroid.llm import arrays, passages
from aneroid.llm.repeats import deduplicate_documents
from aneroid.llm.skew import group_count
from aneroid.llm.staging import Workspace
from aneroid.schema import LONG, build_struct

MIN_BYTES = 50
SNIPPETS_PER_SHARD = 10_000
MAX_HOT_ANCHORS = 1_000_000
BYTES_PER_BLOCK = 8_000_000
# Small shards sort faster per byte because their arrays fit in the CPU cache.
BYTES_PER_SHARD = 250_000
_SNIPPETS_PER_PACK = 200_000
# Anchors are never merged across a multiple of this offset, which bounds snippet size in long documents.
_MAX_SNIPPET_BYTES = 1 << 16
# A range represents the windows of a document whose start offsets are in ``[start, end)``.
_RANGE_COLUMNS = ["doc_id", "start", "end"]
_SNIPPET_SCHEMA = build_struct(
    key=LONG, doc_id=LONG, start=LONG, end=LONG, bytes=BinaryType(), origin=LONG
)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = arrays.argsort_keys(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(arrays.run_start_mask(keys[order]))
    return ranks


def _triple_keys(
    first: np.ndarray, second: np.ndarray, third: np.ndarray, base: int
) -> np.ndarray:
    """Encode triples as order-preserving integer keys. All elements must be less than ``base``."""
    pairs = first * base + second
    return (pairs if base**3 < 1 << 63 else _dense_ranks(pairs)) * base + third


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of an array of positive integers.

    If ``depth`` is given, suffixes that share their first ``depth`` symbols are ordered arbitrarily,
    which bounds the recursion regardless of how long the repeats are.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    s = np.append(symbols.astype(np.int64), [0, 0, 0])
    alphabet_size = int(s.max()) + 1
    depth = depth or n
    if depth <= 2:
        return arrays.argsort_keys(s[:n] * alphabet_size + s[1 : n + 1])
    base = max(alphabet_size, n + 2)

    # Sort the sample suffixes (offsets 1 and 2 mod 3) by ranking triples and recursing on the ranks.
    # Where needed, a trailing empty suffix separates the two halves of the sample.
    sample = np.append(np.arange(1, n + 1, 3), np.arange(2, n, 3))
    triples = (
        np.append(s[1 + k : n + 1 + k : 3], s[2 + k : n + k : 3]) for k in range(3)
    )
    triple_ranks = _dense_ranks(_triple_keys(*triples, alphabet_size))
    order = suffix_array(
        triple_ranks, 1 if triple_ranks.max() == len(triple_ranks) else (depth + 2) // 3
    )
    order = order[int(n % 3 == 1) :]
    sample = sample[order]
    is_mod1 = order < (n + 2) // 3
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Each remaining suffix (offset 0 mod 3) is one symbol followed by a sample suffix.
    mod0_keys = s[0:n:3] * base + rank[1 : n + 1 : 3]
    order = arrays.argsort_keys(mod0_keys)
    mod0, mod0_keys = 3 * order, mod0_keys[order]

    # Merge: after skipping one or two symbols, both suffixes of any pair are ranked sample suffixes.
    mod1 = sample.compress(is_mod1)
    mod2 = sample.compress(~is_mod1)
    combined = np.append(mod2, mod0)
    combined_keys = _triple_keys(s[combined], s[combined + 1], rank[combined + 2], base)
    n_smaller = np.searchsorted(s[mod1] * base + rank[mod1 + 1], mod0_keys)
    n_smaller += np.searchsorted(combined_keys[: len(mod2)], combined_keys[len(mod2) :])
    merged = np.full(n, -1)
    # The counts may not be monotonic among suffixes that tie to the full depth, so take a running maximum.
    merged[np.maximum.accumulate(n_smaller) + np.arange(len(mod0))] = mod0
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def flag_repeated_prefixes(
    snippets: arrays.RaggedArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each offset whose next ``length`` bytes also occur in an earlier document."""
    is_repeated = np.zeros(len(snippets.values), bool)
    suffixes = suffix_array(snippets.values.astype(np.int64) + 1, length)
    suffixes = suffixes[snippets.fits(length)[suffixes]]
    if len(suffixes):
        prefixes = sliding_window_view(snippets.values, length)[suffixes]
        is_run_start = arrays.run_start_mask(prefixes.view(f"S{length}").ravel())
        suffix_doc_ids = np.repeat(doc_ids, np.diff(snippets.bounds))[suffixes]
        min_doc_ids = np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_run_start))
        is_repeated[suffixes] = (
            suffix_doc_ids > min_doc_ids[np.cumsum(is_run_start) - 1]
        )
    return is_repeated


def _extract_snippets(
    texts: pa.Table, packed_anchors: pa.Table, length: int, ngram_size: int
) -> pa.Table:
    """Return the windows that contain the packed anchors, as ranges with their bytes.

    Adjacent or overlapping ranges are merged if they share a key or both have hot keys.
    """
    key, doc_id, position, is_hot = passages.unpack_anchors(packed_anchors)
    text = arrays.utf8_bytes(texts["text"].combine_chunks())
    ids = texts["doc_id"].to_numpy()
    id_order = np.argsort(ids)
    rows = id_order[np.searchsorted(ids[id_order], doc_id)]
    key = np.where(is_hot, 0, key)
    order = np.lexsort((text.bounds[rows] + position, key))
    rows = rows[order]
    key = key[order]
    position = position[order].astype(np.int64)
    is_hot = is_hot[order]
    start = np.maximum(position - (length - ngram_size), 0)
    end = np.minimum(position, np.diff(text.bounds)[rows] - length) + 1
    is_run_start = start > np.roll(end, 1)
    for column in (rows, key, is_hot, position // _MAX_SNIPPET_BYTES):
        is_run_start |= arrays.run_start_mask(column)
    rows = rows[is_run_start]
    start = start[is_run_start]
    end = end[np.roll(is_run_start, -1)]
    sizes = end - start + length - 1
    values = text.values[arrays.concat_ranges(text.bounds[rows] + start, sizes)]
    snippet_bytes = arrays.to_binary_array(
        arrays.RaggedArray(values, np.append(0, sizes.cumsum()))
    )
    columns = [
        ids[rows],
        start,
        end,
        key[is_run_start],
        is_hot[is_run_start],
        snippet_bytes,
    ]
    return pa.table(columns, names=[*_RANGE_COLUMNS, "key", "crowded", "bytes"])


def _group_identical_snippets(
    snippets: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct snippets, each row's index into them, and each one's smallest document id."""
    encoded = pc.dictionary_encode(snippets["bytes"].combine_chunks())
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, snippets["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _split_duplicate_snippets(snippets: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split snippets into duplicates of one in an earlier document, which need no sorting, and the rest."""
    _, codes, min_doc_ids = _group_identical_snippets(snippets)
    is_duplicate = snippets["doc_id"].to_numpy() > min_doc_ids[codes]
    return snippets.filter(is_duplicate), snippets.filter(~is_duplicate)


def _explode_windows(snippets: pa.Table, length: int) -> pa.Table:
    """Explode snippets into one row per distinct window position, keyed by content hash."""
    snippets = snippets.sort_by([(name, "ascending") for name in _RANGE_COLUMNS])
    source = arrays.utf8_bytes(snippets["bytes"].combine_chunks())
    doc_id, start, end = (snippets[name].to_numpy() for name in _RANGE_COLUMNS)
    first = np.where(
        arrays.run_start_mask(doc_id), start, np.maximum(start, np.roll(end, 1))
    )
    counts = np.maximum(end - first, 0)
    offsets = arrays.concat_ranges(source.bounds[:-1] + first - start, counts)
    starts = arrays.concat_ranges(first, counts)
    key = arrays.hash_ngrams(source.values, length)[offsets].view(np.int64)
    values = sliding_window_view(source.values, length)[offsets].ravel()
    window_bytes = arrays.to_binary_array(
        arrays.RaggedArray(values, length * np.arange(len(offsets) + 1))
    )
    return pa.table(
        [np.repeat(doc_id, counts), starts, starts + 1, key, window_bytes],
        names=[*_RANGE_COLUMNS, "key", "bytes"],
    )


def _split_duplicate_windows(windows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each distinct window, and the duplicates as *back-references*.

    A back-reference is a range whose windows match, in order, those starting at its earlier ``origin``.
    The input must be sorted and free of cross-document duplicates, so equal windows share a document.
    """
    _, codes, _ = _group_identical_snippets(windows)
    doc_id = windows["doc_id"].to_numpy()
    start = windows["start"].to_numpy()
    order = np.argsort(codes, kind="stable")
    lag = np.empty(len(codes), np.int64)
    lag[order] = np.where(
        arrays.run_start_mask(codes[order]), 0, np.diff(start[order], prepend=0)
    )
    is_run_start = (
        arrays.run_start_mask(doc_id)
        | arrays.run_start_mask(lag)
        | (start != np.roll(start, 1) + 1)
    )
    is_first = is_run_start & (lag > 0)
    is_last = np.roll(is_run_start, -1) & (lag > 0)
    backrefs = [
        doc_id[is_first],
        start[is_first],
        start[is_last] + 1,
        start[is_first] - lag[is_first],
    ]
    return windows.filter(lag == 0), pa.table(
        backrefs, names=[*_RANGE_COLUMNS, "origin"]
    )


def _merge_ranges(ranges: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping ``(doc_id, start, end)`` ranges."""
    doc_id, start, end = (ranges[name].to_numpy() for name in _RANGE_COLUMNS)
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    # Offset each document past the previous ones so a single running maximum works for all of them.
    doc_offset = np.cumsum(arrays.run_start_mask(doc_id)) << 32
    max_end = np.maximum.accumulate(end[order] + doc_offset) - doc_offset
    is_run_start = arrays.run_start_mask(doc_id) | (start > np.roll(max_end, 1))
    return pa.table(
        [doc_id[is_run_start], start[is_run_start], max_end[np.roll(is_run_start, -1)]],
        names=_RANGE_COLUMNS,
    )


def _to_record_batches(*tables: pa.Table) -> list[pa.RecordBatch]:
    """Concatenate tables into batches with the snippet schema, filling missing columns with nulls."""
    schema = to_arrow_schema(_SNIPPET_SCHEMA)
    combined = pa.concat_tables(
        [schema.empty_table(), *tables], promote_options="default"
    )
    return combined.select(schema.names).to_batches(20_000)


def _prepare_snippet_batches(
    snippets: pa.Table, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the snippets to sort, plus known duplicate ranges and back-references with null key and bytes."""
    duplicates, unresolved = _split_duplicate_snippets(snippets)
    yield from _to_record_batches(
        unresolved.filter(pc.invert(unresolved["crowded"])), _merge_ranges(duplicates)
    )
    hot_snippets = unresolved.filter(unresolved["crowded"])
    n_windows = np.cumsum(
        hot_snippets["end"].to_numpy() - hot_snippets["start"].to_numpy()
    )
    chunk_starts = np.flatnonzero(
        arrays.run_start_mask(n_windows // _SNIPPETS_PER_PACK)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(hot_snippets)]):
        duplicates, windows = _split_duplicate_snippets(
            _explode_windows(hot_snippets[start:end], length)
        )
        yield from _to_record_batches(
            *_split_duplicate_windows(windows), _merge_ranges(duplicates)
        )


def extract_anchored_snippets(
    unique_docs: DataFrame,
    anchors: DataFrame,
    length: int,
    ngram_size: int,
    n_bytes: int = 0,
) -> DataFrame:
    """Return the windows that contain the anchors, as ``(key, doc_id, start, end, bytes, origin)``.

    The texts, about ``n_bytes`` in total, are grouped with their anchors into blocks of documents. The
    anchors are shuffled as packed arrays. A hot key, too frequent for one shard, is flagged ``crowded``
    and its windows are sharded individually. Duplicate snippets within a block are resolved locally
    and emitted as ranges only. Periodic text repeats the same window many times, so only the first
    occurrence is sent to a shard, and the rest become back-references that inherit its result.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            tuple(column.to_numpy(False) for column in batch.columns)
            for batch in batches
        )
        return (
            passages.pack_anchors(*columns)
            for columns in passages.concat_in_batches(chunks)
        )

    def extract_block_snippets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        is_anchor_row = pc.is_valid(rows["key"])
        if pc.any(is_anchor_row).as_py():
            texts = (
                rows.filter(pc.invert(is_anchor_row))
                .select(["id", "text"])
                .rename_columns(["doc_id", "text"])
            )
            yield from _prepare_snippet_batches(
                _extract_snippets(
                    texts, rows.filter(is_anchor_row), length, ngram_size
                ),
                length,
            )

    n_blocks = group_count(unique_docs.sparkSession, n_bytes, BYTES_PER_BLOCK)
    doc_id = F.col("doc_id").cast("long")
    block_id = F.pmod(F.xxhash64(doc_id), F.lit(n_blocks)).cast("int").alias("part")
    key_counts = (
        anchors.groupBy("key").count().where(F.col("count") > SNIPPETS_PER_SHARD)
    )
    hot_keys = key_counts.orderBy(F.desc("count"), "key").limit(MAX_HOT_ANCHORS)
    flagged_anchors = anchors.join(F.broadcast(hot_keys), "key", "left")
    block_anchors = flagged_anchors.select(
        block_id, "key", "doc_id", "position", F.isnotnull("count").alias("crowded")
    )
    texts = unique_docs.select(block_id, doc_id.alias("id"), "text")
    blocks = texts.unionByName(
        block_anchors.mapInArrow(pack_batches, passages.PACKED_ANCHOR_SCHEMA),
        allowMissingColumns=True,
    )
    return blocks.groupBy("part").applyInArrow(extract_block_snippets, _SNIPPET_SCHEMA)


def _find_repeats_in_shard(snippets: pa.Table, length: int) -> pa.Table:
    """Return the ranges of a shard's snippets that also occur in an earlier document."""
    distinct, codes, min_doc_ids = _group_identical_snippets(snippets)
    doc_id = snippets["doc_id"].to_numpy()
    start = snippets["start"].to_numpy()
    is_duplicate = doc_id > min_doc_ids[codes]

    # Skip keys whose snippets all first occur in the same document: sorting them would find nothing.
    keys = _dense_ranks(snippets["key"].to_numpy())
    source_doc = min_doc_ids[codes]
    any_doc_by_key = np.zeros(len(keys) + 1, np.int64)
    any_doc_by_key[keys] = source_doc
    candidates = np.unique(
        codes[np.isin(keys, keys[any_doc_by_key[keys] != source_doc])]
    )
    text = arrays.utf8_bytes(distinct.take(candidates))
    is_boundary = np.diff(
        flag_repeated_prefixes(text, min_doc_ids[candidates], length),
        prepend=False,
        append=False,
    )
    run_starts, run_ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
    candidate_idx = text.owners(run_starts)

    rows = np.flatnonzero(~is_duplicate)
    low, high = (
        np.searchsorted(candidates[candidate_idx], codes[rows], side)
        for side in ("left", "right")
    )
    runs, rows = arrays.concat_ranges(low, high - low), np.repeat(rows, high - low)
    shift = start[rows] - text.bounds[candidate_idx[runs]]
    suffix_matches = [doc_id[rows], shift + run_starts[runs], shift + run_ends[runs]]
    repeats = [
        snippets.filter(is_duplicate).select(_RANGE_COLUMNS),
        pa.table(suffix_matches, names=_RANGE_COLUMNS),
    ]
    return _merge_ranges(pa.concat_tables(repeats, promote_options="permissive"))


def _removal_mask(
    batch: pa.RecordBatch, text: arrays.RaggedArray, length: int
) -> np.ndarray:
    """Flag the bytes covered by a window in ``spans``, or by a back-reference (``twins``) to one."""

    def absolute_offsets(column: str) -> Iterator[np.ndarray]:
        rows, items = arrays.flatten_lists(batch[column])
        return (text.bounds[rows] + field.to_numpy() for field in items.flatten())

    (starts, ends), (ref_starts, ref_ends, origins) = absolute_offsets(
        "spans"
    ), absolute_offsets("twins")
    if len(ref_starts):
        backrefs = arrays.concat_ranges(ref_starts, ref_ends - ref_starts)
        source = np.arange(len(text.values))
        source[backrefs] = arrays.concat_ranges(origins, ref_ends - ref_starts)
        # Back-references can chain. Each pointer-jumping pass halves the path to the first occurrence.
        while not np.array_equal(
            next_source := source[source[backrefs]], source[backrefs]
        ):
            source[backrefs] = next_source
        backrefs = backrefs[
            arrays.range_coverage_mask(len(text.values), starts, ends)[source[backrefs]]
        ]
        starts = np.append(starts, backrefs)
        ends = np.append(ends, backrefs + 1)
    return arrays.range_coverage_mask(len(text.values), starts, ends + length - 1)


def _remove_repeated_bytes(rows: DataFrame, length: int) -> DataFrame:
    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            text = arrays.utf8_bytes(batch["text"])
            n_bytes = np.diff(text.bounds)
            is_removed = _removal_mask(batch, text, length)
            is_removed |= np.repeat(
                batch["is_copy"].to_numpy(False) & (n_bytes >= length), n_bytes
            )
            is_run_start = arrays.run_start_mask(is_removed)
            is_run_start[text.bounds[:-1][n_bytes > 0]] = True
            deduped_text = arrays.drop_masked(text, is_removed)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_removed": n_bytes - np.diff(deduped_text.bounds),
                    "n_spans": np.diff(
                        np.searchsorted(
                            np.flatnonzero(is_run_start & is_removed), text.bounds
                        )
                    ),
                    "kept": arrays.to_binary_array(deduped_text),
                }
            )

    schema = (
        "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY"
    )
    return rows.mapInArrow(remove_spans, schema)


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it is in a substring of ``length`` bytes that also occurs in
    a document with a smaller id. Substrings are matched against the input, before any removal.
    ``n_spans`` counts the maximal removed runs. These may split a character, so ``kept`` is binary.

    Null text is treated as empty. Duplicate rows count as one document and get the same result. Rows
    with a null id are returned unchanged, as are all but one of the distinct texts that share an id.
    Empty input returns no rows.
    """
    if length < 2:
        raise ValueError("a repeat needs at least two bytes")
    spark, ngram_size = docs.sparkSession, length // 2
    workspace = Workspace(spark, "repeated_bytes")
    corpus = deduplicate_documents(docs, workspace)
    anchors = workspace.store(
        "anchors",
        passages.find_passage_anchors(
            corpus.originals, length, ngram_size, corpus.n_bytes
        ),
    )
    snippets = extract_anchored_snippets(
        corpus.originals, anchors, length, ngram_size, corpus.n_bytes
    )
    snippets = workspace.store("snippets", snippets)
    workspace.discard("anchors", "originals")

    keyed_snippets = snippets.dropna(subset="key")
    n_snippets, n_bytes = keyed_snippets.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start") + length - 1)
    ).first()
    n_shards = max(
        group_count(spark, n_snippets, SNIPPETS_PER_SHARD),
        (n_bytes or 0) // BYTES_PER_SHARD,
    )
    keyed_snippets = keyed_snippets.withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(n_shards))
    )
    shard_repeats = keyed_snippets.groupBy("shard").applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, length),
        "doc_id BIGINT, start BIGINT, end BIGINT",
    )
    unkeyed_ranges = snippets.where(F.col("key").isNull()).select(
        *_RANGE_COLUMNS, "origin"
    )
    start, end, origin = (
        F.col(name).cast("int").alias(name) for name in ("start", "end", "origin")
    )
    spans = (
        shard_repeats.unionByName(unkeyed_ranges, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.isnull("origin"), F.struct(start, end))).alias(
                "spans"
            ),
            F.collect_list(
                F.when(F.isnotnull("origin"), F.struct(start, end, origin))
            ).alias("twins"),
        )
    )
    spans = workspace.store("spans", spans)
    workspace.discard("snippets")
    return _remove_repeated_bytes(corpus.with_findings(spans), length)
