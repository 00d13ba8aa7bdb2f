"""Near-duplicate clustering using bottom-k sketches of word shingles.

A document's sketch is the ``k`` smallest values of one hash function over its shingles. Posting
lists of those values identify overlapping sketches, the sketch of their union estimates the
similarity, and every link is verified against the exact Jaccard similarity of the shingles.

Only the connected components (groups) are needed, so pairs already in the same group are skipped.
Each document is first compared with the posting list head it overlaps most. Sketches cannot
distinguish near-duplicates from pages that only share a long template, so unresolved documents then
go through an exact prefix filter on their full shingle sets. The remaining ones are compared with
their best match in another group while that keeps yielding enough links, and only what is still
unmerged is compared exhaustively, in blocks. A link is missed only if its estimate is five standard
errors too low: about one in a million pairs whose similarity is exactly at the threshold.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aneroid.llm import arrays
from aneroid.llm.columns import sanitise_text
from aneroid.llm.skew import KeyOccurrences, find_repeated_occurrences, salted_join
from aneroid.llm.staging import Workspace
from aneroid.operators.components import connected_components

BLOCK_SIZE = 256
_STANDARD_ERRORS = 5
_DOC_VERSION_KEY = ["doc_id", "checksum"]
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their ``words``-word shingles have at least ``percent``% Jaccard similarity."""

    words: int = 5
    percent: int = 75
    sketch_size: int = 128
    word_hash_bits: int = 64

    @property
    def threshold(self) -> float:
        """The minimum Jaccard similarity for a link."""
        return self.percent / 100

    def margin(self, sample_size):
        """Return how far below the threshold a link's estimate from ``sample_size`` values may fall."""
        return (
            _STANDARD_ERRORS
            * (self.threshold * (1 - self.threshold) / sample_size) ** 0.5
        )

    def is_enough(self, overlap, size, other_size):
        """Return whether sets of these sizes meet the threshold when they share ``overlap`` shingles."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def shingles(self, text: str) -> frozenset[tuple[bytes, ...]]:
        """Return the text's distinct shingles. If it has too few words, they form a single shingle."""
        words = text.encode().lower().split()
        if len(words) < self.words:
            return frozenset([tuple(words)] if words else [])
        return frozenset(zip(*(words[shift:] for shift in range(self.words))))


def _select_texts_with_checksum(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.xxhash64(sanitise_text()).alias("checksum"),
        sanitise_text().alias("text"),
    )


def _hash_shingle_sets(
    texts: pa.Array, likeness: SimilarityConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each text's sorted distinct shingle hashes and its shingle count including duplicates."""
    for text_slice in arrays.iter_text_slices(texts):
        words = arrays.word_hashes(
            pc.ascii_lower(texts[text_slice]), likeness.word_hash_bits
        )
        offsets = words.bounds[:-1]
        n_words = np.diff(words.bounds)
        hashes = arrays.hash_ngrams(words.values, likeness.words)
        is_short = (n_words > 0) & (n_words < likeness.words)
        if is_short.any():
            starts = offsets[is_short]
            hashes[starts] = arrays.hash_spans(
                words.values, starts, starts + n_words[is_short]
            )
        for offset, count in zip(
            offsets, np.maximum(n_words - likeness.words + 1, is_short)
        ):
            values = np.sort(hashes[offset : offset + count].view(np.int64))
            yield values[arrays.run_start_mask(values)], count


def sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each row's exact ``n_shingles``, a ``digest`` of its lower-cased text and its sorted ``sketch``.

    ``n_merged`` is the number of distinct shingles lost to hash collisions within the document.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_size(batches):
            texts, (hash_sets, counts) = batch["text"].to_pylist(), zip(
                *_hash_shingle_sets(batch["text"], likeness)
            )
            # Distinct hashes imply distinct shingles. Equal hashes may be collisions, so recount from the text.
            sizes = [
                n if len(s) == n else len(likeness.shingles(text))
                for s, n, text in zip(hash_sets, counts, texts)
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _DOC_VERSION_KEY},
                    "n_shingles": np.array(sizes, np.int64),
                    "n_merged": np.array(sizes, np.int64) - list(map(len, hash_sets)),
                    "digest": [
                        hashlib.blake2b(text.encode().lower(), digest_size=20).digest()
                        for text in texts
                    ],
                    "sketch": pa.array(
                        [s[: likeness.sketch_size] for s in hash_sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    schema = "doc_id BIGINT, checksum BIGINT, n_shingles BIGINT, n_merged BIGINT, digest BINARY, sketch ARRAY<BIGINT>"
    return _select_texts_with_checksum(docs).mapInArrow(compute_sketches, schema)


def estimate_similarities(
    left: list[np.ndarray],
    right: list[np.ndarray],
    sizes: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Estimate the similarity of every left/right sketch pair, returning -1 where a link is ruled out.

    ``sizes`` holds the set sizes, left then right. Two sketches are both complete up to the smaller
    of their maximum values, so in that range they form a uniform sample of the union.
    """
    all_sketches, n_left = [*left, *right], len(left)
    lengths = np.fromiter(map(len, all_sketches), np.int64)
    _, codes, counts = np.unique(
        np.concatenate(all_sketches), return_inverse=True, return_counts=True
    )
    # Use one column per value found in multiple sketches, so one matrix product counts all overlaps.
    rows = np.repeat(np.arange(len(all_sketches)), lengths)
    columns = (np.cumsum(counts > 1) - 1)[codes]
    is_shared = counts[codes] > 1
    incidence = np.zeros((len(all_sketches), np.count_nonzero(counts > 1)), np.float32)
    incidence[rows[is_shared], columns[is_shared]] = 1
    overlaps = incidence[:n_left] @ incidence[n_left:].T

    is_complete = lengths == sizes
    limits = np.where(is_complete, _INT64_MAX, [sketch[-1] for sketch in all_sketches])
    left_counts = np.array(
        [sketch.searchsorted(limits[n_left:], "right") for sketch in left]
    )
    right_counts = np.array(
        [sketch.searchsorted(limits[:n_left], "right") for sketch in right]
    )
    sample_sizes = left_counts + right_counts.T - overlaps
    a, b = sizes[:n_left, None], sizes[n_left:]
    unsampled_fraction = np.clip(
        1 - sample_sizes * (1 + likeness.threshold) / (a + b), 0, 1
    )
    unsampled_fraction[np.ix_(is_complete[:n_left], is_complete[n_left:])] = 0
    estimates = overlaps / sample_sizes
    within_margin = (
        estimates
        >= likeness.threshold
        - likeness.margin(sample_sizes) * unsampled_fraction**0.5
        - 1e-6
    )
    passes_size_filter = 100 * np.minimum(a, b) >= likeness.percent * np.maximum(a, b)
    return np.where(within_margin & passes_size_filter, estimates, -1)


def _build_shared_postings(distinct_sets: DataFrame, n_values: int) -> DataFrame:
    """Return ``(key, doc_id)`` rows for the posting lists that contain more than one document."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[KeyOccurrences]:
        for batch in batches:
            rows, values = arrays.flatten_lists(batch["sketch"])
            yield KeyOccurrences(
                values.to_numpy(), batch["doc_id"].to_numpy()[rows], np.zeros_like(rows)
            )

    return find_repeated_occurrences(
        distinct_sets.select("doc_id", "sketch"), extract_occurrences, n_values
    ).drop("position")


def _find_candidates(
    docs: DataFrame,
    distinct_sets: DataFrame,
    likeness: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate documents with their sketch, text, best posting list ``head`` and ``rarest`` values.

    Two sketches with enough overlap must share one of their few rarest values. Values unique to a
    document rank as the rarest, so a document with too many of them is filtered out.
    """
    n_values = distinct_sets.count() * likeness.sketch_size
    postings = workspace.store(
        "postings", _build_shared_postings(distinct_sets, n_values)
    )
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("head")
    )
    key_stats = workspace.store("lists", key_stats)
    best_head = F.mode(F.nullif("head", "doc_id"), deterministic=True).alias("head")
    overlaps = (
        salted_join(postings, key_stats, "key", weight="size", spread=F.col("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("size", "key")).alias("shared"), best_head)
    )
    # Any match for a small set has a complete sketch, so no error margin is needed.
    is_small = F.col("n_shingles") <= math.floor(
        likeness.threshold * likeness.sketch_size
    )
    min_similarity = likeness.threshold - F.when(is_small, 0).otherwise(
        likeness.margin(likeness.sketch_size)
    )
    min_overlap = F.greatest(F.ceil(min_similarity * F.size("sketch") - 1e-3), F.lit(1))
    n_rarest = (F.size("shared") - min_overlap + 1).cast("int")
    eligible = distinct_sets.join(overlaps, "doc_id").where(n_rarest > 0)
    eligible = eligible.withColumn(
        "rarest", F.slice(F.sort_array("shared")["key"], 1, n_rarest)
    )
    with_text = (
        _select_texts_with_checksum(docs)
        .join(eligible.drop("shared"), _DOC_VERSION_KEY)
        .dropDuplicates(_DOC_VERSION_KEY)
    )
    candidates = workspace.store("contenders", with_text.drop("checksum"))
    workspace.discard("postings", "lists")
    return candidates


def _confirmed(
    pairs: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter the materialised ``(src, dst)`` pairs by exact Jaccard similarity.

    Pairs without an ``estimate`` column must pass the sketch filter first.
    """
    has_estimate = "estimate" in pairs.columns

    def passes_sketch_filter(pair: tuple[pa.StructScalar, pa.StructScalar]) -> bool:
        left, right = ([doc["sketch"].values.to_numpy()] for doc in pair)
        sizes = np.array([doc["n_shingles"].as_py() for doc in pair])
        return estimate_similarities(left, right, sizes, likeness).item() >= 0

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(likeness.shingles)
        for batch in batches:
            is_linked = np.zeros(len(batch), bool)
            for row, pair in enumerate(zip(batch["src_doc"], batch["dst_doc"])):
                if has_estimate or passes_sketch_filter(pair):
                    a, b = (get_shingles(doc["text"].as_py()) for doc in pair)
                    is_linked[row] = likeness.is_enough(len(a & b), len(a), len(b))
            yield batch.select(["src", "dst"]).filter(is_linked)

    pair_docs = pairs.select("src", "dst")
    doc = F.struct("text") if has_estimate else F.struct("n_shingles", "sketch", "text")
    for side, other_side in (("dst", "src"), ("src", "dst")):
        docs = contenders.select(F.col("doc_id").alias(side), doc.alias(f"{side}_doc"))
        referenced_docs = docs.join(pairs.groupBy(side).count(), side)
        pair_docs = salted_join(
            pair_docs, referenced_docs, side, weight="count", spread=F.col(other_side)
        ).drop("count")
    return pair_docs.mapInArrow(verify_pairs, "src BIGINT, dst BIGINT")


def _with_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    joined = docs.join(groups, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("group", F.nvl("component", "doc_id")).drop(
        "node", "component"
    )


def _find_unresolved_candidates(
    contenders: DataFrame, groups: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the candidates that share one of their rarest sketch values with another group."""
    members = _with_groups(contenders, groups).select(
        "doc_id", "group", F.explode("rarest").alias("key")
    )
    key_stats = members.groupBy("key").agg(
        F.count("*").alias("size"), (F.min("group") < F.max("group")).alias("spans")
    )
    cross_group_keys = workspace.store("spanning", key_stats.where("spans"))
    unresolved = salted_join(
        members, cross_group_keys, "key", weight="size", spread=F.col("doc_id")
    )
    docs = contenders.select("doc_id", "n_shingles", "n_merged", "text")
    return workspace.store(
        "doubted", docs.join(unresolved.select("doc_id").distinct(), "doc_id")
    )


def _compute_prefixes(
    docs: DataFrame, likeness: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Compute each document's ``prefix``: its rarest shingles, one of which any linked document must share.

    Shingles unique to a document rank as the rarest and are omitted. ``reach`` is the document's
    shingle count excluding those.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[KeyOccurrences]:
        for batch in arrays.rebatch_by_size(batches):
            hash_sets = [
                values for values, _ in _hash_shingle_sets(batch["text"], likeness)
            ]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, hash_sets)))
            yield KeyOccurrences(
                np.concatenate(hash_sets), doc_ids, np.zeros_like(doc_ids)
            )

    n_shingles = docs.agg(F.sum("n_shingles")).first()[0] or 0
    postings = find_repeated_occurrences(
        docs.select("doc_id", "text"), extract_occurrences, n_shingles
    ).drop("position")
    postings = workspace.store("shingles", postings)
    frequencies = workspace.store(
        "frequencies", postings.groupBy("key").agg(F.count("*").alias("size"))
    )
    by_doc = salted_join(
        postings, frequencies, "key", weight="size", spread=F.col("doc_id")
    ).groupBy("doc_id")
    shared_keys = by_doc.agg(
        F.sort_array(F.collect_list(F.struct("size", "key")))["key"].alias("keys")
    )
    max_overlap = F.size("keys") + F.col("n_merged")
    length = (
        max_overlap - F.ceil(F.col("n_shingles") * likeness.percent / 100) + 1
    ).cast("int")
    eligible = shared_keys.join(docs.drop("text"), "doc_id").where(length > 0)
    prefixes = eligible.select(
        "doc_id",
        "n_shingles",
        max_overlap.alias("reach"),
        F.slice("keys", 1, length).alias("prefix"),
    )
    prefixes = workspace.store("prefixes", prefixes)
    workspace.discard("shingles", "frequencies")
    return prefixes


def _circles(
    prefixes: DataFrame,
    groups: DataFrame,
    likeness: SimilarityConfig,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    """Return ``(hub, doc_id, group)`` for members of prefix posting lists that could still merge two groups.

    Applies a positional filter: if a list's key is the rarest shingle two sets share, their overlap
    is at most the number of shingles either has from that position on. For the smaller set, that
    bound must meet the threshold against a set of its own size; for the larger, against the smallest
    such set. Pages that only share a template fail this filter.

    A list's *hub* is its largest group. Lists with the same hub are merged into one candidate set (a
    *circle*), because similar documents share most lists and should be compared once, not once per list.
    """
    members = (
        _with_groups(prefixes, groups)
        .select("*", F.posexplode("prefix").alias("rank", "key"))
        .drop("prefix")
    )
    max_overlap = F.col("reach") - F.col("rank")
    size = F.col("n_shingles")
    by_group = members.groupBy("key", "group").agg(
        F.count("*").alias("count"),
        F.min(F.when(likeness.is_enough(max_overlap, size, size), size)).alias(
            "smallest"
        ),
    )
    key_stats = by_group.groupBy("key").agg(
        F.sum("count").alias("size"),
        F.max(F.struct("count", "group")).alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    cross_group_keys = key_stats.where("size > largest.count AND smallest IS NOT NULL")
    cross_group_keys = workspace.store(
        f"{name}_lists",
        cross_group_keys.selectExpr("key", "size", "smallest", "largest.group hub"),
    )
    joined = salted_join(
        members, cross_group_keys, "key", weight="size", spread=F.col("doc_id")
    )
    eligible = joined.where(likeness.is_enough(max_overlap, size, F.col("smallest")))
    return workspace.store(
        f"{name}_circles", eligible.select("hub", "doc_id", "group").distinct()
    )


def _estimate_tile_similarities(
    tile: pa.Table, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and their pairwise estimates; same-group pairs also get -1."""
    group, sizes, block, sketch = (
        tile[name].to_numpy() for name in ("group", "n_shingles", "block", "sketch")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    estimates = np.full((len(left), len(right)), -1.0)
    if estimates.size:
        estimates = estimate_similarities(
            sketch[left], sketch[right], sizes[np.append(left, right)], likeness
        )
        estimates[group[left, None] == group[right]] = -1
    return left, right, estimates


def _find_best_matches_in_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return each document's best estimated match in the tile's other block."""
    (left, right, estimates), doc_id = (
        _estimate_tile_similarities(tile, likeness),
        tile["doc_id"].to_numpy(),
    )
    i, j = np.nonzero(estimates >= 0)
    if len(i):
        is_best = (j == estimates.argmax(axis=1)[i]) | (
            i == estimates.argmax(axis=0)[j]
        )
        i, j = i[is_best], j[is_best]
    a, b = doc_id[left[i]], doc_id[right[j]]
    return pa.table(
        {"src": np.minimum(a, b), "dst": np.maximum(a, b), "estimate": estimates[i, j]}
    )


def _find_links_in_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return enough verified links to merge all groups that are connected within the tile."""
    left, right, estimates = _estimate_tile_similarities(tile, likeness)
    doc_id, group, sizes = (
        tile[name].to_numpy().copy() for name in ("doc_id", "group", "n_shingles")
    )
    texts, links = tile["text"], []
    get_hashes = cache(
        lambda row: next(
            _hash_shingle_sets(texts[row : row + 1].combine_chunks(), likeness)
        )[0]
    )
    get_shingles = lru_cache(maxsize=4)(
        lambda row: likeness.shingles(texts[row].as_py())
    )
    i, j = np.nonzero(estimates >= 0)
    for a, b in zip(left[i].tolist(), right[j].tolist()):
        if group[a] == group[b]:
            continue
        max_overlap = (
            len(np.intersect1d(get_hashes(a), get_hashes(b), assume_unique=True))
            + sizes[a]
            - len(get_hashes(a))
        )
        meets_threshold = partial(
            likeness.is_enough, size=sizes[a], other_size=sizes[b]
        )
        if meets_threshold(max_overlap) and meets_threshold(
            len(get_shingles(a) & get_shingles(b))
        ):
            group[group == group[b]] = group[a]
            links.append((doc_id[a], doc_id[b]))
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["src", "dst"])


def _tiles(circles: DataFrame, docs: DataFrame) -> GroupedData:
    """Split each candidate set's ``docs`` into blocks and group them by the block pairs (tiles) to compare.

    Members of the hub group go into separate blocks, which are never compared with each other. A
    small candidate set is a single block.
    """
    in_hub = F.col("group") == F.col("hub")
    doc_hash = F.xxhash64("doc_id")
    sizes = circles.groupBy("hub").agg(
        F.count("*").alias("size"),
        F.ceil(F.count_if(in_hub) / BLOCK_SIZE).alias("n_inner"),
        F.ceil(F.count_if(~in_hub) / BLOCK_SIZE).alias("n_outer"),
    )
    is_small = F.col("size") <= BLOCK_SIZE
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    block = F.when(is_small, 0).when(in_hub, n_outer + F.pmod(doc_hash, n_inner))
    n_paired_blocks = (
        F.when(is_small, 1).when(in_hub, n_outer).otherwise(n_outer + n_inner)
    )
    return (
        salted_join(
            circles,
            sizes.where(n_outer > 0),
            "hub",
            weight="size",
            spread=F.col("doc_id"),
        )
        .join(docs, "doc_id")
        .withColumn("block", block.otherwise(F.pmod(doc_hash, n_outer)))
        .withColumn(
            "met", F.explode(F.sequence(F.lit(0).cast("long"), n_paired_blocks - 1))
        )
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .select("hub", "low", "high", "block", "group", *docs.columns)
        .groupBy("hub", "low", "high")
    )


def _find_best_matches(
    circles: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each document's highest-estimate plausible pair with a different group in the same candidate set."""
    tiles = _tiles(circles, contenders.select("doc_id", "n_shingles", "sketch"))
    pairs = tiles.applyInArrow(
        lambda tile: _find_best_matches_in_tile(tile, likeness),
        "src BIGINT, dst BIGINT, estimate DOUBLE",
    )
    by_doc = pairs.withColumn("end", F.explode(F.array("src", "dst"))).groupBy("end")
    return (
        by_doc.agg(F.max(F.struct("estimate", "src", "dst")).alias("best"))
        .select("best.*")
        .distinct()
    )


def _cluster_candidates(
    contenders: DataFrame, likeness: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return ``(node, component)`` for the candidates that have at least one link."""
    head_pairs = contenders.dropna(subset="head").selectExpr(
        "head AS src", "doc_id AS dst"
    )
    links = workspace.store("links", _confirmed(head_pairs, contenders, likeness))
    groups = connected_components(links)
    best_matches_only = True
    prefixes = _compute_prefixes(
        _find_unresolved_candidates(contenders, groups, workspace), likeness, workspace
    )
    workspace.discard("doubted")
    for step in itertools.count():
        candidate_sets = _circles(prefixes, groups, likeness, workspace, f"step_{step}")
        max_non_hub_docs = (
            candidate_sets.where("group != hub")
            .groupBy("hub")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if not max_non_hub_docs:
            return groups
        # Once each candidate set's non-hub documents fit in one block, exhaustive comparison takes linear time.
        if not best_matches_only or max_non_hub_docs <= BLOCK_SIZE:
            tiles = _tiles(
                candidate_sets,
                contenders.select("doc_id", "n_shingles", "sketch", "text"),
            )
            final_links = tiles.applyInArrow(
                lambda tile: _find_links_in_tile(tile, likeness),
                "src BIGINT, dst BIGINT",
            )
            final_links = workspace.store("last_links", final_links)
            return (
                groups
                if final_links.isEmpty()
                else connected_components(links.union(final_links))
            )
        pairs = workspace.store(
            f"step_{step}_pairs",
            _find_best_matches(candidate_sets, contenders, likeness),
        )
        if not (n_pairs := pairs.count()):
            return groups
        new_links = workspace.store(
            f"step_{step}_links", _confirmed(pairs, contenders, likeness)
        )
        links = links.union(new_links)
        # While most best matches pass verification, large groups may remain that a single link would merge.
        groups = connected_components(links)
        best_matches_only = new_links.count() >= max(BLOCK_SIZE, n_pairs / 2)


def near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    kept. Words are split on ASCII whitespace, and A-Z are lower-cased.

    A null or blank text has no shingles and no links. Duplicate rows count as one document and get the
    same result. If different texts share an id, only one is used for linking. A row with a null id
    has a null component and is kept. Long texts are not truncated, other columns are ignored,
    and an empty input returns no rows.
    """
    workspace = Workspace(docs.sparkSession, "near_copies")
    doc_sketches = workspace.store("sketches", sketches(docs, likeness))
    doc_digests = doc_sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
        "doc_id"
    )
    doc_digests = doc_digests.agg(
        F.min(F.struct("digest", "checksum")).alias("set")
    ).select("doc_id", "set.*")
    # Exact duplicates are represented by the document with the smallest id.
    representative = F.min(F.struct(*_DOC_VERSION_KEY)).alias("first")
    exact_groups = doc_digests.groupBy("digest").agg(
        representative, F.count("*").alias("n")
    )
    exact_groups = workspace.store(
        "classes", exact_groups.select("digest", "first.*", "n")
    )
    distinct_sets = (
        doc_sketches.join(exact_groups, _DOC_VERSION_KEY, "left_semi")
        .dropDuplicates(_DOC_VERSION_KEY)
        .drop("digest")
    )
    distinct_sets = workspace.store("distinct_sets", distinct_sets)
    candidates = _find_candidates(docs, distinct_sets, likeness, workspace)
    workspace.discard("distinct_sets")
    groups = _cluster_candidates(candidates, likeness, workspace)
    workspace.discard("contenders")

    component_stats = groups.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    node_labels = salted_join(
        groups, component_stats, "component", weight="size", spread=F.col("node")
    )
    labelled = exact_groups.join(node_labels, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.select(
        "digest", "n", F.nvl("least", "doc_id").alias("component_id")
    )
    labelled = workspace.store("labelled", labelled)
    doc_components = salted_join(
        doc_digests, labelled, "digest", weight="n", spread=F.col("doc_id")
    )
    result = doc_sketches.select("doc_id", "n_shingles").join(
        doc_components, "doc_id", "left"
    )
    component = F.nvl("component_id", "doc_id")
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )
