"""Joins and shuffles that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.llm.arrays import splitmix64, run_start_mask

ROWS_PER_SALT = 256
MAX_HOT_KEYS = 100_000
RECORDS_PER_BUCKET = 500_000
# Number of 64-bit words in the key membership bitmap; must be a power of two.
BITMAP_WORDS = 1 << 20
_RECORD_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("position", "<i4"), ("repeated", "?")]
)
_PACKED_SCHEMA = ", ".join(
    ["bucket INT", *(f"{name} BINARY" for name in _RECORD_DTYPE.names)]
)


def group_count(spark: SparkSession, rows: int, rows_per_group: int) -> int:
    """Return enough groups to hold ``rows`` within ``rows_per_group`` each and fill every shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * n_partitions, rows // rows_per_group + 1)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    weight: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``key``, salting hot keys to avoid skew.

    ``lookup_df`` has one row per key, and its ``weight`` column holds the key's row count in ``rows``.
    Rows with a hot key are salted by hashing ``spread``, and the lookup row is replicated for each
    salt. Only the salt counts of the top ``MAX_HOT_KEYS`` keys are broadcast; any other key holds less
    than ``1 / MAX_HOT_KEYS`` of the rows. ``lookup_df`` is read twice, so it should be materialized.
    """
    max_salts = group_count(rows.sparkSession, 0, 1)
    hot_keys_df = F.broadcast(
        lookup_df.where(F.col(weight) > ROWS_PER_SALT)
        .orderBy(F.desc(weight), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            F.least(F.ceil(F.col(weight) / ROWS_PER_SALT), F.lit(max_salts)).alias(
                "_n"
            ),
        )
    )
    n_salts = F.coalesce("_n", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(spread), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return (
        salted_df.drop("_n")
        .join(replicated_df.drop("_n"), [key, "_lane"], how)
        .drop("_lane")
    )


def split_by_key_membership(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` is definitely not in ``keys_df`` and the rest.

    Only the second DataFrame then needs a join. The keys, including null, populate a broadcast bitmap
    of at most ``BITMAP_WORDS`` rows that acts as a Bloom filter. A fuller bitmap only adds false positives
    to the second DataFrame, so its size does not affect correctness. Both key columns must have the same type.
    """
    word_index = F.xxhash64(key).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.hash(key).bitwiseAND(63)
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_absent = F.nvl("_bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    return joined_df.where(is_absent).select(*rows.columns), joined_df.where(
        ~is_absent
    ).select(*rows.columns)


class KeyOccurrences(NamedTuple):
    """Occurrences of 64-bit keys, stored as three parallel arrays."""

    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and one representative per distinct key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate, is_representative = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(is_run_start & np.append(is_run_start[1:], True)),
        is_run_start,
    )
    return is_duplicate, is_representative


def _pack_by_bucket(
    occurrences: list[KeyOccurrences], n_buckets: int
) -> pa.RecordBatch:
    key, doc_id, position = map(np.concatenate, zip(*occurrences))
    is_duplicate, is_representative = _flag_duplicate_keys(key)
    # Local duplicates are already flagged, so only one occurrence goes to the key's bucket; the rest are scattered.
    bucket_hash = splitmix64(
        np.where(is_representative, key, doc_id + position).view(np.uint64)
    )
    bucket = (bucket_hash % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket[order]))
    columns = {"bucket": pa.array(bucket[order[bucket_starts]], pa.int32())}
    for name, values in zip(_RECORD_DTYPE.names, (key, doc_id, position, is_duplicate)):
        chunks = np.split(values[order].astype(_RECORD_DTYPE[name]), bucket_starts[1:])
        columns[name] = pa.array([chunk.tobytes() for chunk in chunks], pa.binary())
    return pa.record_batch(columns)


def _find_duplicates_in_bucket(packs: pa.Table) -> pa.Table:
    fields = {
        n: np.frombuffer(b"".join(packs[n].to_pylist()), _RECORD_DTYPE[n])
        for n in _RECORD_DTYPE.names
    }
    is_duplicate = fields.pop("repeated") | _flag_duplicate_keys(fields["key"])[0]
    return pa.table({name: values[is_duplicate] for name, values in fields.items()})


def find_repeated_occurrences(
    rows: DataFrame,
    extract_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyOccurrences]],
    estimated_count: int,
) -> DataFrame:
    """Return ``(key, doc_id, position)`` for every occurrence of a key that appears more than once.

    ``extract_occurrences`` maps a partition of ``rows`` to key occurrences, about ``estimated_count``
    across all partitions. These are shuffled to their key's bucket as packed arrays. Duplicates within
    a packed batch are flagged map-side, so a key's bucket needs only one occurrence per batch, however
    frequent the key is.
    """
    n_buckets = group_count(rows.sparkSession, estimated_count, RECORDS_PER_BUCKET)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for occurrences in extract_occurrences(batches):
            buffer.append(occurrences)
            n_buffered += len(occurrences.key)
            if n_buffered >= RECORDS_PER_BUCKET:
                yield _pack_by_bucket(buffer, n_buckets)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _pack_by_bucket(buffer, n_buckets)

    by_bucket = rows.mapInArrow(pack_partition, _PACKED_SCHEMA).groupBy("bucket")
    return by_bucket.applyInArrow(
        _find_duplicates_in_bucket, "key BIGINT, doc_id BIGINT, position INT"
    )
