"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenises each partition and records every document's offset within it. Prefix sums
over the partition totals convert those to global offsets, and the second pass splits at multiples
of the sequence length. No tokens are shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm.arrays import RaggedArray, to_binary_array, rebatch_by_size, utf8_bytes
from aneroid.llm.columns import sanitise_text
from aneroid.llm.staging import Workspace

SEQUENCE_LENGTH = 1024
ID_BYTES = 4
_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 10_000
# Bytes that can start a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BEFORE, _BETWEEN = 1, 2


def _build_word_break_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of safe split points by byte pair, never splitting any of the ``added_tokens``."""
    breaks = np.zeros((256, 256), np.uint8)
    breaks[ord(" ")] = _BEFORE
    breaks[
        ord(" "), [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
    ] = 0
    breaks[0x21:0x7F, ord("\n")] = _BETWEEN
    punctuation = list(set(string.punctuation.encode()).difference(*added_tokens))
    breaks[
        np.ix_(list((string.ascii_letters + string.digits).encode()), punctuation)
    ] = _BETWEEN
    return breaks.ravel()


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    A plain byte-level tokenizer never merges a word with the text before its leading space or with
    trailing punctuation, so encoding word by word gives the same result. Other tokenizer types
    encode whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or len(t["content"].split()) != 1
                for t in added_tokens
            )
        )
        self._breaks = _build_word_break_table(
            [token["content"].encode() for token in added_tokens]
        )

    def _cuts(self, text: RaggedArray) -> np.ndarray:
        data = text.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            breaks = self._breaks.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            is_boundary[:-2] = breaks == _BEFORE
            is_boundary[1:-1] |= breaks == _BETWEEN
            is_boundary[text.bounds - 1] = False
        is_boundary[text.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, words: list[str]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            texts = [words[index] for index in indices]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            for index, word, encoding in zip(indices, texts, encodings):
                ids[index] = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
                if (
                    len(word) <= _MAX_CACHED_WORD_LENGTH
                    and len(self._known) < _WORD_CACHE_SIZE
                ):
                    self._known[word] = ids[index]
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids with ``end_id`` appended."""
        text = utf8_bytes(texts)
        word_bounds = self._cuts(text)
        words = to_binary_array(
            RaggedArray(text.values, word_bounds)
        ).dictionary_encode()
        unique_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids_per_word = pa.array(self._ids(unique_words), pa.binary())
        encoded = utf8_bytes(ids_per_word.take(words.indices))
        bounds = encoded.bounds[np.searchsorted(word_bounds, text.bounds)] // ID_BYTES
        ids = np.insert(encoded.values.view(_TOKEN_ID_DTYPE), bounds[1:], end_id)
        return RaggedArray(ids, bounds + np.arange(len(bounds)))


@lru_cache(maxsize=1)
def _load_encoder(path: str) -> _CachingEncoder:
    return _CachingEncoder(path)


def _tokenise_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in rebatch_by_size(batches, 4 << 20):
            ids = _load_encoder(tokenizer_path).encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "block": np.full(len(batch), partition_id, np.int32),
                    "in_block": offset + ids.bounds[:-1],
                    "doc_tokens": np.diff(ids.bounds),
                    "ids": to_binary_array(
                        RaggedArray(ids.values.view(np.uint8), ids.bounds * ID_BYTES)
                    ),
                }
            )
            offset += ids.bounds[-1]

    schema = "doc_id BIGINT, block INT, in_block BIGINT, doc_tokens BIGINT, ids BINARY"
    return docs.select("doc_id", sanitise_text().alias("text")).mapInArrow(
        tokenise_partition, schema
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Split the documents, in read order, into segments that fill sequences of ``length`` tokens.

    Each row describes one segment of ``doc_id``: it begins at token ``start`` of the document's
    ``doc_tokens``, sits at ``offset`` in ``sequence_id`` and has ``length`` tokens. ``ids`` holds them as
    little-endian unsigned 32-bit integers. ``tokenizer_path`` must point to a ``tokenizers`` JSON file
    that every executor can read.

    A null or empty text encodes to just ``end_id``. Duplicate rows and rows with a null ``doc_id`` are
    packed like any other, and an empty input returns no segments.
    """
    workspace = Workspace(docs.sparkSession, "packing")
    tokens = workspace.store(
        "tokens", _tokenise_documents(docs, tokenizer_path, end_id)
    )
    # One row per partition, which is far smaller than Spark's own partition metadata for a job.
    totals = tokens.groupBy("block").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("block")) - F.col("total")
    with_offsets = tokens.join(
        F.broadcast(totals.select("block", partition_offset.alias("earlier"))), "block"
    )

    doc_start = F.col("earlier") + F.col("in_block")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", offset, F.lit(length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * length
    segment_start = F.greatest(doc_start, sequence_start)
    offset_in_doc = segment_start - doc_start
    segment_length = F.least(doc_end, sequence_start + length) - segment_start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        segment_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.substring(
            "ids", offset_in_doc * ID_BYTES + 1, segment_length * ID_BYTES
        ).alias("ids"),
    )


def assemble_sequences(segments: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assemble segments into one row per sequence, with its ``ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded with zeros to ``length``, unless its size is a power of two.
    """
    segment_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * ID_BYTES).cast("int"), F.lit(b"\0")).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
