"""Encode texts with a byte-level BPE and a SentencePiece model so that both decode to the same bytes."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa

from aneroid.llm.arrays import RaggedArray, to_binary_array, concat_ranges, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 2_000
_SPACE = ord(" ")
# SentencePiece prepends a space to its input. This private-use character absorbs it and merges with nothing.
_SENTINEL_CHAR = "\U0010fffd"
# Bytes that can start a Unicode whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def _decode_byte_level_vocab(tokenizer) -> list[bytes]:
    """Return each token's bytes. The vocabulary stores printable Latin-1 bytes as is and the rest from U+0100 on."""
    escaped_bytes = [
        value for value in range(256) if value == _SPACE or not chr(value).isprintable()
    ]
    unicode_to_byte = {256 + index: value for index, value in enumerate(escaped_bytes)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _decode_sentencepiece_vocab(model) -> list[bytes]:
    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return list(map(decode_token, range(len(model))))


def _build_word_break_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that neither tokenizer merges across.

    The byte-level tokenizer splits before a space, a newline or punctuation that follows a word.
    SentencePiece cannot merge two bytes unless they are adjacent in one of its pieces.
    """
    breaks = np.zeros((256, 256), bool)
    breaks[:, _SPACE] = breaks[0x21:0x7F, ord("\n")] = True
    alphanumerics, punctuation = (
        list(text.encode())
        for text in (string.ascii_letters + string.digits, string.punctuation)
    )
    breaks[np.ix_(alphanumerics, punctuation)] = True
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        breaks[pair] = False
    return breaks.ravel()


class TokenizerPair:
    """Two tokenizers that encode word by word and cache the token ids per word."""

    def __init__(self, byte_level_path: str, piece_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._byte_level = Tokenizer.from_file(byte_level_path)
        config = json.loads(self._byte_level.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_plain
            or config["normalizer"]
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{byte_level_path} is not a plain byte-level tokenizer")
        self._byte_level.no_truncation()
        self._byte_level.no_padding()
        self._byte_level.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        self._n_guard_ids = len(self._pieces.encode(_SENTINEL_CHAR))

        self._spellings = _decode_byte_level_vocab(
            self._byte_level
        ), _decode_sentencepiece_vocab(self._pieces)
        self.token_bytes = [
            np.array(list(map(len, vocab))) for vocab in self._spellings
        ]
        self._breaks = _build_word_break_table(self._spellings[1])
        self._known: dict[bytes, tuple[bytes, bytes]] = {}

    def encode(self, texts: pa.Array) -> list[RaggedArray]:
        """Return both tokenizers' ids for each text, encoded with a leading space.

        A text gets no ids if it is empty or fails to round-trip exactly through either tokenizer.
        """
        text = utf8_bytes(texts)
        is_non_empty = np.diff(text.bounds) > 0
        data = np.insert(text.values, text.bounds[:-1][is_non_empty], _SPACE)
        bounds = text.bounds + np.append(0, np.cumsum(is_non_empty))
        word_bounds = self._cuts(data, bounds)
        words = to_binary_array(RaggedArray(data, word_bounds)).dictionary_encode()
        id_pairs = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids_by_tokenizer = [
            pa.array([ids[i] for ids in id_pairs], pa.binary()) for i in (0, 1)
        ]

        word_indices = RaggedArray(
            words.indices.to_numpy(), np.searchsorted(word_bounds, bounds)
        )
        fails_round_trip = np.diff(utf8_bytes(ids_by_tokenizer[0]).bounds) == 0
        n_words = np.diff(word_indices.bounds)
        n_words[
            word_indices.owners(np.flatnonzero(fails_round_trip[word_indices.values]))
        ] = 0
        valid_indices = word_indices.values[
            concat_ranges(word_indices.bounds[:-1], n_words)
        ]
        offsets = np.append(0, np.cumsum(n_words))
        encoded = (
            utf8_bytes(ids_per_word.take(valid_indices))
            for ids_per_word in ids_by_tokenizer
        )
        return [
            RaggedArray(
                ids.values.view(TOKEN_ID_DTYPE),
                ids.bounds[offsets] // TOKEN_ID_DTYPE.itemsize,
            )
            for ids in encoded
        ]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return word boundaries. Whitespace runs split by lookahead, so only a space before a word starts one."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_whitespace_or_end = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._breaks.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_whitespace_or_end[:-1] = _IS_WHITESPACE_LEAD_BYTE.take(data)
        is_boundary[:-1] &= ~((data == _SPACE) & is_whitespace_or_end[1:])
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, words: list[bytes]) -> list[tuple[bytes, bytes]]:
        id_pairs = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(id_pairs) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            texts = [words[index].decode() for index in indices]
            encodings = self._byte_level.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids_with_sentinel = self._pieces.encode(
                [_SENTINEL_CHAR + text for text in texts], num_threads=1
            )
            for index, encoding, piece_ids in zip(
                indices, encodings, ids_with_sentinel
            ):
                word = words[index]
                id_pairs[index] = self._packed(
                    word, encoding.ids, piece_ids[self._n_guard_ids :]
                )
                if (
                    len(word) <= _MAX_CACHED_WORD_LENGTH
                    and len(self._known) < _WORD_CACHE_SIZE
                ):
                    self._known[word] = id_pairs[index]
        return id_pairs

    def _packed(
        self, word: bytes, bpe_ids: list[int], piece_ids: list[int]
    ) -> tuple[bytes, bytes]:
        bpe_vocab, piece_vocab = self._spellings
        if (
            b"".join([bpe_vocab[i] for i in bpe_ids])
            == word
            == b"".join([piece_vocab[i] for i in piece_ids])
        ):
            return (
                np.array(bpe_ids, TOKEN_ID_DTYPE).tobytes(),
                np.array(piece_ids, TOKEN_ID_DTYPE).tobytes(),
            )
        return b"", b""


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_path: str, piece_path: str) -> TokenizerPair:
    """Load the tokenizer pair from the given files, cached per Python process."""
    return TokenizerPair(byte_level_path, piece_path)
