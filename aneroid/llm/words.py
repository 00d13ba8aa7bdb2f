"""Unicode-aware word tokenisation that ignores case and typographic variants.

Texts are NFKC-normalised and lowercased. A word is then a run of letters, digits and marks, or a
single character of a script that is written without spaces.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aneroid.llm.arrays import RaggedArray, hash_byte_spans, concat_ranges, utf8_bytes

# Unicode character name prefixes of scripts written without spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "YI ",
)
_KNOWN, _IN_WORD, _ALONE, _UNSTABLE = 1, 2, 4, 8
_ASCII_IN_WORD = np.array(
    [bytes([value]).isalnum() or value > 127 for value in range(256)]
)
_CHAR_FLAGS_CACHE = np.zeros(0x110000, np.uint8)


def _character_flags(char: str) -> int:
    category = unicodedata.category(char)[0]
    name = unicodedata.name(char, "")
    is_combining = category == "M" or name.startswith(
        ("HANGUL JUNGSEONG", "HANGUL JONGSEONG")
    )
    needs_nfkc = is_combining or unicodedata.normalize("NFKC", char) != char
    return (
        _KNOWN
        | _IN_WORD * (category in "LNM")
        | _ALONE * name.startswith(_UNSPACED_SCRIPTS)
        | _UNSTABLE * needs_nfkc
    )


def _find_non_ascii_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and flags of each non-ASCII character. Flags are cached per code point."""
    offsets = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[offsets].astype(np.int64)
    lengths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> lengths)
    for byte_index in (1, 2, 3):
        incomplete = np.flatnonzero(lengths > byte_index)
        code_points[incomplete] = (
            code_points[incomplete] << 6 | data[offsets[incomplete] + byte_index] & 0x3F
        )
    for code_point in np.unique(code_points[_CHAR_FLAGS_CACHE[code_points] == 0]):
        _CHAR_FLAGS_CACHE[code_point] = _character_flags(chr(code_point))
    return offsets, lengths, _CHAR_FLAGS_CACHE[code_points]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Apply NFKC normalisation. It is slow, so texts with no characters it could change are skipped."""
    encoded = utf8_bytes(texts)
    offsets, _, flags = _find_non_ascii_characters(encoded.values)
    needs_nfkc = np.zeros(len(texts), bool)
    needs_nfkc[encoded.owners(offsets[flags & _UNSTABLE > 0])] = True
    if not needs_nfkc.any():
        return texts
    normalised = [
        unicodedata.normalize("NFKC", text)
        for text in texts.filter(needs_nfkc).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, pa.array(needs_nfkc), pa.array(normalised, texts.type)
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Tokenise each text and return the 64-bit hashes of its words. Texts must be non-null, valid UTF-8."""
    encoded = utf8_bytes(pc.utf8_lower(_normalise_texts(texts)))
    offsets, lengths, flags = _find_non_ascii_characters(encoded.values)
    in_word = _ASCII_IN_WORD.take(encoded.values)
    is_separator = flags & _IN_WORD == 0
    is_unspaced = flags & _ALONE > 0
    in_word[concat_ranges(offsets[is_separator], lengths[is_separator])] = False
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[
        np.concatenate(
            [encoded.bounds, offsets[is_unspaced], (offsets + lengths)[is_unspaced]]
        )
    ] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return RaggedArray(
        hash_byte_spans(encoded.values, starts, ends),
        np.searchsorted(starts, encoded.bounds),
    )
