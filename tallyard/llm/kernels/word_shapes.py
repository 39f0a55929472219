"""Tokenization and word-shape features for tagging personal data."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import GOLDEN_RATIO_64, mix64
from tallyard.llm.kernels.words import Words, concat_texts

FEATURE_BITS = 17
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KIND_PATTERNS = rb"[\x20\x09\x0B-\x0D]", rb"[A-Za-z\x80-\xFF]", rb"[0-9]", rb"(?s)."
_KINDS = bytes(
    next(
        kind
        for kind, pattern in enumerate(_KIND_PATTERNS)
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)
# Maps a token's first byte to its base shape: A for capitals, a for other letters, 0 for digits.
_INITIALS = np.arange(256, dtype=np.uint64)
_INITIALS[np.frombuffer(_KINDS, np.uint8) == _LETTER] = ord("a")
_INITIALS[ord("A") : ord("Z") + 1], _INITIALS[ord("0") : ord("9") + 1] = ord("A"), ord(
    "0"
)
# Spelled-out symbols and top-level domains. Each gets its own shape.
_CUE_WORDS = [
    int.from_bytes(word, "little") for word in b"at dot com org net edu gov".split()
]
_LOWERCASE_MASK = np.uint64(int.from_bytes(b"\x20" * 8, "little"))
# Feature templates: shape n-grams as (offset from the current token, length).
_TEMPLATES = (0, 1), (-1, 2), (0, 2), (-2, 3), (-1, 3), (0, 3), (-4, 3), (2, 3)
_PADDING = 4


def tokenize_with_features(
    texts: pa.Array,
) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """Return the tokens, their features per template, and the token count of each line.

    A token is a run of letters, a run of digits or any other single non-space character. Its
    shape encodes its kind, case, number of digits, and whether a space precedes it.
    """
    data, text_starts = concat_texts(texts)
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    bounds = np.flatnonzero((kinds != np.roll(kinds, 1)) | (kinds == _SIGN))
    non_space = np.flatnonzero(kinds[bounds] != _SPACE)
    starts = bounds[non_space]
    ends = np.append(bounds, len(data))[non_space + 1]
    tokens = Words(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )

    lengths = ends - starts
    initials = _INITIALS[np.frombuffer(data, np.uint8)[starts]]
    digit_counts = np.minimum(lengths, 20) * (kinds[starts] == _DIGIT)
    shapes = initials | (digit_counts << 9 | (kinds[starts - 1] == _SPACE) << 8).view(
        np.uint64
    )
    short_words = np.flatnonzero((lengths <= 3) & (kinds[starts] == _LETTER))
    packed = tokens.packed(starts[short_words], lengths[short_words])
    packed |= _LOWERCASE_MASK >> (64 - 8 * lengths[short_words]).view(np.uint64)
    shapes[short_words] |= packed * np.isin(packed, _CUE_WORDS, kind="sort") << 16

    line_ends = np.flatnonzero(initials == ord("\n"))
    return tokens, _extract_features(shapes, line_ends), np.diff(line_ends, prepend=-1)


def _extract_features(shapes: np.ndarray, line_ends: np.ndarray) -> list[np.ndarray]:
    """Hash shape n-grams per template, padding so no feature crosses a line or text boundary."""
    line_ids = np.repeat(np.arange(len(line_ends)), np.diff(line_ends, prepend=-1))
    positions = np.arange(len(shapes)) + _PADDING * (line_ids + 1)
    padded = np.zeros(len(shapes) + _PADDING * (len(line_ends) + 1), np.uint64)
    padded[positions] = mix64(shapes)
    ngrams = {1: padded}
    for length in (2, 3):
        ngrams[length] = (ngrams[length - 1][:-1] + length) * GOLDEN_RATIO_64 + padded[
            length - 1 :
        ]
    slots = {
        length: (ngram >> 64 - FEATURE_BITS).view(np.int64)
        for length, ngram in ngrams.items()
    }
    return [
        slots[length].take(positions + offset) ^ template_id
        for template_id, (offset, length) in enumerate(_TEMPLATES)
    ]
