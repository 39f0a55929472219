"""Text quality statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import (
    lengths_to_offsets,
    segment_ids,
    find_runs,
    to_struct_array,
)
from tallyard.llm.kernels.words import (
    ALPHANUMERIC,
    PhraseHashes,
    Words,
    build_byte_table,
)

_BYTE_CLASS_TABLES = {
    "capital_share": build_byte_table(rb"[A-Z]"),
    "digit_share": build_byte_table(rb"[0-9]"),
    "punctuation_share": build_byte_table(rb"[.,;:]"),
    "symbol_share": build_byte_table(rb"[!#$%&*+/<=>?@\[\\\]^_`{|}~]"),
}
STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "words_per_line",
    "short_word_share",
    "symbol_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    *_BYTE_CLASS_TABLES,
)
_TEXT_SHIFT = np.uint64(40)


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute :data:`STATISTICS` over each full text. All are 0 for null or empty texts."""
    words = Words.of(texts)
    counts = words.counts
    lengths = words.ends - words.starts
    text_ids = segment_ids(counts)
    hashes = words.hashes()

    def mean_per_word(
        values: np.ndarray, group_ids: np.ndarray = text_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) / np.maximum(counts, 1)

    word_text_ids, word_freqs = _count_hashes_per_text(text_ids, hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, word_text_ids, word_freqs - 1)

    data = np.frombuffer(words.data, np.uint8)
    line_words = np.diff(
        np.searchsorted(words.starts, np.flatnonzero(data == 10)), prepend=0
    )
    line_words = line_words[line_words > 0]
    line_starts = lengths_to_offsets(line_words)[:-1]
    n_lines = np.maximum(np.bincount(text_ids[line_starts], minlength=len(texts)), 1)
    line_hashes = PhraseHashes(hashes).of(line_starts, line_words)
    line_text_ids, line_freqs = _count_hashes_per_text(
        text_ids[line_starts], line_hashes
    )

    stats = {
        "n_words": counts.astype(float),
        "mean_word_bytes": mean_per_word(lengths),
        "words_per_line": counts / n_lines,
        "short_word_share": mean_per_word(lengths <= 3),
        "symbol_word_share": mean_per_word(
            ~np.frombuffer(ALPHANUMERIC, bool)[data[words.starts]]
        ),
        "distinct_word_share": mean_per_word(word_freqs > 0, word_text_ids),
        "top_word_share": max_repeats / np.maximum(counts, 1),
        "stutter_share": mean_per_word(
            (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1]), text_ids[1:]
        ),
        "repeated_line_share": np.bincount(line_text_ids, line_freqs - 1, len(texts))
        / n_lines,
    }
    n_bytes = np.maximum(np.diff(words.text_starts) - 1, 1)
    for name, byte_table in _BYTE_CLASS_TABLES.items():
        positions = np.flatnonzero(
            np.frombuffer(words.data.translate(byte_table), bool)
        )
        stats[name] = np.diff(np.searchsorted(positions, words.text_starts)) / n_bytes
    return to_struct_array(**stats)


def _count_hashes_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by (text id, hash) and return each group's text id and count."""
    keys = np.sort(
        text_ids.view(np.uint64) << _TEXT_SHIFT | hashes >> (64 - _TEXT_SHIFT)
    )
    starts, counts = find_runs(keys)
    return (keys[starts] >> _TEXT_SHIFT).view(np.int64), counts
