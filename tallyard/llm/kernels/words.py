"""Tokenize batches of texts into byte offsets, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    mix64,
    to_list_array,
    to_struct_array,
)

# Process texts in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
# Every non-ASCII character counts as a letter.
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` bytes, without splitting any text."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the newline-terminated texts as one buffer, with offsets. Nulls count as empty."""
    lines = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    starts = lengths_to_offsets(pc.binary_length(lines).to_numpy())
    return lines.buffers()[2][: starts[-1]].to_pybytes(), starts


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins at word ``offsets[t]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_table: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize into runs of bytes matching ``byte_table``, optionally lowercasing ASCII."""
        data, text_starts = concat_texts(texts)
        in_word = np.frombuffer(data.translate(byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        offsets = np.searchsorted(starts, text_starts)
        return cls(data.lower() if lower else data, text_starts, starts, ends, offsets)

    @classmethod
    def whole_lines(cls, texts: pa.Array) -> Words:
        """Treat each text, including its trailing newline, as a single word."""
        data, bounds = concat_texts(texts)
        return cls(data, bounds, bounds[:-1], bounds[1:], np.arange(len(bounds)))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sliding window's first word index and width, and the window count per text.

        A text with at least one word but fewer than ``width`` forms a single window.
        """
        widths = np.minimum(self.counts, width)
        window_counts = np.minimum(self.counts - widths + 1, self.counts)
        return (
            concat_ranges(self.offsets[:-1], window_counts),
            np.repeat(widths, window_counts),
            window_counts,
        )

    def packed(self, positions: np.ndarray, lengths) -> np.ndarray:
        """Pack up to eight bytes from each position into a uint64."""
        strided = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        return strided[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(self.packed(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(1, extra_blocks)
        block_starts = (
            np.repeat(self.starts[long_words], extra_blocks) + 8 * block_indices
        )
        block_hashes = mix64(
            self.packed(
                block_starts,
                np.repeat(self.ends[long_words], extra_blocks) - block_starts,
            )
        )
        block_hashes = mix64(
            block_hashes + block_indices.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes)

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets within their own texts."""
        if not positions.size:
            return positions
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self.text_starts[
            np.searchsorted(self.text_starts, positions, "right") - 1
        ]
        extra_bytes = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - extra_bytes

    def spans(self, range_starts: np.ndarray, range_ends: np.ndarray) -> pa.ListArray:
        """Convert sorted half-open word ranges to per-text span lists, in characters and words."""
        offsets = np.searchsorted(range_starts, self.offsets)
        start, end = self.code_points(
            np.array([self.starts[range_starts], self.ends[range_ends - 1]])
        )
        first_word = range_starts - np.repeat(self.offsets[:-1], np.diff(offsets))
        return to_list_array(
            offsets,
            to_struct_array(
                start=start,
                end=end,
                first_word=first_word,
                n_words=range_ends - range_starts,
            ),
        )


class PhraseHashes:
    """Hashes any run of consecutive words in constant time, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(count, GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._shifts = np.full(
            count, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hash the phrases of ``lengths`` words that begin at word indices ``starts``."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )
