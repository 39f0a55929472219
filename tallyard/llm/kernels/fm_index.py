"""An FM-index over many short sequences, with batched search for thousands of patterns.

Based on Ferragina and Manzini (2000). Matching statistics follow Ohlebusch, Gog and
Kuegel (2010).
"""

from __future__ import annotations

import numpy as np

from tallyard.llm.kernels.arrays import lengths_to_offsets
from tallyard.llm.kernels.wavelet_tree import WaveletTree

_FAN_OUT = 32


class _RangeMinTree:
    """Finds the index of the next value below a bound. The last value must be below every bound."""

    def __init__(self, values: np.ndarray):
        self._blocks = np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(
            -1, _FAN_OUT
        )
        self._above = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def next_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, _FAN_OUT)
        hits = (self._blocks[block] < bounds[:, None]) & (
            np.arange(_FAN_OUT) >= offset[:, None]
        )
        misses = np.flatnonzero(~hits.any(axis=1))
        if len(misses):
            block[misses] = self._above.next_below(block[misses] + 1, bounds[misses])
            hits[misses] = self._blocks[block[misses]] < bounds[misses, None]
        return block * _FAN_OUT + hits.argmax(axis=1)


class FMIndex:
    """Indexes the sequences ``symbols[offsets[i]:offsets[i + 1]]``. Symbols must be positive.

    Neither the text nor its suffix array is stored: only the entropy-compressed Burrows-Wheeler
    transform and the longest common prefix (LCP) array, at one or two bytes per entry.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        counts = np.bincount(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(counts)
        self._transform = WaveletTree(text[suffix_array - 1], len(counts))
        self._rightwards = _RangeMinTree(self._common)
        self._leftwards = _RangeMinTree(self._common[::-1])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        A match for pattern ``i`` must occur at least ``min_counts[i]`` times in the index. All
        patterns are processed together, right to left. Backward search extends a match to the left;
        if that fails, the match is truncated on the right and the extension is retried.
        """
        lengths = np.zeros(len(symbols), np.int64)
        zeros = np.zeros(len(min_counts), np.int64)
        state = np.stack(
            [
                offsets[1:] - 1,
                offsets[:-1],
                min_counts,
                zeros,
                zeros + self._size,
                zeros,
            ]
        )
        while (state := state.compress(state[0] >= state[1], axis=1)).size:
            positions = state[0]
            min_counts = state[2]
            intervals = state[3:5]
            depth = state[5]
            symbol = symbols[positions]
            extended_intervals = self._smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            can_extend = extended_intervals[1] - extended_intervals[0] >= min_counts
            np.copyto(intervals, extended_intervals, where=can_extend)
            depth += can_extend
            lengths[positions] = depth
            must_truncate = ~can_extend & (depth > 0)
            intervals[:, must_truncate], depth[must_truncate] = self._shortened(
                *intervals[:, must_truncate]
            )
            positions -= ~must_truncate
        return lengths

    def _shortened(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest more frequent prefix."""
        depth = np.maximum(self._common[low], self._common[high])
        intervals = np.repeat([[0], [self._size]], len(low), axis=1)
        non_root = np.flatnonzero(depth)
        intervals[0, non_root] = self._size - self._leftwards.next_below(
            self._size - low[non_root], depth[non_root]
        )
        intervals[1, non_root] = self._rightwards.next_below(
            high[non_root], depth[non_root]
        )
        return intervals, depth


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP of each suffix with its predecessor.

    Each terminator is treated as a unique symbol, so no comparison runs past a sequence's end.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size), text.astype(np.int64) + size)
    rank_levels = []
    while True:
        order = np.argsort(keys)
        ranks = np.zeros(size, np.int32)
        ranks[order[1:]] = np.cumsum(np.diff(keys[order]) > 0, dtype=np.int32)
        if ranks[order[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(ranks, -(1 << len(rank_levels)))
        rank_levels.append(ranks)

    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (ranks[order[:-1] + lcp] == ranks[order[1:] + lcp]) * (1 << level)
    return order, np.pad(lcp, 1).astype(np.min_scalar_type(1 << len(rank_levels)))
