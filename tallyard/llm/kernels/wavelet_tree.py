"""A Huffman-shaped wavelet tree, laid out level by level as a wavelet matrix.

A symbol uses one bit on each level that its code reaches. The sequence therefore needs less than
one bit per symbol above its entropy, and rank queries are fastest for frequent symbols.
"""

from __future__ import annotations

import numpy as np

from tallyard.llm.kernels.arrays import lengths_to_offsets


class WaveletTree:
    """Supports rank queries (prefix counts) over ``symbols`` with values below ``alphabet_size``."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        counts = np.bincount(symbols, minlength=alphabet_size)
        self._lengths = huffman_code_lengths(np.maximum(counts, 1))
        self._codes = _codes(self._lengths)
        self._levels = []
        codes = self._codes[symbols]
        for depth in range(self._lengths.max()):
            codes = codes[: counts[self._lengths > depth].sum()]
            bits = codes & (1 << depth) > 0
            self._levels.append(_Level(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    @property
    def bits(self) -> int:
        """The size of the compressed sequence in bits, excluding the count and code tables."""
        return sum(8 * level.cells.nbytes for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, or each position in its column."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaves, sorting by code length to keep active queries contiguous."""
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbols[order]]
        cursors = positions.take(order, axis=-1)
        for depth, n_finished in enumerate(np.bincount(lengths).cumsum()[:-1]):
            active = cursors[..., n_finished:]
            active[:] = self._levels[depth].below(
                active, codes[n_finished:] & (1 << depth)
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[..., order] = cursors
        return leaf_positions


class _Level:
    """A packed bit vector with a precomputed rank at the start of each 64-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.cells = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self.cells)).astype(np.int32)
        self._zeros = len(bits) - int(self._before[-1])

    def below(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where all zeros precede all ones."""
        block = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        rank = self._before.take(block) + np.bitwise_count(
            self.cells.take(block) & prefix_mask
        )
        return np.where(bits, self._zeros + rank, positions - rank)


def huffman_code_lengths(weights: np.ndarray) -> np.ndarray:
    """Return the Huffman code lengths for positive weights.

    No merged node weighs less than the two smallest weights combined, so all nodes up to that weight
    are paired in one iteration. The iteration count grows with tree depth, not alphabet size.
    """
    n_leaves, merges = len(weights), []
    nodes, n_nodes = np.arange(n_leaves), n_leaves
    while len(nodes) > 1:
        order = np.argsort(weights, kind="stable")
        nodes, weights = nodes[order], weights[order]
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        parents = np.arange(n_nodes, n_nodes + n_pairs)
        n_nodes = n_nodes + n_pairs
        merges.append((parents, nodes[: 2 * n_pairs]))
        nodes = np.append(nodes[2 * n_pairs :], parents)
        weights = np.append(
            weights[2 * n_pairs :], weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1)
        )

    depths = np.zeros(n_nodes, np.uint8)
    for parents, children in reversed(merges):
        depths[children] = np.repeat(depths[parents] + 1, 2)
    return depths[:n_leaves]


def _codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes, placing leaves last on each level to avoid gaps."""
    dtype = np.min_scalar_type(1 << int(lengths.max()))
    codes = np.zeros(len(lengths), dtype)
    internal = np.zeros(1, dtype)
    for depth in range(lengths.max()):
        nodes = np.append(internal, internal | 1 << depth)
        leaves = np.flatnonzero(lengths == depth + 1)
        internal, codes[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
    return codes
