"""An LSH forest (Bawa, Condie and Ganesan, 2005) over one shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyard.llm.kernels.arrays import concat_ranges

_BITS = 32
_BATCH_ROWS = 256


class LSHForest:
    """An index whose trees are sorted arrays of vector hashes, with one bit per random hyperplane.

    Vectors that share a hash prefix form a contiguous range. Each hash is prefixed with its tree
    index, so that all trees are stored in one array and searched in one call.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._size, self._trees = len(vectors), trees
        self._centre = np.median(vectors, axis=0)
        shape = vectors.shape[1], trees * _BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        hashes = self._hashed(vectors)
        self._members = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in hashes]
        )
        hashes.sort()
        self._strings = hashes.ravel()

    def candidates(
        self, queries: np.ndarray, min_per_tree: int
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the indices of the vectors with the longest matching prefixes.

        Each tree starts at its longest match. Prefixes are then shortened in lockstep, from the
        deepest level, until they cover ``min_per_tree`` vectors per tree on average, or all vectors.
        """
        target_count = min(min_per_tree, self._size) * self._trees
        for offset in range(0, len(queries), _BATCH_ROWS):
            hashes = self._hashed(queries[offset : offset + _BATCH_ROWS])
            depths = self._longest_prefixes(hashes)
            low, high = np.zeros((2, *hashes.shape), np.int64)
            for level in range(depths.max(), -1, -1):
                active = (depths >= level) & ((high - low).sum(axis=0) < target_count)
                suffix_mask = np.uint64(2 ** (_BITS - level) - 1)
                low[active] = np.searchsorted(
                    self._strings, hashes[active] & ~suffix_mask
                )
                high[active] = np.searchsorted(
                    self._strings, hashes[active] | suffix_mask, "right"
                )
            for starts, ends in zip(low.T, high.T):
                seen = np.zeros(self._size, bool)
                seen[self._members[concat_ranges(starts, ends - starts)]] = True
                yield np.flatnonzero(seen)

    def _hashed(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hashes, with one row per tree and one column per vector."""
        hashes = np.empty((self._trees, len(vectors)), np.uint64)
        for offset in range(0, len(vectors), _BATCH_ROWS):
            batch = slice(offset, offset + _BATCH_ROWS)
            centred = vectors[batch] - self._centre
            centred /= np.abs(centred).max(
                axis=1, keepdims=True, initial=np.finfo(float).tiny
            )
            sign_bits = centred.astype(np.float32) @ self._planes > 0
            hashes[:, batch] = np.packbits(sign_bits, axis=1).view(">u4").T
        hashes |= np.arange(self._trees, dtype=np.uint64)[:, None] << _BITS
        return hashes

    def _longest_prefixes(self, hashes: np.ndarray) -> np.ndarray:
        """Return longest common prefix lengths; only the two sorted neighbours need checking."""
        positions = np.searchsorted(self._strings, hashes)
        neighbours = self._strings.take([positions - 1, positions], mode="clip")
        return _BITS - np.frexp((neighbours ^ hashes).min(axis=0))[1]
