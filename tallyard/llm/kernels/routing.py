"""Route queries to the partitions of a large vector table that they need to search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import list_lengths, to_list_array

_MAX_BITS, _MAX_GROVES = 24, 256
# A bucket smaller than this fraction of a shard does not justify building its own LSH forest.
_MIN_FILL_RATIO = 0.1
_BATCH_ROWS = 1024
# One query against a shard's forest takes about as long as indexing this many vectors.
_QUERY_COST = 64


@dataclass(frozen=True)
class Routing:
    """LSH partitioning into buckets (cells), keyed by a hash prefix of length ``bits``.

    ``groves`` is the number of hash tables, each a group of trees that share the prefix. Every
    vector belongs to one bucket per table, and a query searches only its own buckets.
    With zero bits, all vectors are in one bucket.
    """

    bits: int = 0
    groves: int = 1

    @classmethod
    def cheapest(
        cls,
        near: np.ndarray,
        far: np.ndarray,
        min_recall: float,
        shards: float,
        blocks: float,
    ) -> Routing:
        """Return the lowest-cost routing that co-locates at least ``min_recall`` of the neighbours.

        ``near`` and ``far`` are sampled cosine similarities of neighbours and of unrelated vectors.
        A random hyperplane separates two vectors with probability ``angle / pi``.
        """
        near, far = (
            1 - np.arccos(np.clip(cosines, -1, 1)) / np.pi for cosines in (near, far)
        )
        costs = {}
        table_counts = np.unique(np.geomspace(1, _MAX_GROVES, 40).astype(int))
        for bits in range(_MAX_BITS + 1):
            collision_prob = np.mean(far**bits)
            if bits and shards * collision_prob < _MIN_FILL_RATIO:
                break
            recall = 1 - ((1 - near**bits) ** table_counts[:, None]).mean(axis=1)
            table_cost = _QUERY_COST * blocks * (
                1 + shards * collision_prob
            ) + shards * (1 + blocks * collision_prob)
            costs |= {
                cls(bits, int(n)): n * table_cost
                for n in table_counts[recall >= min_recall]
            }
        return min(costs, key=costs.get)

    def cells(self, vectors: pa.ListArray, seed: int) -> pa.ListArray:
        """Return each vector's bucket id in every hash table."""
        buckets = np.tile(np.arange(self.groves) << self.bits, (len(vectors), 1))
        dims = list_lengths(vectors)
        for dim in np.unique(dims):
            shape = dim, self.groves, self.bits
            planes = np.random.default_rng([seed, self.bits]).standard_normal(shape)
            rows = np.flatnonzero(dims == dim)
            for batch in np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS)):
                values = (
                    vectors.take(batch).flatten().to_numpy().reshape(len(batch), dim)
                )
                buckets[batch] += (np.tensordot(values, planes, 1) > 0) @ (
                    1 << np.arange(self.bits)
                )
        return to_list_array(np.arange(len(vectors) + 1) * self.groves, buckets.ravel())
