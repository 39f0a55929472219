"""Approximate nearest neighbour search by Euclidean distance, using LSH forests.

The leading bits of a vector's hashes route it to cells, and the remaining bits are searched within
a cell. A cell's vectors are partitioned into shards of bounded size and its queries into blocks.
Each task builds one shard's forest, retrieves candidates for one block and computes their exact
distances. Because the forest size is fixed, its recall does not degrade as the table grows.

The number of routing bits that can be used without losing neighbours depends on how well separated
they are from other vectors, so it is calibrated on a sample of queries. Small or unstructured
tables use no routing bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tallyard.llm.frames import broadcast_if_small, sample_by_hash, materialize
from tallyard.llm.kernels.arrays import concat_ranges, find_runs
from tallyard.llm.kernels.hash_forest import LSHForest
from tallyard.llm.kernels.routing import Routing
from tallyard.plans.joins import lookup_join
from tallyard.plans.ordering import top_per_group

_CELL_KEYS = ["length", "cell"]
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. More trees or candidates raise recall and cost; larger shards lower both.

    The defaults keep recall above 0.9 even for vectors with little structure. If ``routing`` is
    not set, it is calibrated on ``probes`` sample queries to retain at least a ``routing_recall``
    fraction of their neighbours.
    """

    trees: int = 192
    candidates_per_tree: int = 32
    shard_rows: int = 2**14
    block_queries: int = 2**14
    routing: Routing | None = None
    routing_recall: float = 0.98
    probes: int = 128
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. A query
    never matches its own id or a vector of another dimension, and ties go to the smaller id. Rows
    are dropped if their id is null or their vector is null, empty, zero or has non-finite values.
    Duplicate id pairs are returned once, with their minimum distance. Empty input returns no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    routing = settings.routing or _calibrate_routing(vectors, queries, k, settings)
    neighbours_df = _search(vectors, queries, k, settings, routing)
    if not routing.bits:
        return neighbours_df
    # Fall back to searching the whole table for queries whose cells hold too few vectors.
    neighbours_df = materialize(neighbours_df, "neighbours")
    complete_ids = neighbours_df.filter(col("rank") == k).select("query_id")
    fallback_queries = queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    return neighbours_df.join(complete_ids, "query_id").union(
        _search(vectors, fallback_queries, k, settings, Routing())
    )


def _calibrate_routing(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ForestSettings
) -> Routing:
    num_shards = vectors.count() / settings.shard_rows
    num_queries = queries.count()
    if num_shards <= 1 or num_queries <= 2 * settings.probes:
        return Routing()
    probes = sample_by_hash(queries, xxhash64("vec_id"), settings.probes).drop("order")
    probe_queries = probes.toDF("query_id", "query")
    neighbours_df = _search(vectors, probes, k, settings, Routing()).join(
        probe_queries, "query_id"
    )
    pairs = vectors.join(broadcast(neighbours_df), "vec_id").filter(
        "size(embedding) = size(query)"
    )
    pairs = (
        pairs.groupBy("rank", "query_id")
        .agg(F.min(array("query", "embedding")))
        .collect()
    )
    if len({len(pair[2][0]) for pair in pairs}) != 1:
        return Routing()
    pair_vectors = np.array([pair[2] for pair in sorted(pairs)])
    query, neighbour = (
        pair_vectors / np.linalg.norm(pair_vectors, axis=2, keepdims=True)
    ).transpose(1, 0, 2)
    neighbour_cosines = (query * neighbour).sum(axis=1)
    background_cosines = (query * np.roll(neighbour, 1, 0)).sum(axis=1)
    num_blocks = num_queries / settings.block_queries
    return Routing.cheapest(
        neighbour_cosines,
        background_cosines,
        settings.routing_recall,
        num_shards,
        num_blocks,
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    routing: Routing,
) -> DataFrame:
    route_udf = arrow_udf(
        lambda column: routing.cells(column, settings.seed), "array<long>"
    )
    cell = explode(route_udf("embedding")) if routing.bits else lit(0)
    vectors, queries = (
        rows.select("*", size("embedding").alias("length"), cell.alias("cell"))
        for rows in (vectors, queries)
    )

    def count_partitions(
        rows: DataFrame, partition_size: int, output_col: str
    ) -> DataFrame:
        return rows.groupBy(*_CELL_KEYS).agg(
            ceil(count("*") / partition_size).alias(output_col)
        )

    def partition_and_replicate(
        rows: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        partition_id = pmod(xxhash64("vec_id", "embedding"), partition_col)
        replica_id = explode(sequence(lit(0), col(replica_col) - 1))
        assigned_df = (
            lookup_join(rows, grid_df, _CELL_KEYS)
            .withColumn(partition_col, partition_id)
            .withColumn(replica_col, replica_id)
        )
        # Re-alias the columns to avoid ambiguity when queries and vectors come from the same table.
        return assigned_df.toDF(*assigned_df.columns).groupBy(
            *_CELL_KEYS, "shard", "block"
        )

    def search(shard, block):
        return _search_shard(shard, block, k, settings)

    grid_df = count_partitions(vectors, settings.shard_rows, "shard")
    grid_df = grid_df.join(
        count_partitions(queries, settings.block_queries, "block"), _CELL_KEYS
    )
    grid_df = broadcast_if_small(materialize(grid_df, "cells"))
    candidates_df = (
        partition_and_replicate(vectors, "shard", "block")
        .cogroup(partition_and_replicate(queries, "block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, distance double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    top_k_df = top_per_group(
        candidates_df, ["query_id"], [col("distance")], ["vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", col("rank").cast("int"), "vec_id", "distance")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = rows.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return rows.select(col("vec_id").cast("long"), "embedding").distinct()


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    if not (len(shard) and len(block)):
        return _RESULT_SCHEMA.empty_table()
    # Deduplicate vectors before indexing. Only the k + 1 smallest ids of each can win a tie.
    points, row_to_point = np.unique(
        _to_embedding_matrix(shard), axis=0, return_inverse=True
    )
    point_indices, ids = np.unique(
        [row_to_point.ravel(), shard["vec_id"].to_numpy()], axis=1
    )
    id_starts, id_counts = find_runs(point_indices)
    id_counts = np.minimum(id_counts, k + 1)
    candidate_limit = k + 1 + len(ids) - len(np.unique(ids))

    forest = LSHForest(points, settings.trees, settings.seed)
    queries = _to_embedding_matrix(block)
    candidates_by_query = forest.candidates(
        queries, max(settings.candidates_per_tree, k + 1)
    )
    results = []
    for query_id, query, candidates in zip(
        block["vec_id"].to_numpy(), queries, candidates_by_query
    ):
        distances = np.sqrt(np.square(points[candidates] - query).sum(axis=1))
        within_cutoff = distances <= np.sort(distances)[:candidate_limit][-1]
        candidates = candidates[within_cutoff]
        distances = distances[within_cutoff]
        candidate_ids = ids[concat_ranges(id_starts[candidates], id_counts[candidates])]
        results.append(
            _top_k(
                query_id, candidate_ids, np.repeat(distances, id_counts[candidates]), k
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _top_k(
    query_id: int, ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort([ids, distances])
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    order = order[ids[order] != query_id][:k]
    return np.full(len(order), query_id), ids[order], distances[order]


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)
