"""Tests for approximate nearest neighbour search against a brute-force exact search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyard.llm import neighbours, queries
from tallyard.llm.kernels.hash_forest import LSHForest
from tallyard.llm.kernels.routing import Routing
from tallyard.llm.neighbours import ForestSettings, find_nearest_neighbours


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def exact_neighbours(points, query_idx, k=10):
    distances = np.linalg.norm(points - points[query_idx], axis=1)
    return [i for i in np.argsort(distances, kind="stable")[: k + 1] if i != query_idx]


def test_full_shard_of_random_vectors_has_high_recall_without_full_scan():
    settings = ForestSettings()
    points = np.random.default_rng(1).standard_normal((settings.shard_rows, 64)) + 5
    forest = LSHForest(points, settings.trees, settings.seed)
    candidates = list(forest.candidates(points[:100], settings.candidates_per_tree))
    hits = [
        np.isin(exact_neighbours(points, i), candidate_ids)
        for i, candidate_ids in enumerate(candidates)
    ]
    assert np.mean(hits) >= 0.9
    assert np.mean([*map(len, candidates)]) < 0.5 * len(points)


def test_sample_search_has_exact_distances_and_high_recall(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    rows = queries.embedding_neighbours(spark, sample_dir).collect()
    assert [row["rank"] for row in rows] == [*range(1, 11)] * len(points[::100])
    assert (
        np.mean([row.vec_id in exact_neighbours(points, row.query_id) for row in rows])
        >= 0.9
    )
    for row in rows:
        distance = math.dist(points[row.query_id], points[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-14)


def test_finds_clustered_neighbours_across_many_shards_and_blocks(large):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((30, 16))[np.arange(1500) % 30] * 5
    points += rng.standard_normal(points.shape)
    vectors_df = make_vectors_df(large, list(enumerate(points.tolist())))
    settings = ForestSettings(
        trees=8, candidates_per_tree=12, shard_rows=400, block_queries=20
    )
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), 10, settings
    ).collect()
    assert len(rows) == 500
    assert (
        np.mean([row.vec_id in exact_neighbours(points, row.query_id) for row in rows])
        >= 0.95
    )


def test_routing_is_used_only_when_neighbours_are_well_separated():
    background_similarities = np.zeros(9)
    assert (
        Routing.cheapest(
            np.full(9, 0.45), background_similarities, 0.98, shards=4, blocks=1
        )
        == Routing()
    )
    routing = Routing.cheapest(
        np.full(9, 0.9), background_similarities, 0.98, shards=60_000, blocks=600
    )
    assert routing.groves / 2**routing.bits < 0.01
    assert Routing.cheapest(
        np.ones(9), background_similarities, 0.98, shards=4, blocks=1
    ) == Routing(bits=5)


def test_calibrated_routing_preserves_recall_and_handles_outlier_query(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_search = neighbours._search
    routings = []
    points = rng.standard_normal((200, 16))[np.arange(4000) % 200] * 10
    points = np.vstack([points + rng.standard_normal(points.shape), 40 * np.eye(1, 16)])
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))

    def search_spy(*args):
        routings.append(args[-1])
        return original_search(*args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    settings = ForestSettings(trees=4, shard_rows=25, block_queries=50, probes=20)
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id > 3800"), 10, settings
    ).collect()
    assert [routing.bits > 4 for routing in routings] == [False, True, False]
    assert len(rows) == 2000
    assert (
        np.mean([row.vec_id in exact_neighbours(points, row.query_id) for row in rows])
        >= 0.95
    )

    sparse_settings = ForestSettings(routing=Routing(bits=24))
    rows = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 4000"), 10, sparse_settings
    ).orderBy("rank")
    assert [row.vec_id for row in rows.collect()] == exact_neighbours(points, 4000)


def test_ties_duplicates_and_invalid_vectors(large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (7, [1.0, 3.0]),
    ]
    rows += [(100 - i, [4.0, 5.0]) for i in range(50)] + [
        *enumerate(invalid_vectors, 10)
    ]
    vectors_df = make_vectors_df(large, rows).withColumns(
        dict.fromkeys(["shard", "rank", "length"], lit("x"))
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 7 OR vec_id BETWEEN 10 AND 20"), k=3
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 51, 5.0),
        (0, 3, 52, 5.0),
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_vectors_than_neighbours(spark, size):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [1.0, vec_id + 0.0]) for vec_id in range(size)]
    )
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == size * (size - 1)
