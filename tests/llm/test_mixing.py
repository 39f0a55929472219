"""Tests for source mixing: target allocation, shard quotas and document sampling."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.mixing import (
    plan_mix,
    compute_shard_quotas,
    allocate_source_targets,
    compute_corpus_stats,
)
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text, split


def test_shortfall_from_capped_sources_is_redistributed():
    sizes = {"a": 1, "b": 11, "c": 88, None: 0, "d": 9}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert allocate_source_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 33,
        "c": 64,
        None: 0,
        "d": 0,
    }


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_quotas_are_balanced_and_assign_each_sample_once(shards):
    quotas = np.array([5000, 0, 3, 1400])
    offsets, counts = np.stack(
        [compute_shard_quotas(quotas, shards, i, 0) for i in range(shards)], axis=1
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_match_mean_and_variance_of_global_shuffle():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_sample_mix_meets_each_target_within_half_a_document(
    spark, sample_dir, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, sample_dir).collect()
    }
    rows_by_source = defaultdict(list)
    for doc_id, text, source in sample_documents:
        assert rows_by_id[doc_id].size == len(split(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2
        repeat_counts = {row.taken / row.size for row in rows}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
    targets = [rows_by_source[source][0].target for source in sorted(rows_by_source)]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows_by_id.values()))
    assert targets[:2] == pytest.approx([5 * targets[2], 2 * targets[2]])


def test_sampled_documents_match_plan_regardless_of_partitioning(large):
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 20), "aab"[doc_id % 3])
        for doc_id in range(600)
    ]
    docs_df = documents(large, rows)
    settings = {"block_words": 50, "shard_words": 2000}
    corpus_stats = compute_corpus_stats(docs_df)
    usage = (
        plan_mix(corpus_stats, {"a": 1, "b": 4}, **settings)
        .usage(corpus_stats)
        .collect()
    )
    shuffled_df = docs_df.repartition(5)
    sampled = (
        plan_mix(compute_corpus_stats(shuffled_df), {"a": 1, "b": 4}, **settings)
        .sample(shuffled_df)
        .collect()
    )

    planned = Counter((row.doc_id, shard) for row in usage for shard in row.shards)
    assert Counter((row.document.doc_id, row.shard) for row in sampled) == planned
    assert len({(row.shard, row.document.source) for row in sampled}) == 2 * 5
    first_shard_doc_ids = [row.document.doc_id for row in sampled if row.shard == 0]
    assert first_shard_doc_ids != sorted(first_shard_doc_ids)


def test_edge_case_rows_are_sampled_unchanged_at_most_three_times(large):
    docs_df = documents(
        large, [*edge_case_rows(), (1, "no source", None)], clashing=True
    )
    corpus_stats = compute_corpus_stats(docs_df)
    mix = plan_mix(corpus_stats, {"a": 1, "b": 1, None: 1}, total_words=10**6)
    eligible_rows = row_multiset(docs_df.filter("NOT source <=> 'ü'"))
    assert (
        row_multiset(mix.sample(docs_df), "document.*")
        == eligible_rows + eligible_rows + eligible_rows
    )
    assert row_multiset(mix.usage(corpus_stats), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_empty_table_or_empty_texts(spark, rows):
    corpus_stats = compute_corpus_stats(documents(spark, rows))
    mix = queries.plan_standard_mix(corpus_stats)
    assert mix.sample(documents(spark, rows)).count() == 0
    assert row_multiset(mix.usage(corpus_stats), "doc_id", "taken") == Counter(
        (row[0], 0) for row in rows
    )
