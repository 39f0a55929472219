"""Tests for the n-gram Jaccard join and connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyard.llm import jaccard_join, queries
from tallyard.llm.components import find_connected_components
from tallyard.llm.frames import scratch_tables
from tallyard.llm.jaccard_join import (
    BlockingSettings,
    drop_near_duplicates,
    find_similarity_groups,
)
from tallyard.llm.kernels.incidence import count_overlaps
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text, split


def brute_force_jaccard_groups(rows, n, percent):
    doc_words = [split(row[1], lower=True) for row in rows]
    ngram_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n, 0) + 1)} - {()}
        for w in doc_words
    ]
    groups = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (left_idx, left), (right_idx, right) in combinations(enumerate(ngram_sets), 2):
        passes_size_filter = 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right), 1
        )
        if passes_size_filter and (100 + percent) * len(left & right) >= percent * (
            len(left) + len(right)
        ):
            link_counts.update([left_idx, right_idx])
            for member in (merged := groups[left_idx] | groups[right_idx]):
                groups[member] = merged
    group_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (row[0], len(ngram_sets[i]), group_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    )


def without_links(groups):
    return Counter(row[:3] for row in groups.elements())


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sparse_product_counts_overlaps_in_rare_and_common_columns():
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(9000), 30), *rng.sample(range(12), 6)} for _ in range(300)
    ]
    left, right = (pa.array([*map(list, side)]) for side in (sets[:200], sets[150:]))
    expected = [
        [len(left_set & right_set) for right_set in sets[150:]]
        for left_set in sets[:200]
    ]
    assert count_overlaps(left, right).tolist() == expected


def test_connected_components_of_long_chains_and_stars(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(9, leaf) for leaf in range(1, 20)],
        (50, 50),
        (51, None),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    with scratch_tables(spark, "components") as store:
        actual = dict(find_connected_components(edges_df, store).collect())
    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(2, 20), 1
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_jaccard_groups(sample_documents, 3, 90)
    assert (
        row_multiset(find_similarity_groups(documents(spark, sample_documents), 3, 0.9))
        == expected
    )
    assert row_multiset(queries.jaccard_groups(spark, sample_dir)) == without_links(
        expected
    )


def test_edge_cases_short_texts_and_similarities_at_threshold(large):
    rows = edge_case_rows() + [
        (length, random_text(1, length)) for length in (10, 11, 12, 20, 22, 24, 27)
    ]
    rows += [
        (1, "ONE"),
        (2, "one two"),
        (3, " One\ttwo "),
        (4, random_text(906, 50)),
        (5, "a " * 9),
    ]
    rows += [
        (6, "a a a"),
        (7, "a a"),
        (8, apply_random_edits(edge_case_rows()[4][1], 0, 500)),
    ]
    groups_df = find_similarity_groups(documents(large, rows, clashing=True), 3, 0.9)
    assert row_multiset(groups_df) == brute_force_jaccard_groups(rows, 3, 90)


@pytest.mark.parametrize("n, percent", [(5, 80), (2, 50)])
def test_skewed_group_and_boilerplate_across_many_blocks_and_tiles(spark, n, percent):
    texts = [
        apply_random_edits(random_text(1, 120), seed, seed % 4) for seed in range(90)
    ]
    texts += [
        f"{random_text(2, 40)} {random_text(seed, seed)}" for seed in range(3, 40)
    ]
    rows = list(enumerate(random.Random(2).sample(texts, len(texts))))
    small_blocks = BlockingSettings(max_block_bytes=4000, tile_rows=7, tile_entries=900)
    args = documents(spark, rows), n, percent / 100, small_blocks
    expected = brute_force_jaccard_groups(rows, n, percent)
    assert row_multiset(find_similarity_groups(*args)) == expected
    assert row_multiset(
        find_similarity_groups(*args, count_links=False)
    ) == without_links(expected)


def test_near_duplicates_of_one_text_skip_pairwise_comparison(spark, monkeypatch):
    original_multiply = jaccard_join._multiplied
    call_sizes = []

    def multiply_spy(tiles, pairs, threshold):
        call_sizes.append((tiles.count(), pairs.count()))
        return original_multiply(tiles, pairs, threshold)

    monkeypatch.setattr(jaccard_join, "_multiplied", multiply_spy)
    rows = [(doc_id, f"{random_text(1, 200)} page{doc_id}") for doc_id in range(3000)]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), blocking=BlockingSettings(tile_rows=30)
    )
    assert row_multiset(deduped_df, "doc_id") == {(0,): 1} and call_sizes == [(100, 0)]


def test_deduplication_keeps_one_unchanged_row_per_group(large):
    base = random_text(1, 200)
    variant = apply_random_edits(random_text(1, 200), 0, 1)
    rows = [(3, base, "a"), (2, variant, "b"), (2, variant, "a"), (4, "", "a")]
    docs_df = documents(
        large, [*edge_case_rows(), *rows, (None, base, "a")], clashing=True
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "text", "source") == Counter(
        {*edge_case_rows(), *rows[2:]}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_or_empty_texts(spark, rows):
    assert row_multiset(
        find_similarity_groups(documents(spark, rows))
    ) == brute_force_jaccard_groups(rows, 5, 80)
