"""Tests for substring deduplication against a brute-force n-gram count."""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.kernels.arrays import lengths_to_offsets
from tallyard.llm.kernels.fm_index import FMIndex
from tallyard.llm.kernels.wavelet_tree import WaveletTree, huffman_code_lengths
from tallyard.llm.substring_dedup import remove_repeats
from tests.llm.corpus import documents, edge_case_rows, random_text, split

SEQUENCES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=40), min_size=1, max_size=6
)


def brute_force_dedup(rows, window):
    doc_words = [split(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[row[0], len(words), len(removed_positions), remaining_words] += 1
    return expected


def summarise_result(result_df):
    rows = result_df.collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split(row.text))) for row in rows
    )


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.random.default_rng(0).integers(0, 37, 640)
    query_symbols = np.arange(641) % 37
    positions = np.arange(641)
    expected = [
        (symbols[:pos] == symbol).sum() for symbol, pos in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 37).rank(query_symbols, positions).tolist() == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 5, 64, 300]), min_size=1, max_size=12))
def test_rank_handles_absent_rare_and_dominant_symbols(counts):
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    query_symbols, positions = np.indices((len(counts), len(symbols) + 1)).reshape(
        2, -1
    )
    expected = np.concatenate(
        [lengths_to_offsets(symbols == symbol) for symbol in range(len(counts))]
    )
    assert (
        WaveletTree(symbols, len(counts)).rank(query_symbols, positions).tolist()
        == expected.tolist()
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=60))
def test_total_code_length_matches_heap_based_huffman(counts):
    heap, total_bits = sorted(counts), 0
    while len(heap) > 1:
        heapq.heappush(heap, weight := heapq.heappop(heap) + heapq.heappop(heap))
        total_bits += weight
    assert huffman_code_lengths(np.array(counts)) @ np.array(counts) == total_bits


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.3, 50_000), return_inverse=True
    )[1]
    probs = np.bincount(symbols) / len(symbols)
    bits_per_symbol = WaveletTree(symbols, len(probs)).bits / len(symbols)
    assert bits_per_symbol < 1 - probs @ np.log2(probs) < 0.7 * np.log2(len(probs))


@settings(max_examples=60, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_return_longest_match_lengths(
    sequences, patterns, min_count
):
    sequences = [*sequences, [3]]
    substring_counts = Counter(
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            substring_counts[tuple(pattern[start : end + 1])] >= min_count
            for end in range(start, len(pattern))
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    index = FMIndex(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )
    query_args = np.concatenate(patterns), lengths_to_offsets([*map(len, patterns)])
    assert (
        index.matching_statistics(
            *query_args, np.full(len(patterns), min_count)
        ).tolist()
        == expected
    )


def test_removes_all_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [(1, "é  a b\nc\tend"), (2, "a b c"), (3, "a b C a b"), (4, None)]
    rows_by_id = {
        row.doc_id: row for row in remove_repeats(documents(spark, rows), 3).collect()
    }
    assert [rows_by_id[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "é  end",
        "",
        "a b C a b",
        None,
    ]
    assert [tuple(span) for span in rows_by_id[1].removed] == [(3, 8, 1, 3)]


def test_edge_cases_thresholds_and_repeats_within_one_document(large):
    at_threshold = random_text(1, 35)
    below_threshold = random_text(2, 34)
    rows = edge_case_rows() + [
        (
            1,
            f"{random_text(3, 40)} {at_threshold} {random_text(4, 40)} {below_threshold}",
        ),
        (2, f"{below_threshold} {random_text(5, 9)} {at_threshold}"),
        (3, "echo " * 35),
        (4, "again " * 36),
        (5, "tick tock " * 400),
        (6, f"{random_text(6, 60)} {random_text(7, 300)} {random_text(6, 60)}"),
        (7, " ".join(split(edge_case_rows()[4][1])[-51:])),
    ]
    result_df = remove_repeats(documents(large, rows, clashing=True), 35)
    assert summarise_result(result_df) == brute_force_dedup(rows, 35)
    assert {"document", "intervals", "a.b"} < set(result_df.columns)


@pytest.mark.parametrize(
    "window, anchor_words, shard_words", [(9, 2, 400), (9, 5, 4000), (1, 1, 50)]
)
def test_skewed_anchors_and_many_shards_do_not_affect_result(
    spark, window, anchor_words, shard_words
):
    rows = [
        (doc_id, f"{random_text(doc_id, 70, vocabulary=3)} own{doc_id}")
        for doc_id in range(40)
    ]
    result_df = remove_repeats(
        documents(spark, rows), window, anchor_words, shard_words
    )
    assert summarise_result(result_df) == brute_force_dedup(rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_table_or_empty_texts(spark, rows):
    assert summarise_result(
        remove_repeats(documents(spark, rows))
    ) == brute_force_dedup(rows, 50)
