"""Tests for benchmark decontamination against a brute-force n-gram comparison."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.decontamination import drop_contaminated, mark_contamination
from tallyard.llm.kernels.automaton import WordAutomaton
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        n = min(window, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + n]) in item_ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 2), min_size=1, max_size=7), min_size=1),
    st.lists(st.sampled_from([1, 2] * 9 + [0]), min_size=150, max_size=200),
)
def test_automaton_finds_nested_and_overlapping_patterns(patterns, text):
    lengths = np.array([*map(len, patterns)])
    automaton = WordAutomaton(
        np.concatenate(patterns), lengths.cumsum() - lengths, lengths
    )
    expected = {
        (start + len(pattern) - 1, final_state)
        for pattern, final_state in zip(patterns, automaton.finals)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text)))) == sorted(expected)


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "What is 2+2, café?", "it is four")],
        "item_id long, question string, answer string",
    )
    text = "🙂 ... WHAT  is\n2 + 2 café! It is (four)."
    marked_df = mark_contamination(
        documents(spark, [(1, text)]), benchmark_df, 4, ["question", "answer"]
    )
    matched_passages = [text[span.start : span.end] for span in marked_df.first().hits]
    assert matched_passages == ["WHAT  is\n2 + 2 café", "It is (four"]


@pytest.mark.parametrize("automaton_bytes", [2**28, 2**12])
def test_edge_cases_match_brute_force_in_single_and_multiple_passes(
    spark, automaton_bytes
):
    items = [
        (item_id, random_text(item_id, 12, vocabulary=3)) for item_id in (2, 9, 10)
    ] + [
        (11, "One"),
        (11, "nul byte"),
        (12, "äpfel und"),
        (13, None),
        (14, "?!"),
        (None, random_text(906, 50)),
        (15, edge_case_rows()[4][1][-60:]),
    ]
    rows = edge_case_rows() + [
        (doc_id, random_text(doc_id, 40, vocabulary=3)) for doc_id in range(30, 50)
    ]
    rows += [(50, "none someone"), (51, "nul"), (52, "byte")]
    docs_df = documents(spark, rows, clashing=True)
    marked_df = mark_contamination(
        docs_df, make_benchmark_df(spark, items), 5, automaton_bytes=automaton_bytes
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in marked_df.collect()
    ]
    assert Counter(actual) == Counter(
        (row[0], *brute_force_contamination(row[1], items, 5)) for row in rows
    )


def test_clean_documents_stay_unchanged(spark):
    docs_df = documents(spark, edge_case_rows(), clashing=True)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "one")]))
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df) == row_multiset(docs_df.filter("NOT text <=> 'one'"))


def test_empty_tables(spark):
    assert (
        mark_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
