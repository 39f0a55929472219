"""Detect passages in a corpus that overlap with a benchmark's questions and answers.

All benchmark n-grams are compiled into one Aho-Corasick automaton. Each document is normalised and
scanned once within its partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
)

from tallyard.llm.frames import (
    SPANS_TYPE,
    broadcast_model,
    unique_column_name,
    materialize,
    text_udf,
    span_word_count,
)
from tallyard.llm.kernels.arrays import (
    list_lengths,
    merge_intervals,
    segment_ids,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from tallyard.llm.kernels.automaton import STATE_BYTES, WordAutomaton
from tallyard.llm.kernels.words import ALPHANUMERIC, Words
from tallyard.plans.joins import lookup_join, union_by_name

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 2**28,
) -> DataFrame:
    """Mark the spans of each ``text`` that match ``window`` consecutive words of a benchmark item.

    The benchmark has an ``item_id`` and the text ``fields``, such as a question and an answer.
    A field shorter than ``window`` is one n-gram, and a field without words matches nothing. Words
    are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased, and are
    compared by 64-bit hash.

    Adds ``hits`` (merged spans of the original text), ``item_ids`` (distinct, as sorted strings),
    ``n_words``, ``n_hit`` and ``contaminated``. A null text has no words. An item with a null id
    is matched but not listed, and an empty benchmark marks nothing. Every row is evaluated
    independently, including duplicates.

    If the automaton could exceed ``automaton_bytes`` (about a million words by default), the
    benchmark is split into chunks of whole fields. Each adds a scan; the result is the same.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = documents.sparkSession
    matches_col = unique_column_name(documents, "found")
    chunks = _iter_benchmark_chunks(
        benchmark, fields, automaton_bytes // (STATE_BYTES * (window + 2))
    )
    scanners = (_Scanner(items, window) for items in chunks)
    first_scanner = next(scanners)
    match_dfs = [_find_contaminated_texts(documents, scanner) for scanner in scanners]

    previous_matches = col(matches_col)
    marked = _join_previous_matches(documents, match_dfs, matches_col)
    marked = marked.withColumn(
        "item_ids", coalesce(previous_matches["item_ids"], array())
    )
    marked = marked.withColumn(
        matches_col, _build_scan_column(spark, first_scanner, previous_matches["hits"])
    )
    hits, item_ids, n_words = (
        col(matches_col)[name] for name in ("hits", "item_ids", "n_words")
    )
    output_columns = {
        "hits": hits,
        "item_ids": sort_array(array_union("item_ids", item_ids)),
        "n_words": n_words,
        "n_hit": span_word_count(hits),
        "contaminated": size(hits) > 0,
    }
    return marked.withColumns(output_columns).drop(matches_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the documents that :func:`mark_contamination` does not flag, unchanged."""
    wrapped = documents.select("text", struct("*").alias("document"))
    marked = mark_contamination(wrapped, benchmark, **options)
    return marked.filter("NOT contaminated").select("document.*")


class _Scanner:
    """The automaton for one benchmark chunk, with its vocabulary and n-gram-to-item mapping."""

    def __init__(self, items: list[Row], window: int):
        words = Words.of(
            pa.array(["", *[item.text for item in items]]), ALPHANUMERIC, lower=True
        )
        vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        self._vocabulary = np.insert(vocabulary, 0, 0)
        starts, lengths, windows_per_item = words.windows(window)
        self._automaton = WordAutomaton(symbols + 1, starts, lengths)

        ids = pa.array(
            [None, *[item.item_id for item in items]], pa.string()
        ).dictionary_encode()
        item_indices = np.repeat(ids.indices.fill_null(-1).to_numpy(), windows_per_item)
        state_item_pairs = np.array([self._automaton.finals, item_indices])[
            :, item_indices >= 0
        ]
        self._ids, (self._finals, self._items) = ids.dictionary, np.unique(
            state_item_pairs, axis=1
        )

    def scan(self, texts: pa.Array, previous_hits: pa.ListArray) -> pa.StructArray:
        """Return each text's hits merged with ``previous_hits``, matched item ids and word count."""
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        symbols = np.searchsorted(self._vocabulary, hashes, "right") - 1
        symbols *= self._vocabulary[symbols] == hashes
        # Insert a 0 separator before each text so that matches cannot cross text boundaries.
        match_ends, final_states = self._automaton.matches(
            np.insert(symbols, words.offsets[:-1], 0)
        )
        text_indices = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), match_ends, "right"
            )
            - 1
        )

        spans = previous_hits.flatten()
        previous_starts = (
            spans.field("first_word").to_numpy()
            + words.offsets[segment_ids(list_lengths(previous_hits))]
        )
        starts = np.append(
            match_ends - text_indices - self._automaton.depths[final_states],
            previous_starts,
        )
        ends = np.append(
            match_ends - text_indices,
            previous_starts + spans.field("n_words").to_numpy(),
        )
        return to_struct_array(
            hits=words.spans(*merge_intervals(starts, ends)),
            item_ids=self._quoted_items(text_indices, final_states, len(texts)),
            n_words=words.counts,
        )

    def _quoted_items(
        self, text_indices: np.ndarray, final_states: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        text_indices, final_states = np.unique([text_indices, final_states], axis=1)
        low, high = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        pairs = (
            np.repeat(text_indices, high - low),
            self._items[concat_ranges(low, high - low)],
        )
        text_indices, item_indices = np.unique(pairs, axis=1)
        return to_list_array(
            np.searchsorted(text_indices, np.arange(num_texts + 1)),
            self._ids.take(item_indices),
        )


def _iter_benchmark_chunks(
    benchmark: DataFrame, fields: Sequence[str], max_chunk_words: int
) -> Iterator[list[Row]]:
    text = explode(array(*fields).cast("array<string>")).alias("text")
    texts = benchmark.select(col("item_id").cast("string"), text)
    non_empty_texts = texts.withColumn(
        "words", regexp_count("text", lit(_WORD))
    ).filter("words > 0")
    items, num_words = [], 0
    for item in non_empty_texts.toLocalIterator():
        if items and num_words + item.words > max_chunk_words:
            yield items
            items, num_words = [], 0
        items.append(item)
        num_words += item.words
    yield items


def _build_scan_column(
    spark: SparkSession, scanner: _Scanner, previous_hits: Column
) -> Column:
    broadcast_scanner = broadcast_model(spark, scanner)
    return_type = f"hits {SPANS_TYPE}, item_ids array<string>, n_words long"
    return text_udf(
        lambda *columns: broadcast_scanner.value.scan(*columns), return_type
    )("text", previous_hits)


def _find_contaminated_texts(documents: DataFrame, scanner: _Scanner) -> DataFrame:
    """Return the digest and scan results of only the texts that match one benchmark chunk."""
    matches = _build_scan_column(
        documents.sparkSession, scanner, array().cast(SPANS_TYPE)
    ).alias("found")
    contaminated = documents.select("text", matches).filter("size(found.hits) > 0")
    return materialize(
        contaminated.select(sha2("text", 256).alias("digest"), "found.*"), "quotations"
    )


def _join_previous_matches(
    documents: DataFrame, match_dfs: list[DataFrame], output_col: str
) -> DataFrame:
    if not match_dfs:
        null_matches = lit(None).cast(
            f"struct<hits: {SPANS_TYPE}, item_ids: array<string>>"
        )
        return documents.withColumn(output_col, null_matches)
    digest_col = unique_column_name(documents, "digest")
    aggregations = [
        flatten(collect_set(field)).alias(field) for field in ("hits", "item_ids")
    ]
    matches_by_digest = (
        union_by_name(match_dfs)
        .groupBy("digest")
        .agg(struct(*aggregations))
        .toDF(digest_col, output_col)
    )
    with_digest = documents.withColumn(digest_col, sha2("text", 256))
    return lookup_join(with_digest, matches_by_digest, [digest_col], "left").drop(
        digest_col
    )
