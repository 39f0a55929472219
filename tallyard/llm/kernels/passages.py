"""Split texts into anchored passages, then find and remove duplicate spans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import (
    list_lengths,
    merge_intervals,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    to_struct_array,
)
from tallyard.llm.kernels.fm_index import FMIndex
from tallyard.llm.kernels.words import PhraseHashes, Words

_POSITION_MASK = np.uint64(2**32 - 1)


def split_anchored_passages(
    batch: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Return one row per passage, a run of consecutive windows with the same anchor.

    A window's anchor is its minimizer: the phrase of ``anchor_words`` words with the smallest hash.
    It depends only on the window's words. Every window belongs to exactly one passage. ``sites``
    is 2 if the anchor recurs within the passage, which may then contain duplicate windows.
    """
    words = Words.of(batch["text"])
    phrases = PhraseHashes(words.hashes())
    phrases_per_window = window - anchor_words + 1
    positions = np.arange(len(words.starts) - anchor_words + 1)
    candidates = phrases.of(positions, anchor_words)
    minimizers = _sliding_minimum(
        candidates & ~_POSITION_MASK | positions.view(np.uint64), phrases_per_window
    )

    window_counts = np.maximum(words.counts - window + 1, 0)
    windows = concat_ranges(words.offsets[:-1], window_counts)
    text_ids = segment_ids(window_counts)
    anchor_pos = (minimizers[windows] & _POSITION_MASK).view(np.int64)
    anchors = candidates[anchor_pos]

    # Periodic text keeps the same anchor indefinitely, so split long runs into bounded chunks.
    starts, lengths = find_runs(anchors, text_ids)
    n_chunks = -(-lengths // phrases_per_window)
    starts = np.repeat(starts, n_chunks) + phrases_per_window * concat_ranges(
        0, n_chunks
    )
    lengths = np.diff(starts, append=len(windows))
    first_word = windows[starts]
    n_words = lengths + window - 1
    return pa.record_batch(
        {
            "document": batch["document"].take(text_ids[starts]),
            "first_word": (first_word - words.offsets[text_ids[starts]]).astype(
                np.int32
            ),
            "n_words": n_words.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "passage": phrases.of(first_word, n_words).view(np.int64),
            "sites": 1
            + (anchor_pos[starts] != anchor_pos[starts + lengths - 1]).astype(np.int32),
        }
    )


def find_repeated_intervals(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's distinct passages and return maximal repeats of at least ``window`` words.

    Every passage matches itself in the index, so a repeat requires a second occurrence unless the
    passage already has multiple ``copies``.
    """
    word_lists = pc.split_pattern(shard["text"].combine_chunks(), " ")
    symbols = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = lengths_to_offsets(list_lengths(word_lists))
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )

    match_starts = np.flatnonzero(
        (lengths >= window) & (lengths >= np.roll(lengths, 1))
    )
    rows = np.searchsorted(offsets, match_starts, "right") - 1
    matches = shard.select(["anchor", "passage"]).take(rows)
    matches = matches.append_column("offset", pa.array(match_starts - offsets[rows]))
    return matches.append_column("length", pa.array(lengths[match_starts]))


def without_intervals(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    """Remove the given word intervals, and their trailing whitespace, from each text."""
    words, flat = Words.of(texts), intervals.flatten()
    start_word = (
        flat.field("first_word").to_numpy()
        + words.offsets[segment_ids(list_lengths(intervals))]
    )
    start_word, end_word = merge_intervals(
        start_word, start_word + flat.field("length").to_numpy()
    )

    line_feeds = words.text_starts[1:] - 1
    text_end = line_feeds[np.searchsorted(words.offsets, start_word, "right") - 1]
    start = words.starts[start_word]
    end = np.minimum(np.append(words.starts, len(words.data))[end_word], text_end)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(start, end - start)] = keep_mask[line_feeds] = False

    removed_before = lengths_to_offsets(end - start)[
        np.searchsorted(start, words.text_starts)
    ]
    offsets = words.text_starts - removed_before - np.arange(len(texts) + 1)
    buffers = map(
        pa.py_buffer,
        [offsets.astype(np.int32), np.frombuffer(words.data, "B")[keep_mask]],
    )
    cleaned_texts = pa.StringArray.from_buffers(len(texts), *buffers)
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=words.counts,
        removed=words.spans(start_word, end_word),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
