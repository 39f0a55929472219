"""Detect and mask personal data (PII).

Regex patterns match the standard formats. A conditional random field (CRF) over word-shape
features, trained on a small labelled table, tags every token and adds what the patterns miss:
national phone numbers, obfuscated addresses, or any other entity kind in the training data.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, octet_length

from tallyard.llm.frames import broadcast_model, text_udf
from tallyard.llm.kernels.crf import ChainModel
from tallyard.llm.kernels.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    find_pattern_spans,
    is_plausible,
)
from tallyard.llm.kernels.word_shapes import FEATURE_BITS, tokenize_with_features

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO tags: 0 is O, and kind ``i`` uses ``2i + 1`` (B) and ``2i + 2`` (I)."""

    kinds: tuple[str, ...]
    chain: ChainModel

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return the row index, kind, start and end of each span. Each line is one sequence."""
        tokens, features, line_lengths = tokenize_with_features(texts)
        tags = self.chain.decode(features, line_lengths)
        tags[line_lengths.cumsum() - 1] = 0
        kind_ids = (tags - 1) // 2
        is_continuation = (
            (tags > 0) & (tags % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        first = np.flatnonzero((tags > 0) & ~is_continuation)
        last = np.flatnonzero((tags > 0) & ~np.roll(is_continuation, -1))
        bounds = tokens.code_points(np.array([tokens.starts[first], tokens.ends[last]]))
        rows = np.searchsorted(tokens.offsets, first, "right") - 1
        return zip(
            rows.tolist(), [self.kinds[i] for i in kind_ids[first]], *bounds.tolist()
        )


def fit_tagger(
    labelled: DataFrame,
    max_bytes: int = 2**21,
    max_iter: int = 60,
    reg_param: float = 0.05,
) -> Tagger:
    """Train a tagger on a small table of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in characters, and the end is exclusive. The table is collected to the driver, so
    one larger than ``max_bytes`` raises ``ValueError``. Null texts and incomplete spans are
    ignored, duplicate rows are kept, and a table without spans gives a tagger that finds nothing.
    """
    non_null_spans = array_compact(coalesce("spans", array()))
    labelled = labelled.select("text", non_null_spans.alias("spans")).dropna()
    size = (
        labelled.agg(F.sum(octet_length("text") + F.size("spans") + 1)).first()[0] or 0
    )
    if size > max_bytes:
        raise ValueError(
            f"The labelled table has {size} bytes; sample it or raise max_bytes."
        )
    examples = sorted(
        (
            text,
            sorted(
                fields for span in spans if None not in (fields := _span_to_tuple(span))
            ),
        )
        for text, spans in labelled.collect()
    )
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))

    tokens, features, line_lengths = tokenize_with_features(
        pa.array([text for text, _ in examples] + [""])
    )
    positions = tokens.code_points(tokens.starts)
    tags = np.zeros(len(tokens.starts), int)
    for (_, spans), first, stop in zip(examples, tokens.offsets, tokens.offsets[1:]):
        for kind, start, end in spans:
            span_tags = tags[
                slice(*first + np.searchsorted(positions[first:stop], [start, end]))
            ]
            span_tags[:] = 2 * kinds.index(kind) + 2
            span_tags[:1] -= 1
    shape = 2**FEATURE_BITS, 2 * len(kinds) + 1
    return Tagger(
        kinds, ChainModel.fit(features, tags, line_lengths, shape, max_iter, reg_param)
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: the spans detected in the full ``text``, sorted by kind and start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in characters, and is ``learned`` if
    only the tagger found it. Pattern spans of different kinds may overlap; learned spans never
    overlap another span and must pass the same validation. A null or empty text has no spans.
    Rows are processed independently, without a shuffle.
    """
    bc_tagger = broadcast_model(documents.sparkSession, tagger)
    detect_udf = text_udf(
        lambda texts: _detect_spans(texts, bc_tagger.value), _SPANS_TYPE, _CHUNK_BYTES
    )
    return documents.withColumn("personal_data", detect_udf("text"))


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Run :func:`find_personal_data` and mask each span in ``text``, e.g. with ``<email>``.

    Overlapping spans share one placeholder, and a null text stays null.
    """
    masked = text_udf(_mask_spans, "string")("text", "personal_data")
    return find_personal_data(documents, tagger).withColumn("text", masked)


def _span_to_tuple(span) -> tuple[str, int, int]:
    return span["kind"], span["start"], span["end"]


def _detect_spans(texts: pa.Array, tagger: Tagger) -> pa.ListArray:
    learned_by_row = [[] for _ in range(len(texts))]
    for row, *span in tagger.spans(texts):
        learned_by_row[row].append(span)
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    kinds = [*KINDS, *tagger.kinds]
    spans_by_row = [
        (
            _combine_spans(text.as_py(), learned, kinds)
            if learned or matches_prefilter
            else []
        )
        for text, learned, matches_prefilter in zip(
            texts, learned_by_row, prefilter_mask
        )
    ]
    return pa.array(spans_by_row, pa.list_(_SPAN_ARROW_TYPE))


def _combine_spans(
    text: str, learned: list, kinds: list[str]
) -> list[tuple[str, int, int, bool]]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
    starts = [start for _, start, _ in pattern_spans]
    max_ends = list(accumulate((end for _, _, end in pattern_spans), max, initial=0))
    spans = [(*span, False) for span in pattern_spans] + [
        (kind, start, end, True)
        for kind, start, end in learned
        if max_ends[bisect_left(starts, end)] <= start
        and is_plausible(kind, text[start:end])
    ]
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _mask_spans(texts: pa.Array, found: pa.ListArray) -> pa.Array:
    def mask_text(text: str, spans: list[dict]) -> str:
        pieces, cursor = [], 0
        for kind, start, end in sorted(
            map(_span_to_tuple, spans), key=lambda span: span[1]
        ):
            if start >= cursor:
                pieces += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(pieces) + text[cursor:]

    pairs = zip(texts.to_pylist(), found.to_pylist())
    return pa.array(
        [text and mask_text(text, spans) for text, spans in pairs], pa.string()
    )
