"""Tests for regex- and CRF-based PII detection. All addresses and numbers here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import queries
from tallyard.llm.kernels.crf import ChainModel
from tallyard.llm.kernels.patterns import find_pattern_spans, is_plausible
from tallyard.llm.kernels.word_shapes import tokenize_with_features
from tallyard.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from tests.llm.corpus import documents, edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a.@-+ (é0",
    "1.",
    "256.",
    "a@b.c",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555 01",
]
SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"


def generate_examples(seed, count):
    rng = random.Random(seed)
    templates = [
        ("phone", "(###) ###-####"),
        ("email", "~ [at] ~ [dot] org"),
        ("staff", "ID-#####"),
    ]
    templates += [
        (None, "####-##-##"),
        (None, "#.##"),
        (None, "~ at ~"),
        (None, "~####"),
    ]

    def fill_template(template):
        text = re.sub(
            "~", lambda _: rng.choice(["ada", "Brook", "café", "dunes"]), template
        )
        return re.sub("#", lambda _: str(rng.randrange(10)), text)

    for kind, template in rng.choices(templates, k=count):
        prefix = fill_template("~ " * rng.randrange(4))
        value = fill_template(template)
        spans = [(kind, len(prefix), len(prefix + value))] if kind else []
        yield prefix + value + fill_template(
            rng.choice(["", ", ~ ~", " ~ ~.", ".\n~"])
        ), spans


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [(None, None), ("a", None), ("b", [(None, 0, 1), None])]
    return spark.createDataFrame(
        [*generate_examples(0, 300), *edge_cases], SCHEMA
    ).coalesce(1)


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_pattern_spans(text)) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_plausible(kind, match[0])
    ]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "email",
            ["at@a.b", "a.b [at] c.org", "a AT b dot c"],
            ["at at at", "met at noon. So"],
        ),
        ("ip", ["255.0.0001.9"], ["256.1.1.1", "1.1.1." + "9" * 5000]),
        (
            "card",
            ["4111-1111-1111-1111", "0" * 13],
            ["4111111111111112", "0" * 12, "0" * 20],
        ),
        ("phone", ["+123456789", "+" + "1" * 15], ["+12345678", "+" + "1" * 16]),
    ],
)
def test_plausibility_checks_accept_only_valid_values(kind, good, bad):
    assert [value for value in good + bad if is_plausible(kind, value)] == good


def test_viterbi_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    model = ChainModel(rng.standard_normal((12, 3)), rng.standard_normal((3, 3)))
    best_tags = []
    tag_marginals = np.zeros((12, 3))
    pair_marginals = np.zeros((3, 3))
    for tokens in np.split(np.arange(12), lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        transitions = paths[:, :-1], paths[:, 1:]
        potentials = np.exp(
            model.weights[tokens, paths].sum(1) + model.transitions[transitions].sum(1)
        )
        best_tags += paths[potentials.argmax()].tolist()
        np.add.at(
            tag_marginals, (tokens, paths), potentials[:, None] / potentials.sum()
        )
        np.add.at(pair_marginals, transitions, potentials[:, None] / potentials.sum())
    assert model.decode([np.arange(12)], lengths).tolist() == best_tags
    assert all(
        map(
            np.allclose,
            model.marginals([np.arange(12)], lengths),
            (tag_marginals, pair_marginals),
        )
    )


def test_features_are_independent_of_other_texts_in_batch():
    single, batched = (
        tokenize_with_features(pa.array(texts))[1]
        for texts in (["ID-1 a"], ["b@", "ID-1 a"])
    )
    assert np.array_equal(single, np.array(batched)[:, 3:])


def test_held_out_spans_are_found_exactly(tagger):
    held_out = list(generate_examples(1, 300))
    expected = {
        (row_idx, *span)
        for row_idx, (_, spans) in enumerate(held_out)
        for span in spans
    }
    predicted = set(tagger.spans(pa.array([text for text, _ in held_out])))
    assert len(predicted & expected) >= 0.98 * len(predicted | expected)


def test_tagger_spans_are_merged_with_regex_spans(spark, labelled):
    text = "🙂 a@b.org or (555) 010-4477 or +1 (555) 010-4478 from 10.0.0.1"
    row = queries.build_personal_data_report(
        documents(spark, [(1, text)]), labelled
    ).first()
    assert row[1:5] == (1, 1, 0, 1)
    assert row.spans == "email:2:9,ip:54:62,phone:13:27,phone:31:48"


def test_masking_handles_edge_cases_overlaps_and_end_of_long_line(spark, tagger):
    long_prefix = "word " * 50_000
    rows = [
        *edge_case_rows(),
        (1, f"{long_prefix}ID-12345."),
        (2, "to x@10.0.0.1, ada [at] mail [dot] org"),
    ]
    masked = mask_personal_data(documents(spark, rows, clashing=True), tagger).collect()
    unchanged = [text for _, text, _ in edge_case_rows()]
    assert [row.text for row in masked] == [
        *unchanged,
        f"{long_prefix}<staff>.",
        "to <email>, <email>",
    ]


def test_empty_and_oversized_tables(spark, labelled):
    untrained_tagger = fit_tagger(spark.createDataFrame([], SCHEMA))
    assert find_personal_data(documents(spark, []), untrained_tagger).collect() == []
    row = find_personal_data(
        documents(spark, [(1, "a@b.c ID-12345")]), untrained_tagger
    ).first()
    assert [tuple(span) for span in row.personal_data] == [("email", 0, 5, False)]
    with pytest.raises(ValueError, match="max_bytes"):
        fit_tagger(labelled, max_bytes=100)
