"""Tests for the GRU toxicity classifier: gradients, sliding windows and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries
from tallyard.llm.cli import main
from tallyard.llm.kernels import gru
from tallyard.llm.kernels.window_classifier import NetworkSettings
from tallyard.llm.model_files import load_model, save_model
from tallyard.llm.toxicity import (
    find_toxic_passages,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import documents, edge_case_rows, random_text

FAST_NETWORK_SETTINGS = NetworkSettings(window=16, stride=12, steps=120)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic training data: any word starting with "grumble" is treated as toxic.
    toxic_words = [f"grumble{i}" if i % 4 == 0 else "" for i in range(200)]
    rows = [
        (i, f"{random_text(i, i % 30)} {toxic_words[i]} {random_text(i + 500, 20)}")
        for i in range(200)
    ]
    labels_df = labels(
        spark, [(i, int(bool(word))) for i, word in enumerate(toxic_words)]
    )
    return fit_toxicity_model(
        documents(spark, rows, clashing=True), labels_df, settings=FAST_NETWORK_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.init_weights(3, 4, rng)
    weights = {name: value.astype(float) for name, value in weights.items()}
    inputs = rng.standard_normal((6, 3, 5))
    mask = np.arange(6)[:, None] < [6, 6, 4, 2, 1]
    d_weights, d_inputs = gru.compute_gradients(
        weights, inputs, mask, lambda logits: 2 * logits
    )

    for values, gradients in [
        (inputs, d_inputs),
        *[(weights[name], d_weights[name]) for name in weights],
    ]:
        direction = rng.standard_normal(values.shape) * 1e-6
        losses = []
        for step in (1, -2, 1):
            values += step * direction
            losses.append(np.square(gru.compute_logits(weights, inputs, mask)).sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients * direction).sum(), rel=1e-5
        )


def test_held_out_accuracy(spark, sample_dir, sample_labels):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        predictions = [
            row.predicted
            for row in eval_rows
            if sample_labels[row.doc_id]["toxic"] == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_detects_unseen_spelling_at_any_position_in_long_text(model):
    words = random_text(999, 3001).split()
    positions = [*range(30), 1500, *range(2990, 3002)]
    texts = [" ".join([*words[:i], "GRUMBLEX!", *words[i:]]) for i in positions]
    assert (
        model.scores(pa.array(texts)).min()
        > 0.7
        > model.scores(pa.array([" ".join(words)]))[0]
    )


def test_passage_spans_cover_each_toxic_word_in_original_text(spark, model):
    text = f"İ 梨 {random_text(1, 300)} Grumblex, {random_text(2, 300)} GRUMBLEY"
    rows = [*edge_case_rows(), (1, text), (2, random_text(3, 300))]
    results = find_toxic_passages(
        documents(spark, rows, clashing=True), model
    ).collect()
    assert [row.score for row in results] == pytest.approx(
        model.scores(pa.array([row[1] for row in rows])), abs=1e-6
    )
    assert all(bool(row.spans) == (row.score >= 0.7) for row in results)
    first, last = (text[span.start : span.end].split() for span in results[-2].spans)
    assert "Grumblex," in first and last[-1] == "GRUMBLEY" and results[-1].spans == []
    assert (
        [len(first), len(last)]
        == [span.n_words for span in results[-2].spans]
        == [28, 16]
    )
    assert find_toxic_passages(documents(spark, []), model).collect() == []


def test_saved_model_flags_same_documents(spark, model, tmp_path):
    texts = [random_text(1, 90), f"{random_text(2, 90)} grumblex", None]
    model_path = f"{tmp_path}/model.json"
    save_model(spark, model, model_path)
    assert [*load_model(spark, model_path).scores(pa.array(texts))] == [
        *model.scores(pa.array(texts))
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents")
    main(["toxic_passages", f"{tmp_path}/documents", model_path, f"{tmp_path}/flagged"])
    assert [
        row.doc_id for row in spark.read.parquet(f"{tmp_path}/flagged").collect()
    ] == [1]


def test_batch_scores_match_single_row_scores_for_edge_cases(spark, model):
    rows = score_toxicity(
        documents(spark, edge_case_rows(), clashing=True), model
    ).collect()
    expected = [
        model.scores(pa.array([text], pa.string()))[0]
        for _, text, _ in edge_case_rows()
    ]
    assert [row.score for row in rows] == pytest.approx(expected, abs=1e-6)
    assert expected[:3] == [0, 0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "given, max_bytes, score", [([], 99, 0.5), ([(1, 0), (2, 0), (3, 1)], 5, 1 / 3)]
)
def test_falls_back_to_class_prior_when_training_sample_lacks_a_class(
    spark, given, max_bytes, score
):
    docs_df = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    fallback_model = fit_toxicity_model(
        docs_df, labels(spark, given), max_bytes=max_bytes
    )
    assert fallback_model.scores(pa.array(["any text", ""])) == pytest.approx(
        [score, 0]
    )
