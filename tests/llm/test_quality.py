"""Tests for the quality rule ensemble: text statistics, training and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import queries
from tallyard.llm.examples import sample_labelled_documents
from tallyard.llm.kernels.rule_fit import (
    fit_lasso_logistic,
    evaluate_path,
    sigmoid,
    fit_tree_paths,
)
from tallyard.llm.kernels.text_statistics import STATISTICS, text_statistics
from tallyard.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from tests.llm.corpus import row_multiset, documents, edge_case_rows


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return [
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def model(tables):
    return queries.train_quality_model(*tables)


def test_text_statistics_match_hand_computed_values():
    null_stats, stats = text_statistics(
        pa.array([None, "Go go go\n\n#1 cats.\nGo go go"])
    ).to_pylist()
    assert null_stats == dict.fromkeys(STATISTICS, 0)
    word_stats = [8, 19 / 8, 8 / 3, 7 / 8, 1 / 8, 4 / 8, 3 / 8, 2 / 8]
    assert stats == dict(
        zip(STATISTICS, [*word_stats, 1 / 3, 2 / 27, 1 / 27, 1 / 27, 1 / 27])
    )


def test_lasso_fit_is_optimal_and_sparse_on_noisy_conjunction():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 2] < 0.7)
    noisy_labels = (true_labels ^ (rng.random(2000) < 0.05)).astype(float)
    rules = np.array(
        [
            evaluate_path(features, path)
            for path in fit_tree_paths(features, noisy_labels, 20, 3, 0)
        ]
    )
    intercept, weights = fit_lasso_logistic(rules, noisy_labels, 0.01)

    probs = sigmoid(intercept + weights @ rules)
    gradient = rules @ (probs - noisy_labels) / 2000
    assert np.abs(gradient).max() < 0.0105
    assert gradient[weights != 0] == pytest.approx(
        -0.01 * np.sign(weights[weights != 0]), abs=5e-4
    )
    assert (
        np.mean((probs > 0.5) == true_labels) > 0.98
        and np.count_nonzero(weights) < len(rules) / 8
    )


def test_held_out_accuracy(spark, sample_dir, sample_labels):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in eval_rows
            if sample_labels[row.doc_id]["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_and_partitioning_do_not_change_the_model(tables, model):
    flip_held_out_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    modified_tables = tables[0].repartition(3), tables[1].selectExpr(
        "doc_id", flip_held_out_expr
    )
    assert queries.train_quality_model(*modified_tables) == model


def test_compiled_rule_scores_match_numpy_on_edge_cases(spark, model):
    rows = score_quality(
        documents(spark, edge_case_rows(), clashing=True), model
    ).collect()
    features = np.transpose(
        text_statistics(pa.array([row.text for row in rows])).flatten()
    )
    logits = sum(weight * evaluate_path(features, path) for weight, path in model.rules)
    assert [row.score for row in rows] == pytest.approx(
        sigmoid(model.intercept + logits)
    )
    assert (
        len(rows) == len(edge_case_rows())
        and len(str(model).splitlines()) == len(model.rules) + 1
    )


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (5, 1)]
    )
    assert row_multiset(
        sample_labelled_documents(docs_df, labels_df, 9), "text", "label"
    ) == {("a", 1): 1, (None, 0): 1}
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize(
    "given, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_model_fit_on_uninformative_labels_drops_no_rows(spark, given, score):
    docs_df = documents(spark, [(1, "same"), (2, "same"), (3, None)])
    constant_model = fit_quality_rules(docs_df, labels(spark, given))
    scores = [row.score for row in score_quality(docs_df, constant_model).collect()]
    assert scores == pytest.approx([score] * 3)
    assert drop_low_quality(docs_df, constant_model, 0.9).count() == 3
    assert score_quality(documents(spark, []), constant_model).collect() == []
