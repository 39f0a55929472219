"""A quality classifier built from a few interpretable rules over text statistics (RuleFit).

Boosted trees generate candidate rules, a lasso selects a sparse subset, and those are compiled into
one Spark column expression. Scoring a corpus is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from tallyard.llm.examples import sample_labelled_documents
from tallyard.llm.frames import unique_column_name, text_udf
from tallyard.llm.kernels.rule_fit import (
    Path,
    fit_lasso_logistic,
    evaluate_path,
    fit_tree_paths,
)
from tallyard.llm.kernels.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class RuleEnsemble:
    """Model of the log odds of good quality: the intercept plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[float, Path], ...] = ()

    def probability(self, stats: Column) -> Column:
        """Build the probability expression over a :func:`compute_text_statistics` column."""

        def matches_rule(path: Path) -> Column:
            conditions = [
                (stats[STATISTICS[i]] > bound) == above for i, above, bound in path
            ]
            return reduce(operator.and_, conditions)

        terms = [
            when(matches_rule(path), weight).otherwise(0.0)
            for weight, path in self.rules
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        def format_rule(path: Path) -> str:
            conditions = [
                (STATISTICS[i], ">" if above else "<=", bound)
                for i, above, bound in path
            ]
            return " and ".join(
                f"{name} {op} {bound:.4g}" for name, op, bound in conditions
            )

        lines = [f"{weight:+.2f} if {format_rule(path)}" for weight, path in self.rules]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def compute_text_statistics(text_col: str) -> Column:
    """Return a struct of the rule features, computed over the full text in ``text_col``."""
    return text_udf(
        text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text_col)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 60,
    max_depth: int = 3,
    reg_param: float = 2e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules on at most ``max_examples`` documents; ``labels`` has ``doc_id`` and ``label``.

    Only the statistics are collected to the driver, not the texts. A larger ``reg_param`` selects
    fewer rules. Unless both classes are present, the model has no rules and predicts the smoothed
    positive rate for every text, or 0.5 if there are no examples.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    with_stats = sample.select(
        "order", "label", compute_text_statistics("text").alias("figures")
    )
    table = with_stats.select("order", "label", "figures.*").toArrow().sort_by("order")
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    targets = table["label"].to_numpy()
    if not 0 < targets.sum() < len(targets):
        return RuleEnsemble(
            math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        )

    paths = fit_tree_paths(features, targets, num_trees, max_depth, seed)
    rule_matrix = np.array(
        [evaluate_path(features, path) for path in paths], bool
    ).reshape(-1, len(targets))
    intercept, weights = fit_lasso_logistic(rule_matrix, targets, reg_param)
    rules = [
        (float(weight), path)
        for weight, path in zip(weights, paths)
        if abs(weight) > 1e-6
    ]
    return RuleEnsemble(intercept, tuple(sorted(rules, key=lambda rule: -abs(rule[0]))))


def score_quality(
    documents: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability of good quality. A null text is scored as an empty string.

    The score depends only on ``text``, so identical texts get the same score. Duplicates are kept.
    """
    stats_col = unique_column_name(documents, f"{output_col}_figures")
    with_stats = documents.withColumn(stats_col, compute_text_statistics("text"))
    return with_stats.withColumn(output_col, model.probability(col(stats_col))).drop(
        stats_col
    )


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their columns unchanged.

    A model without rules gives every document the same score, so no filter is applied.
    """
    if not model.rules:
        return documents
    score_col = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )
