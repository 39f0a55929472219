"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_BINS = 64
_SHRINKAGE = 0.2
_MIN_LEAF = 2
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above``, otherwise its negation."""

    feature: int
    above: bool
    threshold: float


Path = tuple[Condition, ...]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def evaluate_path(features: np.ndarray, path: Path) -> np.ndarray:
    """Return a mask of the rows that satisfy every condition in ``path``."""
    masks = [
        (features[:, feature] > threshold) == above
        for feature, above, threshold in path
    ]
    return np.logical_and.reduce(masks)


def fit_tree_paths(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> list[Path]:
    """Fit gradient-boosted trees and return the deduplicated decision paths to their nodes.

    Among paths that split the rows identically, the shortest is kept. Each tree uses a random
    subsample of the rows and features to diversify the paths.
    """
    rng = np.random.default_rng(seed)
    bins = np.column_stack([_bin_values(column) for column in features.T])
    logits, paths = np.zeros(len(labels)), {}
    for _ in range(n_trees):
        rows = np.flatnonzero(rng.random(len(labels)) < 0.8)
        feature_subset = rng.permutation(features.shape[1])[
            : max(1, features.shape[1] * 2 // 3)
        ]
        probs = sigmoid(logits)
        tree = _RegressionTree(
            features, bins, feature_subset, labels - probs, probs * (1 - probs)
        )
        for path, prediction in tree.nodes(rows, (), max_depth):
            selected = (
                evaluate_path(features, path) if path else np.ones(len(labels), bool)
            )
            logits += _SHRINKAGE * prediction * selected
            key = np.packbits(selected ^ selected[0]).tobytes()
            paths[key] = min(paths.get(key, path), path, key=len)
    return [path for path in paths.values() if path]


def fit_lasso_logistic(
    rules: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimising mean log loss plus ``penalty`` times the L1 norm.

    ``rules`` has one boolean row per rule, and both classes must be present. Proximal Newton steps
    run on an active set, extended with the rules that most violate the optimality conditions.
    """
    rules = np.vstack([np.ones(len(labels), bool), rules])
    penalties = np.append(0, np.full(len(rules) - 1, penalty))
    weights, logits = np.zeros(len(rules)), np.zeros(len(labels))

    def objective(logits: np.ndarray, weights: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    while True:
        probs = sigmoid(logits)
        gradient = np.array([rule @ (probs - labels) for rule in rules]) / len(labels)
        violators = np.argsort(
            penalties - np.abs(gradient) * (weights == 0), kind="stable"
        )[:8]
        active = np.unique(np.r_[0, np.flatnonzero(weights), violators])
        design = rules[active].astype(float)
        hessian = design * (probs * (1 - probs)) @ design.T / len(labels)
        step = np.zeros(len(rules))
        step[active] = _newton_step(
            hessian, gradient[active], weights[active], penalties[active]
        )

        loss = objective(logits, weights)
        logit_step = step[active] @ design
        while (new_loss := objective(logits + logit_step, weights + step)) > loss:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights + step, logits + logit_step
        if loss - new_loss < _TOLERANCE * loss:
            return float(weights[0]), weights[1:]


def _newton_step(hessian, gradient, weights, penalties) -> np.ndarray:
    """Compute the step by coordinate descent on the penalised quadratic model of the loss."""
    target = weights.copy()
    curvature = hessian.diagonal() + 1e-9
    for _ in range(30):
        for i, penalty in enumerate(penalties):
            unpenalised = (
                target[i]
                - (gradient[i] + hessian[i] @ (target - weights)) / curvature[i]
            )
            target[i] = np.sign(unpenalised) * max(
                abs(unpenalised) - penalty / curvature[i], 0
            )
    return target - weights


def _bin_values(values: np.ndarray) -> np.ndarray:
    """Bin values at quantiles, adding edges at the widest gaps to isolate small clusters."""
    distinct = np.unique(values)
    gaps = distinct[np.argsort(np.diff(distinct), kind="stable")[-_BINS // 4 :]]
    return np.searchsorted(
        np.union1d(np.quantile(values, np.arange(_BINS) / _BINS), gaps), values
    )


class _RegressionTree(NamedTuple):
    """A regression tree fitted to the gradient and Hessian of the log loss."""

    features: np.ndarray
    bins: np.ndarray
    usable: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray

    def nodes(
        self, rows: np.ndarray, path: Path, depth: int
    ) -> Iterator[tuple[Path, float]]:
        """Yield the path and prediction of each node in the subtree. Internal nodes predict 0."""
        splits = (
            [self._best_split(rows, feature) for feature in self.usable]
            if depth
            else []
        )
        gain, feature, split_bin = max(splits, default=(0, 0, 0))
        if gain <= _TOLERANCE:
            yield path, self.residuals[rows].sum() / (self.curvatures[rows].sum() + 1)
            return
        yield path, 0.0
        values = self.features[rows, feature]
        above = self.bins[rows, feature] > split_bin
        threshold = float(values[~above].max() + values[above].min()) / 2
        for side in (False, True):
            condition = Condition(int(feature), side, threshold)
            yield from self.nodes(rows[above == side], (*path, condition), depth - 1)

    def _best_split(self, rows: np.ndarray, feature: int) -> tuple[float, int, int]:
        bins = self.bins[rows, feature]
        hist_weights = (None, self.residuals[rows], self.curvatures[rows])
        count, grad, hess = (
            np.bincount(bins, values, 1).cumsum() for values in hist_weights
        )
        gains = grad**2 / (hess + 1) + (grad[-1] - grad) ** 2 / (hess[-1] - hess + 1)
        gains = np.where(
            np.minimum(count, len(rows) - count) >= _MIN_LEAF, gains - gains[-1], 0
        )
        return gains.max(), feature, gains.argmax()
