"""Iterative fits that cannot be expressed as aggregates, vectorized over many short series."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SMOOTHING_WEIGHTS = np.arange(1, 20) / 20
# Smoothing weights whose errors are within this relative tolerance are treated as tied.
_SMOOTHING_TIE_TOLERANCE = 1e-9
# Enough bisection steps to narrow any slope interval to double precision.
_BISECTION_ITERATIONS = 64
# Sparse series are densified in blocks of about this many values, to bound memory usage.
_VALUES_PER_BLOCK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_exponential_smoothing(length: Column, points: Column) -> Column:
    """Return a struct of the best weight ``alpha``, its ``squared_error`` and final ``level``.

    A series has ``length`` values. ``points`` lists the nonzero ones as structs of ``age``
    (the offset back from the last value) and ``units``.
    """
    return _make_fit_udf(_fit_smoothing_batch, ("alpha", "squared_error", "level"))(
        length, points
    )


def fit_lad_regression(length: Column, points: Column) -> Column:
    """Fit a least absolute deviations (LAD) regression.

    Returns a struct of ``intercept``, ``slope`` and ``abs_error``. See
    :func:`fit_exponential_smoothing` for the input format.
    """
    return _make_fit_udf(_fit_lad_batch, ("intercept", "slope", "abs_error"))(
        length, points
    )


def _fit_smoothing_batch(values: np.ndarray) -> Sequence[np.ndarray]:
    level = np.repeat(values[:, :1], len(SMOOTHING_WEIGHTS), axis=1)
    squared_error = np.zeros_like(level)
    for observed in values.T[1:]:
        residual = observed[:, None] - level
        squared_error += residual * residual
        level += SMOOTHING_WEIGHTS * residual
    tie_threshold = squared_error.min(axis=1, keepdims=True) * (
        1 + _SMOOTHING_TIE_TOLERANCE
    )
    row_idx = np.arange(len(values))
    best_idx = (squared_error <= tie_threshold).argmax(axis=1)
    return (
        SMOOTHING_WEIGHTS[best_idx],
        squared_error[row_idx, best_idx],
        level[row_idx, best_idx],
    )


def _fit_lad_batch(values: np.ndarray) -> Sequence[np.ndarray]:
    """Fit a LAD regression to each row by bisecting on the slope. For a given slope, the optimal
    intercept is the median residual, and the resulting error is convex in the slope."""
    months = np.arange(values.shape[1])
    mid = len(months) // 2
    high = np.ptp(values, axis=1)
    low = -high
    for _ in range(_BISECTION_ITERATIONS):
        slope = (low + high) / 2
        residual_order = np.argpartition(values - np.outer(slope, months), mid, axis=1)
        # The slope is too low if the months above the line are later, overall, than those below.
        neg_gradient = residual_order[:, -mid:].sum(axis=1) - residual_order[
            :, :mid
        ].sum(axis=1)
        low = np.where(neg_gradient >= 0, slope, low)
        high = np.where(neg_gradient <= 0, slope, high)
    residuals = values - np.outer(slope, months)
    intercept = np.median(residuals, axis=1)
    return intercept, slope, np.abs(residuals - intercept[:, None]).sum(axis=1)


def _make_fit_udf(
    fit_fn: Callable[[np.ndarray], Sequence[np.ndarray]], output_fields: Sequence[str]
) -> Callable[[Column, Column], Column]:
    """Build an Arrow UDF that calls ``fit_fn`` on matrices of equal-length series, one per row."""

    def fit_batch(lengths: pa.Array, points: pa.Array) -> pa.Array:
        results = np.empty((len(output_fields), len(lengths)))
        for length in lengths.unique().to_pylist():
            indices = np.flatnonzero(lengths.to_numpy() == length)
            for block in np.array_split(
                indices, 1 + len(indices) * length // _VALUES_PER_BLOCK
            ):
                block_points = points.take(block)
                ages, units = (
                    block_points.flatten().field(name).to_numpy()
                    for name in ("age", "units")
                )
                values = np.zeros((len(block), length))
                values[
                    block_points.value_parent_indices().to_numpy(), length - 1 - ages
                ] = units
                results[:, block] = fit_fn(values)
        return pa.StructArray.from_arrays(list(results), names=list(output_fields))

    return arrow_udf(fit_batch, ", ".join(f"{name} double" for name in output_fields))
