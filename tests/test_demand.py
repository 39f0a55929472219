"""Tests that compare the robust demand trend with a brute-force search over candidate lines."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tallyard.operators import queries
from tallyard.operators.demand import demand_smoothing_fit, robust_demand_trend
from tests.support.comparison import DEFINITIONS, run_sql
from tests.support.rows import get_month_label, sale, table, collect_tuples


def absolute_error(values: np.ndarray, intercept: float, slope: float) -> float:
    return np.abs(values - intercept - slope * np.arange(len(values))).sum()


def least_absolute_error(values: np.ndarray) -> float:
    """Return the minimum L1 error over all point pairs; some optimal line passes through a pair."""
    pairs = combinations(range(len(values)), 2)
    slopes = [(i, (values[j] - values[i]) / (j - i)) for i, j in pairs]
    return min(
        absolute_error(values, values[i] - slope * i, slope) for i, slope in slopes
    )


def make_monthly_sales_tables(spark, **series):
    lines = [
        sale(
            f"T{month}",
            product_id=product_id,
            date=f"{get_month_label(month)}-10",
            quantity=units,
        )
        for product_id, values in series.items()
        for month, units in enumerate(values)
        if units
    ]
    return table(spark, "sales_raw", lines), table(
        spark, "products", [(name,) for name in series]
    )


def test_robust_trend_minimizes_absolute_error(spark, data_dir):
    series_sql = "SELECT product_id, list(units ORDER BY position) AS units FROM ({}) GROUP BY ALL"
    rows = run_sql(
        series_sql.format(DEFINITIONS["product_months"]), data_dir
    ).to_pylist()
    series = {
        row["product_id"]: np.array(row["units"])
        for row in rows
        if len(row["units"]) >= 6
    }

    fits = queries.robust_demand_trend(spark, data_dir).collect()
    assert sorted(fit.product_id for fit in fits) == sorted(series)
    for fit in fits:
        values = series[fit.product_id]
        assert fit.history_months == len(values)
        assert fit.abs_error == pytest.approx(
            absolute_error(values, fit.intercept, fit.slope)
        )
        assert fit.abs_error == pytest.approx(least_absolute_error(values), abs=1e-6)


def test_robust_trend_is_unaffected_by_outlier(spark):
    tables = make_monthly_sales_tables(
        spark,
        rising=[3, 5, 7, 9, 11, 13, 15, 10**9],
        flat=[4] * 8,
        short=[0, 0, 0, 1, 2, 3, 4, 5],
    )
    coefficients = {
        row.product_id: row[2:4] for row in robust_demand_trend(*tables).collect()
    }
    assert coefficients == {"rising": pytest.approx((3, 2), abs=1e-6), "flat": (4, 0)}


def test_smoothing_breaks_ties_by_smallest_alpha(spark):
    tables = make_monthly_sales_tables(
        spark, flat=[4, 4, 4], step=[1, 21, 21], short=[0, 1, 1]
    )
    assert sorted(collect_tuples(demand_smoothing_fit(*tables))) == [
        ("flat", 0.05, 0, 4),
        ("step", 0.95, pytest.approx(401), pytest.approx(20.95)),
    ]
