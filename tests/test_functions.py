"""Tests that compare money, date and regression expressions with exact Python arithmetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from tallyard.functions import dates, money
from tallyard.functions.regression import LinearFit


def evaluate(spark, expression, **columns) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def test_cents_conversion_is_exact_across_magnitudes(spark):
    rng = random.Random(0)
    cents = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(16)
        for _ in range(60)
    ]
    amounts = [float(Decimal(value) / 100) for value in cents]
    assert evaluate(spark, money.to_cents(col("x")), x=amounts) == cents
    assert evaluate(spark, money.to_currency_units("x"), x=cents) == amounts


def test_to_cents_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate(spark, money.to_cents(col("x")), x=[1e17])


def test_round_to_units_rounds_half_away_from_zero(spark):
    cents = [49, 50, 149, 250, -49, -50, -250, None]
    assert evaluate(spark, money.round_to_units_as_double("x"), x=cents) == [
        0,
        1,
        1,
        3,
        0,
        -1,
        -3,
        None,
    ]


@pytest.mark.parametrize("extreme", [2**63 - 1, -(2**63)])
def test_wide_sum_handles_totals_beyond_bigint_range(spark, extreme):
    values = [extreme] * 1000 + [-1, 65535, -65537, 12345]
    assert evaluate(spark, money.wide_sum("x"), x=[*values, None]) == [sum(values)]


def test_wide_sum_variants_return_null_or_zero_for_all_null_input(spark):
    sums = array(money.wide_sum("x"), money.wide_sum_or_zero("x"))
    assert evaluate(spark, sums, x=pa.array([None], pa.int64())) == [[None, 0]]


@pytest.mark.parametrize("rounding", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_rounded_ratio_avoids_double_rounding(spark, rounding):
    pairs = [
        (numerator, denominator)
        for numerator in range(-9, 10)
        for denominator in (-20, -4, 3, 4, 20)
    ]
    pairs.append((2_499_999_999, 10_000_000_000))
    numerators, denominators = zip(*pairs)
    rounded = money.rounded_ratio(
        col("a"), col("b"), 1, half_even=rounding == ROUND_HALF_EVEN
    )
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.1"), rounding)) for a, b in pairs
    ]
    assert evaluate(spark, rounded, a=[*numerators, 1], b=[*denominators, 0]) == [
        *expected,
        None,
    ]


def test_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29\n",
        "2024-02",
        "02024-02-29",
    ]
    date_strings = ["2024-02-29", "0001-01-01", *invalid_dates, "0000-01-01"]
    expected = [date(2024, 2, 29), date(1, 1, 1)] + [None] * 7
    assert evaluate(spark, dates.parse_iso_date(col("x")), x=date_strings) == expected
    assert evaluate(spark, dates.is_iso_date(col("x")), x=date_strings) == list(
        map(bool, expected)
    )


def test_month_arithmetic_crosses_year_boundaries(spark):
    next_month = dates.month_label(dates.parse_month(col("x")) + 1)
    labels = evaluate(spark, next_month, x=["2024-01", "2024-12", "0998-12", None])
    assert labels == ["2024-02", "2025-01", "0999-01", None]


def test_linear_fit_extrapolates_exactly(spark):
    values = [10**12 + 7 * position for position in range(30)]
    fit = LinearFit(count("*"), F.sum("y"), F.sum(col("x") * col("y")))
    assert evaluate(spark, fit.rounded_at(lit(32)), x=range(30), y=values) == [
        10**12 + 7 * 32
    ]


def test_forecast_rounds_half_to_even(spark):
    fit = LinearFit(count("*"), F.sum("y"), F.sum(col("x") * col("y")))
    forecasts = array(fit.at(lit(4)), fit.rounded_at(lit(4)))
    assert evaluate(spark, forecasts, x=range(4), y=[2, 2, 3, 2]) == [[2.5, 2]]
    assert evaluate(spark, forecasts, x=range(4), y=[3, 3, 4, 3]) == [[3.5, 4]]
