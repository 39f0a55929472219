"""Test trends and forecasts against hand-calculated results, covering gaps, ties and nulls."""

from __future__ import annotations

from datetime import date

from tests.support.worked import make_sale_line, units


def test_seasonal_profile_averages_rounded_non_null_monthly_revenue(answer):
    rows = [
        make_sale_line(2, 10.5),
        make_sale_line(4, 20.0),
        make_sale_line(3, None),
        make_sale_line(6, -2.5),
    ]
    seasons = answer("seasonal_profile", sales_raw=rows)
    assert seasons == [("monsoon", 1, -3), ("pre_monsoon", 2, 15.5)]


def test_product_trend_uses_row_positions_not_calendar_months(answer):
    rows = [
        make_sale_line(0, 9.5),
        make_sale_line(1, 40.0),
        make_sale_line(5, 40.0),
        make_sale_line(6, None),
        make_sale_line(0, 1.0, "P2"),
    ]
    assert answer("product_trend_with_ma", sales_raw=rows) == [
        ("P1", "2024-01", 10, None, 15),
        ("P1", "2024-02", 40, None, 30),
        ("P1", "2024-06", 40, 30, 45),
        ("P2", "2024-01", 1, None, None),
    ]


def test_growth_is_null_after_zero_revenue_month(answer):
    rows = [
        make_sale_line(0, 10.0),
        make_sale_line(0, 30.0, "P3"),
        make_sale_line(1, 60.0),
        make_sale_line(12, 100.0),
    ]
    growth = [row[1:] for row in answer("category_growth", sales_raw=rows)]
    assert growth[:2] == [("2024-01", 40, None, None), ("2024-02", 60, 1.5, None)]
    assert growth[2:4] == [("2024-03", 0, 0, None), ("2024-04", 0, None, None)]
    assert growth[12:] == [("2025-01", 100, None, 2.5)]


def test_seasonal_index_half_weights_centered_moving_average_endpoints(answer):
    rows = [
        make_sale_line(0, 40.0),
        make_sale_line(6, 60.0),
        make_sale_line(12, 80.0),
        make_sale_line(6, -1.0, "P2"),
    ]
    assert answer("category_seasonal_index", sales_raw=rows) == [("Plumbing", 7, 1, 6)]


def test_daily_moving_average_requires_full_window_and_zero_fills_missing_days(answer):
    rows = [
        make_sale_line("2024-01-01", 70.0),
        make_sale_line("2024-01-07", 14.0),
        make_sale_line("2024-01-08", customer="C9"),
    ]
    assert answer("daily_city_moving_average", sales_raw=rows)[5:] == [
        ("Ashby", date(2024, 1, 6), 0, None, None),
        ("Ashby", date(2024, 1, 7), 14, 12, None),
        ("Ashby", date(2024, 1, 8), 0, 2, None),
    ]


def test_forecast_standard_error_increases_with_horizon(answer):
    # The series 6, 0, 6 fits a flat trend line at 4 with a residual variance of 24.
    rows = [
        make_sale_line(0, 6.0),
        make_sale_line(2, 6.0),
        make_sale_line(1, product="P2"),
    ]
    assert answer("city_category_forecast", sales_raw=rows) == [
        ("Ashby", "Plumbing", "2024-04", 4, 8.944272),
        ("Ashby", "Plumbing", "2024-05", 4, 11.83216),
        ("Ashby", "Plumbing", "2024-06", 4, 14.96663),
    ]


def test_seasonal_forecast_extrapolates_trend_and_adds_seasonality(answer):
    rows = [
        make_sale_line(month, 10.0 * month + 500 * (month in (2, 3, 4)))
        for month in range(1, 12)
    ]
    forecast = answer(
        "seasonal_revenue_forecast", sales_raw=[make_sale_line(0, None), *rows]
    )
    assert [row[1:] for row in forecast] == [
        ("2025-01", 120),
        ("2025-02", 130),
        ("2025-03", 640),
    ]
    assert {row[2] for row in answer("seasonal_revenue_forecast", sales_raw=rows)} == {
        None
    }


def test_demand_forecast_is_non_negative_and_requires_two_months(answer):
    rows = units("P1", 12, 9, 6) + units("P2", 0, 0, 5) + units("P3", 1, 0, 5)
    assert [row[2:] for row in answer("product_demand_forecast", sales_raw=rows)] == [
        *[(3, 3), (3, 0), (3, 0)],
        *[(1, None)] * 3,
        *[(3, 6), (3, 8), (3, 10)],
    ]


def test_only_linear_trend_has_zero_backtest_error_on_linear_growth(answer):
    rows = units("P1", *range(1, 19)) + units("P2", 0, 5)
    assert answer("forecast_backtest", sales_raw=rows) == [
        ("P1", "last_year", 12, -12),
        ("P1", "linear_trend", 0, 0),
        ("P1", "moving_avg_3m", 2, -2),
    ]


def test_revenue_backtest_compares_forecasts_with_actuals(answer):
    rows = [make_sale_line(month, 10.0 * (month + 1)) for month in range(12)]
    rows += [make_sale_line(12, 0.0), make_sale_line(14, 100.0)]
    assert answer("revenue_forecast_backtest", sales_raw=rows) == [
        ("2024-12", "2025-01", 1, 130, 0, None),
        ("2024-12", "2025-03", 3, 150, 100, 50),
        # Including January's zero revenue, the mean is 60 and the slope is 40 / 7.
        ("2025-01", "2025-03", 2, 106, 100, 6),
    ]


def test_demand_patterns_are_classified_by_interval_and_variation(answer):
    units_sold = {
        "P1": (5, 5, 5, 5),
        "P2": (1, 0, 9, 0),
        "P3": (0, 0, 4, 0),
        "P4": (0, 0, 1, 9),
    }
    rows = [
        row
        for product_id, quantities in units_sold.items()
        for row in units(product_id, *quantities)
    ]
    assert answer(
        "product_demand_patterns", sales_raw=rows, products=zip(units_sold)
    ) == [
        ("P1", 4, 4, 1, 0, "smooth"),
        ("P2", 4, 2, 2, 0.64, "lumpy"),
        ("P3", 2, 1, 2, 0, "intermittent"),
        ("P4", 2, 2, 1, 0.64, "erratic"),
    ]


def test_chart_points_are_in_plot_order_and_scaled_to_lakhs(answer):
    rows = [
        make_sale_line(0, 100_000.0),
        make_sale_line(1, 200_000.0),
        make_sale_line(3, 300_000.0, "P2", "C3"),
    ]
    points = [(*row[1:4], row[5]) for row in answer("dashboard_charts", sales_raw=rows)]
    assert points == [
        ("3-Month Moving Avg", 1, "2024-01", None),
        ("3-Month Moving Avg", 2, "2024-02", None),
        ("3-Month Moving Avg", 3, "2024-04", 2),
        ("Actual Revenue", 1, "2024-01", 1),
        ("Actual Revenue", 2, "2024-02", 2),
        ("Actual Revenue", 3, "2024-04", 3),
        ("Revenue", 1, None, 3),
        ("Revenue", 2, "Plumbing", 3),
        ("Revenue", 1, None, 3),
        ("Revenue", 2, "Shop", 3),
    ]
