"""Tests for cleaning, standard reports and forecasts against hand-computed results for 12 rows."""

from __future__ import annotations

from datetime import date

import pytest

from tallyard.operators import bridge, ledger, pricing, quality, repairs, reports, stock
from tallyard.operators.cleaning import clean_sales, sales_rejects, sales_sample
from tallyard.operators.forecasts import revenue_forecast
from tallyard.operators.trends import monthly_trend_with_ma
from tests.support.rows import sale, table, collect_tuples

RAW_SALES = [
    ("T1", "2024-01-05", "P1", "C1", 2, 100, 10.0, 180.0, 60, 120),
    ("T1", "2024-01-05", "P1", "C1", 2, 100, 10.0, 180.0, 60, 120),
    ("T2", "2024-01-20", "P2", "C2", -1, 200, 0.0, 400.0, 150, 300),
    ("T3", "2024-02-10", "P2", "C2", 1, 200, None, 200.0, 150, 150),
    ("T3", "2024-02-10", "P2", "C2", 1, 200, 0.0, 200.0, 150, 150),
    ("T4", "2024-02-29", "P1", "C3", 3, 100, 0.0, 300.5, 60, 180),
    ("T4", "2024-02-29", "P1", "C3", 4, 100, 0.0, 400.0, 60, 240),
    ("T5", "2024-04-01", "P4", "C1", 5, 120, 5.0, 570.0, 80, 400),
    ("T6", "2024-04-02", "P9", "C1", 1, 10, 0.0, 10.0, 5, 5),
    ("T7", "2024-04-03", "P1", "C9", 1, 100, 0.0, 100.0, 60, 60),
    ("T8", "2024-05-01", "P1", "C2", 0, 100, 0.0, 0.0, 60, 0),
    ("T9", "2024-05-02", "P1", "C2", None, 100, 0.0, 50.0, 60, 0),
]
PRODUCTS = [
    ("P1", "Pipe", "Plumbing", 60, 100),
    ("P2", "Paint", "Paints", 150, 200),
    ("P3", "Wire", "Cables", 40, 5),
    ("P4", "Pipe", "Plumbing", 80, 120),
]
CUSTOMERS = [
    ("C1", "Shop", "Ashby"),
    ("C2", "Builder", "Brook"),
    ("C3", "Shop", "Brook"),
    ("C4", "Private", "Ashby"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "sales_raw", RAW_SALES)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_sales(raw)


@pytest.fixture(scope="module")
def products(spark):
    return table(spark, "products", PRODUCTS)


@pytest.fixture(scope="module")
def customers(spark):
    return table(spark, "customers", CUSTOMERS)


def test_quality_checks_count_raw_rows(raw):
    assert collect_tuples(quality.data_quality_counts(raw)) == [(2, 1, 3)]
    assert sorted(collect_tuples(quality.duplicate_transactions(raw))) == [
        ("T1", 2),
        ("T3", 2),
        ("T4", 2),
    ]


def test_cleaning_accounts_for_every_row_and_is_idempotent(raw, clean):
    clean_rows = sorted(collect_tuples(clean))
    assert [row[0] for row in clean_rows] == ["T1", "T3", "T4", "T4", "T5", "T6", "T7"]
    assert (
        sorted(collect_tuples(clean_sales(clean.union(raw).repartition(3))))
        == clean_rows
    )
    assert sorted(
        collect_tuples(sales_rejects(raw), "transaction_id", "reason", "removed_rows")
    ) == [
        ("T1", "repeat", 1),
        ("T2", "bad_quantity", 1),
        ("T3", "repeat", 1),
        ("T8", "bad_quantity", 1),
        ("T9", "null_quantity", 1),
    ]


def test_sample_reaches_requested_size_despite_duplicates(spark):
    raw_df = table(
        spark, "sales_raw", [sale("T1")] * 50 + [sale("T3"), sale("T2"), sale("T4")]
    )
    assert [row[0] for row in collect_tuples(sales_sample(raw_df, size=3))] == [
        "T1",
        "T2",
        "T3",
    ]


def test_product_reports_exclude_unmatched_products(clean, products):
    assert collect_tuples(reports.revenue_by_category(clean, products)) == [
        ("Plumbing", 1551, 551, 35.5),
        ("Paints", 200, 50, 25.0),
    ]
    assert collect_tuples(reports.top_products(clean, products)) == [
        ("Pipe", "Plumbing", 10, 981),
        ("Pipe", "Plumbing", 5, 570),
        ("Paint", "Paints", 1, 200),
    ]


def test_customer_reports_exclude_unmatched_customers(clean, customers):
    segments = collect_tuples(reports.customer_segment(clean, customers))
    assert segments == [("Shop", 2, 1461, 730), ("Builder", 1, 200, 200)]
    cities = collect_tuples(reports.city_performance(clean, customers))
    assert cities == [("Brook", 901, 2), ("Ashby", 760, 3)]


def test_kpi_summary_sums_rounded_category_totals(clean, products, customers):
    assert collect_tuples(reports.kpi_summary(clean, products, customers)) == [
        (1751, 601 / 1751, 7, 3)
    ]


def test_trend_and_forecast_are_row_based_and_skip_missing_months(clean):
    monthly_df = reports.monthly_revenue_trend(clean)
    assert collect_tuples(monthly_trend_with_ma(monthly_df)) == [
        ("2024-01", 180, date(2024, 1, 1), None, 337),
        ("2024-02", 901, date(2024, 2, 1), None, 587),
        ("2024-04", 680, date(2024, 4, 1), 587, 837),
    ]
    forecast = collect_tuples(revenue_forecast(monthly_df))
    assert forecast == [("2024-05", 1087), ("2024-06", 1337), ("2024-07", 1587)]


def test_trend_and_forecast_are_null_for_single_month(spark):
    sales_df = table(spark, "sales_raw", [sale("T1", date="2024-11-30")])
    monthly_df = reports.monthly_revenue_trend(sales_df)
    assert collect_tuples(
        monthly_trend_with_ma(monthly_df), "moving_avg_3m", "trend_line"
    ) == [(None, None)]
    assert collect_tuples(revenue_forecast(monthly_df, horizon=2)) == [
        ("2024-12", None),
        ("2025-01", None),
    ]


def test_only_stock_strictly_below_reorder_level_in_latest_month_is_at_risk(
    spark, products
):
    stock_counts = [
        ("P1", "2024-06", 119, 120),
        ("P2", "2024-06", 120, 120),
        ("P3", "2024-06", 0, None),
        ("P4", "2024-05", 0, 120),
        ("P9", "2024-06", 0, 120),
    ]
    inventory_df = table(
        spark, "inventory", [(*row[:2], 0, 0, 0, *row[2:]) for row in stock_counts]
    )
    assert collect_tuples(
        stock.at_risk_inventory(inventory_df, products), "product_id"
    ) == [("P1",)]


def test_stock_shortfall_is_not_carried_forward(spark, products):
    inventory_df = table(
        spark, "inventory", [("P1", "2024-01", 10, 5), ("P1", "2024-03", 99, 20)]
    )
    sales = [sale("T1", quantity=15)] * 2 + [sale("T2", date="2024-03-01", quantity=5)]
    rollforward_df = ledger.inventory_rollforward(
        inventory_df, table(spark, "sales_raw", sales), products
    )
    assert sorted(
        collect_tuples(
            rollforward_df, "month", "opening_stock", "sold", "closing_stock"
        )
    ) == [
        ("2024-01", 10, 30, 0),
        ("2024-02", 0, 0, 0),
        ("2024-03", 0, 5, 15),
    ]


def test_pricing_uses_half_even_rounding(spark, products):
    orders = [
        sale("O1", product_id="P3", discount_pct=percent) for percent in (0.1, 0.3, 0.5)
    ]
    priced_df = pricing.price_order_lines(table(spark, "order_lines", orders), products)
    assert dict(collect_tuples(priced_df, "discount_pct", "net_revenue")) == {
        0.1: 5.0,
        0.3: 4.98,
        0.5: 4.98,
    }


def test_revenue_bridge_separates_volume_price_discount_and_data_entry_errors(
    spark, products
):
    sales = [
        sale("T1", date="2024-06-01", quantity=10, unit_price=100, net_revenue=1000.0),
        sale("T2", date="2025-06-01", quantity=12, unit_price=110, net_revenue=1254.0),
        sale("T3", date="2024-06-01", product_id="P4", net_revenue=70.0),
        sale(
            "T4", date="2024-07-01", product_id="P2", unit_price=200, net_revenue=200.0
        ),
        sale("T5", date="2023-06-30", product_id="P3"),
        sale("T6", date="2025-06-01", quantity=100, unit_price=110, net_revenue=110.0),
    ]
    assert sorted(
        collect_tuples(
            bridge.revenue_bridge(table(spark, "sales_raw", sales), products)
        )
    ) == [
        ("Paints", 0, 0, 0, 0, 200, 0, 0, 200),
        ("Plumbing", 1070, 200, 120, -66, 0, -70, 110, 1364),
    ]


def test_malformed_dates_are_parsed_with_most_likely_format(spark):
    expected = {
        "17/03/2025": ("day_month_year", date(2025, 3, 17), False),
        "03/17/2025": ("month_day_year", date(2025, 3, 17), False),
        "2025-3-7": ("year_month_day", date(2025, 3, 7), True),
        "2025-17-03": ("year_day_month", date(2025, 3, 17), False),
        "pending": (None, None, False),
    }
    sales_df = table(
        spark,
        "sales_raw",
        [sale("T1", date=text) for text in [*expected, "2025-03-17"]],
    )
    assert {
        row[0]: row[3:] for row in collect_tuples(repairs.sale_date_repairs(sales_df))
    } == expected
