"""Test sales audits and analyses against hand-calculated results, covering ties, gaps and nulls."""

from __future__ import annotations

from datetime import date

from tests.support.rows import sale
from tests.support.worked import make_sale_line


def test_column_profile_counts_nan_as_null_and_is_case_sensitive(answer):
    rows = [
        sale("T1"),
        sale("T1", discount_pct=float("nan")),
        sale("t1", discount_pct=None),
    ]
    profile = {
        row[0]: row[1:] for row in answer("sales_column_profile", sales_raw=rows)
    }
    assert profile["transaction_id"] == (3, 0, 2, 2) and profile["discount_pct"] == (
        3,
        2,
        1,
        1,
    )


def test_orphan_keys_suggest_master_id_ignoring_case_and_padding(answer):
    rows = [
        make_sale_line(0, 5.0, " p1"),
        make_sale_line(0, None, " p1", None),
        make_sale_line(0, 7.0, "P9"),
    ]
    assert answer("orphan_keys", sales_raw=rows) == [
        ("customer_id", None, 1, 0, None),
        ("product_id", " p1", 2, 5, "P1"),
        ("product_id", "P9", 1, 7, None),
    ]


def test_label_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(
    answer,
):
    cities = ["Ashby", "Ashby", "ASHBY ", "brook", "Brook", None]
    customers = [(f"C{i}", "Shop", city) for i, city in enumerate(cities)]
    assert answer("master_label_variants", customers=customers) == [
        ("city", "ASHBY ", 1, "Ashby"),
        ("city", "brook", 1, "Brook"),
    ]


def test_reconciliation_splits_raw_revenue_into_invalid_duplicate_and_clean(answer):
    rows = [
        sale("T1"),
        sale("T1", discount_pct=None),
        make_sale_line(0, 30.0, quantity=None),
    ]
    rows += [
        make_sale_line(0, 4.0, "P9", "C9"),
        make_sale_line("pending", 2.5, customer=None),
    ]
    assert answer("revenue_reconciliation", sales_raw=rows) == [
        (None, 2.5, 0, 0, 2.5, 0, 2.5),
        ("2024-01", 234, 30, 100, 104, 4, 4),
    ]


def test_conflicting_transactions_flag_differing_versions_but_not_duplicates(answer):
    rows = [
        sale("T1"),
        sale("T1", net_revenue=None),
        sale("T1", date=None, net_revenue=30.0),
    ]
    rows += [sale("T2"), sale("T2", discount_pct=None)]
    result = answer("conflicting_transactions", sales_raw=rows)
    assert result == [("T1", 3, "date,net_revenue", 130, 30)]


def test_line_amount_audit_has_one_cent_tolerance(answer):
    rows = [
        sale("T1", net_revenue=100.01),
        sale("T2", discount_pct=2.5, net_revenue=97.48),
    ]
    rows += [sale("T3", unit_price=None, net_revenue=1.0, total_cost=61)]
    assert answer("line_amount_audit", sales_raw=rows) == [
        ("T2", "net_revenue", 97.48, 97.5),
        ("T3", "total_cost", 61, 60),
    ]


def test_implied_discount_is_rounded_before_range_check(answer):
    revenue_by_id = {"T1": 87.55, "T2": 100.04, "T3": 100.05, "T4": None}
    rows = [
        sale(txn_id, net_revenue=amount, discount_pct=None)
        for txn_id, amount in revenue_by_id.items()
    ]
    result = answer("missing_discount_recovery", sales_raw=[*rows, sale("T5")])
    assert [row[-1] for row in result] == [12.5, 0, None, None]


def test_quantity_outliers_exceed_twenty_times_median_and_require_ten_lines(answer):
    quantities = [1, 1, 1, 1, 1, 2, 2, 2, 30, 31]
    rows = [sale(f"T{i}", quantity=quantity) for i, quantity in enumerate(quantities)]
    rows += [
        make_sale_line(0, product="P2", quantity=quantity)
        for quantity in [1] * 8 + [999]
    ]
    assert answer("quantity_outliers", sales_raw=rows) == [("T9", "P1", 31, 1.5)]


def test_sales_cube_distinguishes_null_dimensions_from_rollups(answer):
    rows = [
        make_sale_line(0),
        make_sale_line(1, None),
        make_sale_line(1, 70.0, customer="C2"),
        make_sale_line(1, product="P9"),
    ]
    cube = answer("sales_cube", sales_raw=rows)
    assert [row for row in cube if row[0] in ("city", "total")] == [
        ("city", None, None, None, None, 1, 1, 70, 10),
        ("city", None, None, "Ashby", None, 2, 1, 100, 40),
        ("total", None, None, None, None, 3, 2, 170, 50),
    ]
    assert len(cube) == 4 * (1 + 2 + 2 + 3)


def test_abc_class_uses_cumulative_share_of_preceding_products(answer):
    revenue = {"P1": 40.0, "P2": 40.0, "P3": 15.0, "P4": 5.0, "P5": 0.0}
    rows = [
        make_sale_line(0, amount, product_id) for product_id, amount in revenue.items()
    ]
    assert answer("product_abc_classes", sales_raw=rows, products=zip(revenue)) == [
        ("P1", 40, 1, 0.4, "A"),
        ("P2", 40, 2, 0.8, "A"),
        ("P3", 15, 3, 0.95, "B"),
        ("P4", 5, 4, 1, "C"),
    ]


def test_top_products_by_city_break_ties_by_product_id(answer):
    rows = [
        make_sale_line(0, 9.0, "P3"),
        make_sale_line(0, 4.0),
        make_sale_line(0, 5.0),
        make_sale_line(0, None, "P2", "C2"),
    ]
    assert answer("top_products_by_city", sales_raw=rows) == [
        (None, "2024-01", 1, "P2", "Paint", 1, 0),
        ("Ashby", "2024-01", 1, "P1", "Pipe", 2, 9),
        ("Ashby", "2024-01", 2, "P3", "Tap", 1, 9),
    ]


def test_segment_share_is_null_when_monthly_total_is_zero(answer):
    rows = [
        make_sale_line(0, 30.0),
        make_sale_line(0, 45.0, customer="C2"),
        make_sale_line(0, 25.0, customer="C3"),
    ]
    assert answer(
        "segment_share_by_month",
        sales_raw=[*rows, make_sale_line(2, 5.0), make_sale_line(2, -5.0)],
    ) == [
        ("2024-01", None, 1, 25, 0.25),
        ("2024-01", "Shop", 2, 75, 0.75),
        ("2024-03", "Shop", 1, 0, None),
    ]


def test_scorecard_ranks_ties_equally_and_measures_recency_from_latest_overall_sale(
    answer,
):
    rows = [
        sale("T1", net_revenue=30.0),
        sale("T1", net_revenue=70.0),
        make_sale_line(0, customer="C2"),
    ]
    assert answer(
        "customer_scorecard",
        sales_raw=[*rows, make_sale_line("2024-01-25", customer="C9")],
    ) == [
        ("C1", "Shop", date(2024, 1, 15), 10, 1, 100, -20, 1),
        ("C2", "Shop", date(2024, 1, 15), 10, 1, 100, 40, 1),
        ("C3", None, None, None, 0, 0, 0, 1),
    ]


def test_customer_lapses_in_third_inactive_month(answer):
    rows = [
        make_sale_line(0),
        make_sale_line(4),
        make_sale_line(0, customer="C2"),
        make_sale_line(3, customer="C2"),
    ]
    assert answer("active_customers_by_month", sales_raw=rows) == [
        ("2024-01", 2, 2, 2, 0),
        ("2024-02", 0, 2, 0, 0),
        ("2024-03", 0, 2, 0, 0),
        ("2024-04", 1, 1, 0, 1),
        ("2024-05", 1, 2, 0, 0),
    ]


def test_cohorts_include_months_without_active_customers(answer):
    rows = [
        make_sale_line(0),
        make_sale_line(0, 50.0, customer="C2"),
        make_sale_line(2, 7.5),
        make_sale_line(1, None, customer="C3"),
    ]
    assert answer("customer_cohorts", sales_raw=rows) == [
        ("2024-01", 0, 2, 2, 1, 150),
        ("2024-01", 1, 2, 0, 0, 0),
        ("2024-01", 2, 2, 1, 0.5, 7.5),
        ("2024-02", 0, 1, 1, 1, 0),
        ("2024-02", 1, 1, 0, 0, 0),
    ]


def test_discount_profile_includes_only_fully_priced_lines(answer):
    rows = [
        make_sale_line(0, 80.0, product_id, discount_pct=20.0)
        for product_id in ("P1", "P3")
    ]
    rows += [
        make_sale_line(0, 0.0, "P2", discount_pct=100.0),
        make_sale_line(0, total_cost=None),
    ]
    assert answer("discount_margin_profile", sales_raw=rows) == [
        (None, 100, 1, 1, 0, 100, -60, None),
        ("Plumbing", 20, 2, 2, 160, 40, 40, 25),
    ]


def test_discount_response_requires_distinct_discounts(answer):
    points = [(None, 2), (10.0, 4), (20.0, 9), (101.0, 99)]
    rows = [
        make_sale_line(0, discount_pct=discount, quantity=quantity)
        for discount, quantity in points
    ]
    assert answer(
        "discount_response", sales_raw=[*rows, make_sale_line(0, product="P2")]
    ) == [
        (None, "Shop", 1, None, None),
        ("Plumbing", "Shop", 3, 1.5, 0.35),
    ]


def test_baskets_deduplicate_products_and_exclude_pooled_accounts(answer):
    baskets = {
        (0, "C1"): "P1 P1 P2",
        (1, "C1"): "P1 P3",
        (0, "C2"): "P1 P3",
        (0, "C3"): "P2",
    }
    rows = [
        make_sale_line(month, 1.0, product_id, customer_id)
        for month, customer_id in baskets
        for product_id in baskets[month, customer_id].split()
    ]
    customers = [("C1", "Shop"), ("C2", "Counter Sales"), ("C3", None)]
    assert answer("products_bought_together", sales_raw=rows, customers=customers) == [
        ("P1", 1, "P2", 1, 0.5, 0.75),
        ("P1", 2, "P3", 1, 0.5, 1.5),
        ("P2", 1, "P1", 1, 0.5, 0.75),
        ("P3", 1, "P1", 1, 1, 1.5),
    ]


def test_prices_use_latest_update_per_day_and_forward_fill_nulls(answer):
    updates = [
        (1, date(2024, 2, 1), "P1", None, None, 70, 110),
        (2, date(2024, 2, 1), "P1", None, None, None, 125),
        (3, date(2024, 3, 1), "P1", "Long pipe", None, 70, None),
    ]
    tables = {"products": [("P1", "Pipe", None, 60, 100)], "product_updates": updates}
    assert answer("product_price_history", **tables) == [
        ("P1", None, date(2024, 1, 31), 100, 60),
        ("P1", date(2024, 2, 1), None, 125, 70),
    ]
    orders = [
        ("O1", "2024-01-31", "P1", "C1", 2),
        ("O2", "2024-02-01", "P1", "C1", 1, 0.3),
    ]
    orders += [("O3", "2024-02-01", "P9", "C1", 1), ("O4", "soon", "P1", "C1", 1)]
    assert answer("priced_lines_as_of", order_lines=orders, **tables) == [
        ("O1", "2024-01-31", "P1", 2, 100, 200, 60, 120),
        ("O2", "2024-02-01", "P1", 1, 125, 124.62, 70, 70),
        ("O3", "2024-02-01", "P9", 1, None, None, None, None),
    ]
