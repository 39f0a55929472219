"""Test stock analyses against hand-calculated results, covering a gap, a null and a tie."""

from __future__ import annotations

from tests.support.rows import get_month_label, sale
from tests.support.worked import make_sale_line

# Columns: product ID, month, opening stock, units procured, units sold, closing stock, reorder level.
STOCK_STATEMENT = [
    ("P1", "2024-01", 2, 3, 9, 0, 10),
    ("P1", "2024-02", 1, 6, 2, 5, 10),
    ("P1", "2024-04", 5, 4, 2, 9, 10),
    ("P2", "2024-04", 30, None, -1, 30, 30),
    ("P3", "2024-03", 0, 9, 1, 8, 5),
    ("P3", "2024-04", 8, 0, 2, 6, 5),
]


def test_ledger_audit_detects_each_issue_type(answer):
    assert answer("inventory_ledger_audit", inventory=STOCK_STATEMENT) == [
        ("P1", "2024-02", "carry_over", 1),
        ("P1", "2024-04", "balance", 2),
        ("P1", "2024-04", "gap", 1),
        ("P2", "2024-04", "null_value", 1),
    ]


def test_missing_month_ends_low_stock_streak(answer):
    assert answer("low_stock_spells", inventory=STOCK_STATEMENT) == [
        ("P1", "2024-01", "2024-02", 2, 0, 4, False),
        ("P1", "2024-04", "2024-04", 1, 9, 0, True),
    ]


def test_exactly_six_months_of_supply_is_not_slow_moving(answer):
    assert answer("slow_moving_inventory", inventory=STOCK_STATEMENT) == [
        ("P1", "Plumbing", 9, 4, 6.75, 540),
        ("P2", None, 30, 0, None, None),
    ]


def test_stock_ageing_allocates_closing_stock_to_latest_procurements(answer):
    assert answer("stock_ageing", inventory=STOCK_STATEMENT) == [
        ("P1", "2024-02", 2, 5, 300),
        ("P1", "2024-04", 0, 4, 240),
        ("P2", None, None, 30, None),
        ("P3", "2024-03", 1, 6, 60),
    ]


def test_replenishment_orders_minimum_quantity_to_maintain_reorder_level(answer):
    assert [
        row[2:] for row in answer("replenishment_plan", inventory=STOCK_STATEMENT)
    ] == [
        *[(9, 2, 3, 10, 180), (10, 2, 2, 10, 120), (10, 2, 2, 10, 120)],
        *[(30, 0, 0, 30, None)] * 3,
        *[(6, 1, 0, 5, 0), (5, 1, 1, 5, 10), (5, 1, 1, 5, 10)],
    ]


def test_turnover_is_valued_at_cost_and_excludes_products_without_cost(answer):
    assert answer("inventory_turnover", inventory=STOCK_STATEMENT) == [
        ("Plumbing", "2024-01", 1, 120, 540, 0, 9),
        ("Plumbing", "2024-02", 1, 60, 120, 300, 0.666667),
        ("Plumbing", "2024-03", 1, 0, 10, 80, 0.25),
        ("Plumbing", "2024-04", 2, 380, 140, 600, 0.285714),
    ]


def test_reconciliation_counts_monthly_mismatches_even_when_totals_match(answer):
    rows = [
        make_sale_line(0, quantity=9),
        make_sale_line(2, quantity=4),
        make_sale_line(4, quantity=50),
        make_sale_line(1, product="P9"),
    ]
    assert answer(
        "inventory_sales_reconciliation", inventory=STOCK_STATEMENT, sales_raw=rows
    ) == [
        ("P1", 13, 13, 0, 3),
        ("P2", -1, 0, -1, 1),
        ("P3", 3, 0, 3, 2),
        ("P9", 0, 1, -1, 1),
    ]


def test_suggested_reorder_level_is_90th_percentile_of_non_null_monthly_demand(answer):
    units_sold = [999, 1, 2, 3, None, 4, 5, 6, None, 7, 8, 9, 50]
    rows = [
        ("P1", get_month_label(i), 0, 0, units, 0, 8)
        for i, units in enumerate(units_sold)
    ]
    rows += [("P2", get_month_label(12), 0, 0, 1, 0, 8)]
    assert answer("reorder_level_review", inventory=rows) == [("P1", 10, 8, 9, 2)]


def test_monthly_units_sold_includes_duplicates_and_excludes_returns(answer):
    rows = [sale("T1", quantity=2)] * 2 + [
        make_sale_line(0, quantity=-5),
        make_sale_line(1, quantity=None),
    ]
    result = answer("monthly_units_sold", sales_raw=[*rows, make_sale_line("soon")])
    assert result == [("P1", "2024-01", 4), ("P1", "2024-02", 0)]
