"""Tests for promotion recommendations on known segments, with metrics checked against SQL."""

from __future__ import annotations

from itertools import product

import pytest

from tallyard.operators import queries
from tallyard.operators.promotions import promotion_targeting
from tests.support.comparison import DEFINITIONS, assert_same_table, run_sql
from tests.support.rows import sale, table

# Per category: unit cost at a list price of 100, and units per line at 0% and 10% discount.
CATEGORY_PROFILES = {
    "responsive": (50, (10, 20)),
    "responsive but scarce": (50, (10, 20)),
    "rich": (20, (10, 10)),
    "thin": (85, (10, 11)),
}


def get_promotion_advice(spark, *extra_lines):
    days = ["2024-04-10"] * 40 + ["2024-07-10"] * 20 + ["2024-10-10"] * 2
    lines = list(extra_lines)
    for category, (unit_cost, units) in CATEGORY_PROFILES.items():
        for day, (discount, quantity) in product(days, zip((0.0, 10.0), units)):
            amounts = {
                "net_revenue": quantity * (100 - discount),
                "total_cost": quantity * unit_cost,
            }
            line = sale(f"T{len(lines)}", date=day, product_id=category, **amounts)
            lines.append(line | {"quantity": quantity, "discount_pct": discount})
    inventory_rows = [
        (name, "2024-04", 0, 0, 0, 5 if "scarce" in name else 50, 10)
        for name in CATEGORY_PROFILES
    ]
    advice_df = promotion_targeting(
        table(spark, "sales_raw", lines),
        table(spark, "products", [(name, name, name) for name in CATEGORY_PROFILES]),
        table(spark, "customers", [("C1", "Shop")]),
        table(spark, "inventory", inventory_rows),
    )
    return {(row.category, row.season): row for row in advice_df.collect()}


@pytest.fixture(scope="module")
def advice(spark):
    return get_promotion_advice(spark)


@pytest.mark.parametrize(
    ("category", "season", "action"),
    [
        ("responsive", "pre_monsoon", "promote_with_discount"),
        ("responsive", "festive", "hold"),
        ("responsive but scarce", "pre_monsoon", "restock_first"),
        ("responsive but scarce", "monsoon", "promote_with_discount"),
        ("rich", "pre_monsoon", "promote_at_list_price"),
        ("rich", "monsoon", "hold"),
        ("thin", "pre_monsoon", "protect_margin"),
    ],
)
def test_recommends_expected_action_per_category_and_season(
    advice, category, season, action
):
    assert advice[category, season].action == action


def test_lift_and_break_even_are_per_point_of_discount(advice):
    row = advice["responsive", "pre_monsoon"]
    assert row.unit_lift_pct == pytest.approx(100 * (2**0.1 - 1))
    # 30 units earn a margin of 1300; one more percentage point of discount reduces it by 30.
    assert row.break_even_lift_pct == pytest.approx(100 * 30 / 1270)


def test_100x_quantity_typo_does_not_affect_break_even_or_action(spark, advice):
    typo_fields = {"quantity": 50_000, "net_revenue": 50_000.0, "total_cost": 25_000}
    with_typo = get_promotion_advice(
        spark, sale("typo", date="2024-04-10", product_id="responsive", **typo_fields)
    )
    for key, row in advice.items():
        assert with_typo[key].action == row.action
        assert with_typo[key].break_even_lift_pct == row.break_even_lift_pct


def test_every_segment_and_season_has_action_and_matches_reference_sql(spark, data_dir):
    reference_sql = f"""
        SELECT
            category, customer_type, ({DEFINITIONS["season"]}) AS season,
            count(*) AS line_count, sum(amount)::DOUBLE AS revenue,
            if(revenue > 0, 100 * sum(amount - total_cost)::DOUBLE / revenue, NULL) AS margin_pct
        FROM ({DEFINITIONS["dated_lines"]}) AS lines
        JOIN products USING (product_id) JOIN customers USING (customer_id)
        WHERE discount_pct BETWEEN 0 AND 100 AND total_cost IS NOT NULL
            AND 10 * amount BETWEEN lines.unit_price * quantity AND 10 * lines.unit_price * quantity
        GROUP BY category, customer_type, season
    """
    expected = run_sql(reference_sql, data_dir)
    actual = queries.promotion_targeting(spark, data_dir).toArrow()
    assert actual["action"].null_count == 0
    assert_same_table(actual.select(expected.column_names), expected)
