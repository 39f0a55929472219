"""Revenue bridge: decompose the year-over-year change in revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when, zeroifnull

from tallyard.functions.money import to_currency_units, sum_or_zero, wide_sum_or_zero
from tallyard.operators.lines import (
    dated_lines,
    is_plausibly_billed,
    sales_period_range,
)


def revenue_bridge(
    clean: DataFrame, products: DataFrame, months: int = 12
) -> DataFrame:
    """Decompose each category's revenue change between the last two periods of ``months`` months.

    For a product sold in both periods, ``volume_effect`` is its change in units at the prior
    revenue per unit. ``price_effect`` and ``discount_effect`` are the changes in list price and in
    discount per unit, at the current volume. The other products make up ``new_products`` and
    ``lost_products``. Lines whose revenue is inconsistent with their price and quantity would skew
    the volume and discount effects, so they go to ``odd_lines``. The components reconcile exactly.
    """
    dated_sales = dated_lines(clean)
    _, last_month = sales_period_range(dated_sales)
    age_months = col("age")
    billed = col("revenue_cents")
    gross = col("unit_price") * col("quantity")
    is_plausible = is_plausibly_billed()
    measures = {"units": col("quantity"), "gross": 100 * gross, "billed": billed}
    aggregates = []
    for period, in_period in (
        ("old", age_months >= months),
        ("new", age_months < months),
    ):
        aggregates.append(
            sum_or_zero(when(in_period, billed)).alias(f"{period}_revenue")
        )
        for name, value in measures.items():
            aggregates.append(
                F.sum(when(in_period & is_plausible, value)).alias(f"{period}_{name}")
            )
    per_product = (
        dated_sales.withColumn("age", last_month - col("month_no"))
        .filter(age_months < 2 * months)
        .groupBy("product_id")
        .agg(*aggregates)
    )

    def scale_to_new_volume(cents_col: str) -> Column:
        return rint(col("new_units") / col("old_units") * col(cents_col)).cast("bigint")

    old_billed = col("old_billed")
    new_billed = col("new_billed")
    old_revenue = col("old_revenue")
    new_revenue = col("new_revenue")
    volume_effect = scale_to_new_volume("old_billed") - old_billed
    price_effect = col("new_gross") - scale_to_new_volume("old_gross")
    components = {
        "revenue_before": old_revenue,
        "volume_effect": volume_effect,
        "price_effect": price_effect,
        "discount_effect": new_billed - old_billed - volume_effect - price_effect,
        "new_products": when(old_billed.isNull(), new_billed),
        "lost_products": when(new_billed.isNull(), -old_billed),
        "odd_lines": (new_revenue - zeroifnull(new_billed))
        - (old_revenue - zeroifnull(old_billed)),
        "revenue_after": new_revenue,
    }
    per_category = per_product.join(products, "product_id").groupBy("category")
    return per_category.agg(
        *[
            to_currency_units(wide_sum_or_zero(components[name])).alias(name)
            for name in components
        ]
    )
