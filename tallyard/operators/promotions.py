"""Discount cost, discount response and promotion targeting analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tallyard.functions.dates import season
from tallyard.functions.money import safe_divide, to_currency_units, wide_sum
from tallyard.operators.ledger import with_month_number
from tallyard.operators.lines import (
    AMOUNTS,
    dated_lines,
    is_plausibly_billed,
    with_amounts,
    join_customers,
    join_products,
)
from tallyard.operators.stock import is_low_stock
from tallyard.plans.joins import lookup_join

_REQUIRED_AMOUNT_COLUMNS = ["unit_price", "net_revenue", "total_cost"]
_SEGMENT_KEYS = ["category", "customer_type"]


def discount_margin_profile(clean_df: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, discount amount and gross margin by category and discount level.

    Lines missing a price, revenue or cost are excluded so that all metrics cover the same lines.
    """
    revenue, margin = map(wide_sum, AMOUNTS)
    return (
        with_amounts(clean_df.dropna(subset=_REQUIRED_AMOUNT_COLUMNS))
        .groupBy("product_id", "discount_pct")
        .agg(
            count("*").alias("line_count"),
            _gross_cents().alias("gross"),
            *[F.sum(name).alias(name) for name in ("quantity", *AMOUNTS)],
        )
        .join(products, "product_id")
        .groupBy("category", "discount_pct")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").alias("units_sold"),
            to_currency_units(revenue).alias("revenue"),
            to_currency_units(F.sum("gross") - revenue).alias("discount_given"),
            to_currency_units(margin).alias("gross_margin"),
            safe_divide(100 * margin, revenue).alias("margin_pct"),
        )
    )


def discount_response(
    clean_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category and customer type.

    ``slope`` is the additional units per percentage point of discount. The coefficients are null
    if all discounts in a group are equal. Discounts outside 0 to 100 are excluded as entry errors.
    """
    discount_varies = F.min("discount_pct") < F.max("discount_pct")
    return (
        _with_segment(clean_df, products, customers)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            count("*").alias("line_count"),
            when(discount_varies, regr_intercept("quantity", "discount_pct")).alias(
                "intercept"
            ),
            when(discount_varies, regr_slope("quantity", "discount_pct")).alias(
                "slope"
            ),
        )
    )


def promotion_targeting(
    clean_df: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    inventory: DataFrame,
    min_lines: int = 30,
    max_low_stock_share: float = 0.3,
) -> DataFrame:
    """Recommend an ``action`` per category, customer type and season, with supporting metrics.

    ``promote_with_discount``
        The unit lift from one more point of discount (``unit_lift_pct``, less two standard errors)
        exceeds the lift needed to earn the same margin (``break_even_lift_pct``).
    ``promote_at_list_price``
        Discounts are not shown to be profitable, but the margin is at least the overall business
        margin and the season is strong for this segment (``season_index`` of 1 or more).
    ``restock_first``
        Either of the above applies, but more than ``max_low_stock_share`` of the category's
        inventory snapshots in this season were already below the reorder level.
    ``protect_margin``
        The margin is below the overall business margin and discounts are not shown to be profitable.
    ``hold``
        None of the above applies, or the group has fewer than ``min_lines`` lines.

    The lift is observational, not experimental: it is an upper bound if large orders attract
    discounts. Lines whose revenue is inconsistent with their price and quantity are excluded.
    """
    metrics = lookup_join(
        _seasonal_segment_metrics(clean_df, products, customers),
        _low_stock_shares(inventory, products),
        ["category", "season"],
        "left",
    )
    exceeds_break_even = col("cautious_lift_pct") > col("break_even_lift_pct")
    has_high_margin = col("margin_pct") >= col("business_margin_pct")
    should_promote = exceeds_break_even | (has_high_margin & (col("season_index") >= 1))
    action = (
        when(col("line_count") < min_lines, "hold")
        .when(
            should_promote & (col("low_stock_share") > max_low_stock_share),
            "restock_first",
        )
        .when(exceeds_break_even, "promote_with_discount")
        .when(should_promote, "promote_at_list_price")
        .when(has_high_margin, "hold")
        .otherwise("protect_margin")
    )
    return metrics.select(
        *_SEGMENT_KEYS,
        "season",
        action.alias("action"),
        "line_count",
        to_currency_units("revenue").alias("revenue"),
        "margin_pct",
        "season_index",
        "unit_lift_pct",
        "break_even_lift_pct",
        "low_stock_share",
    )


def _gross_cents() -> Column:
    """Return an aggregate expression for revenue at list price, in cents."""
    return 100 * wide_sum(col("unit_price") * col("quantity"))


def _with_segment(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    valid_lines = lines.filter(col("discount_pct").between(0, 100))
    with_customer_type = join_customers(valid_lines, customers, "customer_type")
    return join_products(with_customer_type, products, "category")


def _seasonal_segment_metrics(
    clean_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute margin, seasonal index and discount response per category, customer type and season.

    The response is the within-month slope of log quantity on discount for each segment, which
    limits the influence of bulk orders and drift over time. The window functions run on
    aggregated data, with one row per segment and season.
    """
    x, y = col("discount_pct"), log("quantity")
    agg_exprs = {
        "line_count": count("*"),
        "gross": _gross_cents(),
        "revenue": wide_sum("revenue_cents"),
        "margin": wide_sum("margin_cents"),
        "sxx": when(F.min(x) < F.max(x), regr_sxx(y, x)),
        "sxy": regr_sxy(y, x),
        "syy": regr_syy(y, x),
    }
    lines = dated_lines(clean_df.dropna(subset=_REQUIRED_AMOUNT_COLUMNS)).filter(
        is_plausibly_billed()
    )
    seasonal_totals = (
        _with_segment(lines, products, customers)
        .groupBy(*_SEGMENT_KEYS, "month_no")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .groupBy(*_SEGMENT_KEYS, season(col("month_no")).alias("season"))
        .agg(
            *[F.sum(name).alias(name) for name in agg_exprs], count("*").alias("months")
        )
    )
    global_window = Window.partitionBy()
    pooled = {
        name: F.sum(name).over(Window.partitionBy(*_SEGMENT_KEYS))
        for name in (*agg_exprs, "months")
    }
    slope = try_divide(pooled["sxy"], pooled["sxx"])
    residual_dof = pooled["line_count"] - pooled["months"] - 1
    residual_ss = greatest(pooled["syy"] - slope * pooled["sxy"], lit(0.0))
    slope_stderr = when(
        residual_dof > 0, sqrt(try_divide(residual_ss, residual_dof * pooled["sxx"]))
    )

    revenue = col("revenue")
    margin = col("margin")
    gross = col("gross")
    monthly_revenue = safe_divide(revenue, col("months"))
    return seasonal_totals.withColumns(
        {
            "margin_pct": when(revenue > 0, safe_divide(100 * margin, revenue)),
            "business_margin_pct": safe_divide(
                100 * F.sum(margin).over(global_window),
                F.sum(revenue).over(global_window),
            ),
            "season_index": safe_divide(
                monthly_revenue, safe_divide(pooled["revenue"], pooled["months"])
            ),
            "unit_lift_pct": 100 * expm1(slope),
            "cautious_lift_pct": 100 * expm1(slope - 2 * slope_stderr),
            # Each percentage point of discount reduces the margin by 1% of the gross amount.
            "break_even_lift_pct": when(
                100 * margin > gross, safe_divide(100 * gross, 100 * margin - gross)
            ),
        }
    )


def _low_stock_shares(inventory: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_month_number(inventory)
        .join(products, "product_id")
        .groupBy("category", season(col("month_no")).alias("season"))
        .agg(avg(is_low_stock().cast("int")).alias("low_stock_share"))
    )
