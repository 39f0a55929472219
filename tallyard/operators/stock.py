"""Inventory reports: low stock, slow-moving stock and replenishment.

"Latest month" always means the latest month of the whole inventory table, so a product that no
longer appears in it is not reported from a stale stock count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyard.functions.dates import month_label, parse_month
from tallyard.functions.missing import clip_to_non_negative
from tallyard.functions.money import safe_divide, integer_divide
from tallyard.operators.forecasts import DEFAULT_HORIZON
from tallyard.operators.ledger import inventory_month_range, with_month_number
from tallyard.plans.series import explode_horizon

# Lookback window for the recent sales rate, including the latest month.
RECENT_MONTHS = 3


def is_low_stock() -> Column:
    """Return whether closing stock is strictly below the reorder level; null if either is null."""
    return col("closing_stock") < col("reorder_level")


def with_age(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``month_no``, and ``age_months`` relative to the latest month of ``inventory``."""
    _, latest_month = inventory_month_range(inventory)
    return with_month_number(df).withColumn(
        "age_months", latest_month - col("month_no")
    )


def filter_recent_months(inventory: DataFrame, num_months: int) -> DataFrame:
    """Keep the latest ``num_months`` calendar months. The filter is pushed down to the scan."""
    start_month = month_label(parse_month(F.max("month")) - (num_months - 1))
    return inventory.filter(col("month") >= inventory.agg(start_month).scalar())


def at_risk_inventory(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return known products below their reorder level in the latest month, lowest stock first."""
    return (
        filter_recent_months(inventory, 1)
        .filter(is_low_stock())
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            "month",
            "closing_stock",
            "reorder_level",
        )
        .orderBy("closing_stock", "product_id")
    )


def stock_position(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest closing stock, recent sales and master data for each known product.

    Products with no closing stock recorded for the latest month are excluded.
    """
    is_latest_month = col("age_months") == 0
    snapshot_columns = ("month_no", "closing_stock", "reorder_level")
    return (
        with_age(filter_recent_months(inventory, RECENT_MONTHS), inventory)
        .groupBy("product_id")
        .agg(
            *[
                F.max(when(is_latest_month, col(name))).alias(name)
                for name in snapshot_columns
            ],
            F.sum(clip_to_non_negative(col("sold"))).alias("sold_3m"),
        )
        .filter(col("closing_stock").isNotNull())
        .join(products, "product_id")
    )


def slow_moving_inventory(
    inventory: DataFrame, products: DataFrame, max_cover_months: int = 6
) -> DataFrame:
    """Return stock and its value where cover exceeds ``max_cover_months`` at recent sales rates."""
    stock = col("closing_stock")
    sold = col("sold_3m")
    return (
        stock_position(inventory, products)
        .filter(RECENT_MONTHS * stock > max_cover_months * sold)
        .select(
            "product_id",
            "category",
            stock,
            sold,
            safe_divide(RECENT_MONTHS * stock, sold).alias("months_of_cover"),
            (stock * col("unit_cost")).alias("stock_value"),
        )
    )


def replenishment_plan(
    inventory: DataFrame, products: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute the minimum monthly orders that keep each product at its reorder level.

    Demand is the recent monthly sales rate, rounded up. Stock falls by that amount each month
    until it reaches the reorder level, after which orders maintain that level.
    """
    stock = col("counted")
    demand = col("demand")
    months_ahead = col("ahead")

    def project_stock(months: Column) -> Column:
        projected = greatest(stock - months * demand, col("reorder_level"))
        return when(months == 0, stock).otherwise(projected)

    monthly_rate = integer_divide(
        col("sold_3m") + (RECENT_MONTHS - 1), lit(RECENT_MONTHS)
    )
    opening = project_stock(months_ahead - 1)
    closing = project_stock(months_ahead)
    order_units = closing - opening + demand
    return (
        stock_position(inventory, products)
        .filter(col("reorder_level").isNotNull())
        .withColumns({"counted": col("closing_stock"), "demand": monthly_rate})
        .withColumn("ahead", explode_horizon(horizon))
        .select(
            "product_id",
            month_label(col("month_no") + months_ahead).alias("month"),
            opening.alias("opening_stock"),
            demand,
            order_units.alias("order_units"),
            closing.alias("closing_stock"),
            (order_units * col("unit_cost")).alias("order_cost"),
        )
    )


def reorder_level_review(
    inventory: DataFrame, service_percent: int = 90, min_months: int = 6
) -> DataFrame:
    """Compare each product's reorder level with a level suggested by the past year's sales.

    ``suggested_level`` is the nearest-rank ``service_percent`` percentile of non-null monthly
    sales. At most twelve values are collected per product.
    """
    is_latest_month = col("age_months") == 0
    month_count = col("month_count")
    reorder_level = col("reorder_level")
    past_year = (
        with_age(filter_recent_months(inventory, 12), inventory)
        .groupBy("product_id")
        .agg(
            bool_or(is_latest_month).alias("counted"),
            F.max(when(is_latest_month, reorder_level)).alias("reorder_level"),
            count("sold").alias("month_count"),
            sort_array(collect_list("sold")).alias("sales"),
        )
    )
    percentile_index = integer_divide(
        month_count * service_percent + 99, lit(100)
    ).cast("int")
    months_above = size(F.filter("sales", lambda sold: sold > reorder_level)).cast(
        "bigint"
    )
    return past_year.filter(col("counted") & (month_count >= min_months)).select(
        "product_id",
        month_count,
        reorder_level,
        element_at("sales", percentile_index).alias("suggested_level"),
        when(reorder_level.isNotNull(), months_above).alias("months_above"),
    )


def inventory_turnover(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock value at cost and the turnover ratio per category and month."""
    value_columns = {
        "opening_value": "opening_stock",
        "sold_cost": "sold",
        "closing_value": "closing_stock",
    }
    cost = col("unit_cost")
    mean_value = col("opening_value") / 2 + col("closing_value") / 2
    return (
        inventory.dropna(subset=list(value_columns.values()))
        .join(products.filter(cost.isNotNull()), "product_id")
        .groupBy("category", "month")
        .agg(
            count("*").alias("product_count"),
            *[
                F.sum(col(units) * cost).alias(name)
                for name, units in value_columns.items()
            ],
        )
        .withColumn("turnover", when(mean_value > 0, col("sold_cost") / mean_value))
    )


def low_stock_spells(inventory: DataFrame) -> DataFrame:
    """Find each streak of consecutive months in which a product closed below its reorder level.

    ``unmet_units`` is the quantity sold in those months in excess of opening stock plus deliveries.
    """
    # Gaps and islands: month number minus row number is constant across consecutive months.
    streak_id = col("month_no") - row_number().over(
        Window.partitionBy("product_id").orderBy("month_no")
    )
    unmet_units = clip_to_non_negative(
        col("sold") - col("opening_stock") - col("procured")
    )
    return (
        with_age(inventory.filter(is_low_stock()), inventory)
        .withColumn("spell", streak_id)
        .groupBy("product_id", "spell")
        .agg(
            month_label(F.min("month_no")).alias("first_month"),
            month_label(F.max("month_no")).alias("last_month"),
            count("*").alias("month_count"),
            F.min("closing_stock").alias("lowest_stock"),
            F.sum(unmet_units).alias("unmet_units"),
            (F.min("age_months") == 0).alias("ongoing"),
        )
        .drop("spell")
    )


def stock_ageing(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Split the latest stock of known products into FIFO layers by purchase month.

    Stock on hand is allocated to the most recent purchases first. Units in excess of all recorded
    purchases get a row with a null month.
    """
    product_window = Window.partitionBy("product_id")
    newer_months_window = product_window.orderBy("age_months").rowsBetween(
        Window.unboundedPreceding, -1
    )
    age = col("age_months")
    procured = clip_to_non_negative(col("procured"))
    latest_stock = F.max(when(age == 0, col("closing_stock"))).over(product_window)
    monthly = (
        with_age(inventory, inventory)
        .join(products.select("product_id", "unit_cost"), "product_id")
        .withColumns(
            {
                "unassigned": latest_stock
                - zeroifnull(F.sum(procured).over(newer_months_window)),
                "is_oldest": age == F.max(age).over(product_window),
            }
        )
    )

    def build_layer(month: Column, age_months: Column, units: Column) -> Column:
        return struct(
            month.cast("string").alias("procured_month"),
            age_months.cast("bigint").alias("age_months"),
            units.alias("units"),
        )

    unassigned = col("unassigned")
    purchase_layer = build_layer(col("month"), age, least(unassigned, procured))
    residual_layer = build_layer(
        lit(None), lit(None), when(col("is_oldest"), unassigned - procured)
    )
    return (
        monthly.filter(unassigned > 0)
        .select(
            "product_id", "unit_cost", inline(array(purchase_layer, residual_layer))
        )
        .filter(col("units") > 0)
        .withColumn("stock_value", col("units") * col("unit_cost"))
        .drop("unit_cost")
    )
