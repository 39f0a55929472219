"""Price order lines and apply updates to the product master."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    date_sub,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tallyard.functions.dates import parse_iso_date
from tallyard.functions.money import apply_discount, extended_amount
from tallyard.operators.cleaning import with_filled_discount
from tallyard.operators.lines import get_master_ids, join_products
from tallyard.plans.joins import lookup_join, union_by_name
from tallyard.sources.schemas import PRODUCT_ATTRIBUTES, SALE_COLUMNS

UNCHANGED = "unchanged"

_PRICES = ("unit_price", "unit_cost")


def price_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Convert order lines to sale lines using the price and cost in the product master.

    Lines without a matching product are dropped. No cleaning is applied: duplicates, invalid
    quantities and out-of-range discounts are priced as is.
    """
    return _with_line_totals(join_products(orders, products, *_PRICES)).select(
        *SALE_COLUMNS
    )


def unpriceable_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order lines with a null or unknown product, which :func:`price_order_lines` drops."""
    return lookup_join(
        orders, get_master_ids(products, "product_id"), ["product_id"], "left_anti"
    )


def priced_lines_as_of(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return :func:`sales_priced_as_of` without the customer and discount columns."""
    return sales_priced_as_of(orders, products, updates).drop(
        "customer_id", "discount_pct"
    )


def sales_priced_as_of(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Convert order lines with a valid date to sale lines at the price and cost as of that date.

    Price and cost each come from the latest update that sets them on or before the date, falling
    back to the master and then to null. Prices are resolved once per product and day on a timeline
    of updates and order dates, then equi-joined to the lines, which avoids a range join.
    """
    join_keys = ["product_id", "day"]
    lines = orders.withColumn("day", parse_iso_date(col("date"))).filter(
        col("day").isNotNull()
    )
    order_days = lines.select(*join_keys).distinct().withColumn("ordered", lit(True))
    prices = _forward_fill_prices(
        union_by_name([_price_changes(products, updates), order_days])
    )
    prices = prices.filter("ordered")
    return _with_line_totals(lookup_join(lines, prices, join_keys, "left")).select(
        *SALE_COLUMNS
    )


def product_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product and period of constant price and cost.

    Both bounds are inclusive. ``valid_from`` is null for the master's initial values, and
    ``valid_to`` is null for the current ones. Updates that change neither value add no row.
    """
    window = Window.partitionBy("product_id").orderBy("day")
    prices = struct(*_PRICES)
    return (
        _forward_fill_prices(_price_changes(products, updates))
        .withColumn("is_change", ~prices.eqNullSafe(lag(prices).over(window)))
        .filter("is_change")
        .select(
            "product_id",
            col("day").alias("valid_from"),
            date_sub(lead("day").over(window), 1).alias("valid_to"),
            *_PRICES,
        )
    )


def updated_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the master, marking each row ``inserted``, ``updated`` or ``unchanged``.

    A null in an update means no change, so each attribute is resolved independently: by the latest
    effective date, then by the highest update id.
    """
    ordering_key = struct("effective_date", "update_id")
    changes = updates.groupBy("product_id").agg(
        *_latest_values(PRODUCT_ATTRIBUTES, ordering_key)
    )
    master = products.withColumn("listed", lit(True))
    joined = master.alias("old").join(changes.alias("new"), "product_id", "full")

    merged = {
        name: coalesce(f"new.{name}", f"old.{name}") for name in PRODUCT_ATTRIBUTES
    }
    change_flags = [
        ~value.eqNullSafe(col(f"old.{name}")) for name, value in merged.items()
    ]
    outcome = (
        when(col("listed").isNull(), "inserted")
        .when(greatest(*change_flags), "updated")
        .otherwise(UNCHANGED)
    )
    attributes = [value.alias(name) for name, value in merged.items()]
    return joined.select("product_id", *attributes, outcome.alias("outcome"))


def _price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return price changes per product and ``day``, plus the master's values with a null day."""
    changes = updates.groupBy("product_id", col("effective_date").alias("day")).agg(
        *_latest_values(_PRICES, col("update_id"))
    )
    timeline = union_by_name([products.select("product_id", *_PRICES), changes])
    return timeline.withColumn("ordered", lit(False))


def _forward_fill_prices(timeline: DataFrame) -> DataFrame:
    """Forward-fill prices from the master, applying each day's changes before its orders."""
    window = Window.partitionBy("product_id").orderBy("day", "ordered")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return timeline.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in _PRICES}
    )


def _latest_values(columns: Iterable[str], ordering_key: Column) -> list[Column]:
    """Build aggregate expressions that select the latest non-null value of each column."""
    return [
        max_by(name, when(col(name).isNotNull(), ordering_key)).alias(name)
        for name in columns
    ]


def _with_line_totals(lines: DataFrame) -> DataFrame:
    """Add ``net_revenue``, rounded half to even to the nearest cent, and ``total_cost``."""
    quantity = col("quantity")
    net_amount = apply_discount(
        extended_amount(col("unit_price"), quantity), col("discount_pct")
    )
    totals = {
        "net_revenue": bround(net_amount, 2).cast("double"),
        "total_cost": col("unit_cost") * quantity,
    }
    return with_filled_discount(lines).withColumns(totals)
