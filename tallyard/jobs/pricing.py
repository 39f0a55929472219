"""Price orders for export and upsert changes into the product master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.operators.pricing import (
    UNCHANGED,
    price_order_lines,
    unpriceable_lines,
    updated_products,
)
from tallyard.plans.reuse import checkpointed
from tallyard.sources.formats import LOSSLESS_CSV
from tallyard.sources.warehouse import Warehouse


def export_priced_lines(
    warehouse: Warehouse, orders_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Write priced order lines as CSV with the sales export schema and return them.

    Lines with no matching product are written to ``unpriced_lines``.
    """
    warehouse.store("unpriced_lines", unpriceable_lines(orders_df, products_df))
    return warehouse.store(
        "priced_lines", price_order_lines(orders_df, products_df), LOSSLESS_CSV
    )


def merge_product_updates(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert new and changed products, and return the product master with an ``outcome`` column."""
    table = warehouse.source("products")
    merged_df = updated_products(table.read(), updates_df)
    changes_df = checkpointed(merged_df.filter(col("outcome") != UNCHANGED))
    table.merge(changes_df, ["product_id"])
    outcomes_df = changes_df.select("product_id", "outcome")
    return (
        table.read()
        .join(outcomes_df, "product_id", "left")
        .fillna({"outcome": UNCHANGED})
    )
