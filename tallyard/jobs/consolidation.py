"""Consolidate the export, depot files, POS feed, orders and corrections into one sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyard.functions.dates import month_label, parse_iso_date
from tallyard.functions.money import sum_unbounded_amounts, wide_sum
from tallyard.jobs.loading import ingest_depot_lines
from tallyard.operators.cleaning import (
    clean_sources,
    get_latest_corrections,
    replacement_lines,
)
from tallyard.operators.lines import with_month
from tallyard.operators.pricing import sales_priced_as_of, updated_products
from tallyard.plans.joins import lookup_join
from tallyard.sources.dataset import Dataset
from tallyard.sources.depot_csv import OK
from tallyard.sources.warehouse import Warehouse


def consolidate_sales(warehouse: Warehouse, data: Dataset) -> DataFrame:
    """Overwrite and return ``sales_consolidated``: the ten sale columns plus ``source``.

    A row found in several sources is attributed to the first. Corrections are applied last, across
    all sources, so late-arriving data cannot restore a voided row. Invalid depot rows go to
    ``depot_quarantine``. Orders without a valid date cannot be priced and go to ``undated_orders``.
    """
    orders = data["order_lines"]
    reason = when(col("date").isNull(), "missing_date").otherwise("bad_date")
    undated_orders = orders.filter(parse_iso_date(col("date")).isNull())
    warehouse.store("undated_orders", undated_orders.withColumn("reason", reason))

    depot_lines = ingest_depot_lines(warehouse, data["sales_csv_lines"])
    sources = {
        "export": data["sales_raw"],
        "depot": depot_lines.filter(col("status") == OK),
        "feed": data["sales_feed"],
        "orders": sales_priced_as_of(orders, data["products"], data["product_updates"]),
    }
    latest_corrections = get_latest_corrections(data["sales_corrections"])
    corrected_ids = latest_corrections.select("transaction_id")
    unchanged_df = lookup_join(
        clean_sources(sources), corrected_ids, corrected_ids.columns, "anti"
    )
    replacements = replacement_lines(latest_corrections).withColumn(
        "source", lit("correction")
    )
    return warehouse.store("sales_consolidated", unchanged_df.unionByName(replacements))


def revenue_by_source(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate line count, units, revenue and margin by month, source and updated category.

    No rows are dropped: those without a date or category are grouped under a null month or
    category. ``units_sold`` is null if the total overflows a bigint.
    """
    categories = updated_products(products, updates).select("product_id", "category")
    deductions = {"revenue": 0, "gross_margin": col("total_cost")}
    aggs = {"line_count": count("*"), "units_sold": wide_sum("quantity")}
    for name, deduction in deductions.items():
        aggs[name], aggs[f"oversized_{name}"] = sum_unbounded_amounts(
            col("net_revenue"), deduction
        )
    return (
        with_month(sales)
        .groupBy("product_id", "month_no", "source")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .join(categories, "product_id", "left")
        .groupBy(month_label(col("month_no")).alias("month"), "source", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units_sold").try_cast("bigint").alias("units_sold"),
            *[
                (F.sum(name) + F.sum(f"oversized_{name}")).alias(name)
                for name in deductions
            ],
        )
    )
