"""Shared helpers that enrich sale lines with derived columns and master data attributes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.functions.dates import is_iso_date, month_number, parse_iso_date
from tallyard.functions.money import to_cents
from tallyard.plans.joins import lookup_join

AMOUNTS = ("revenue_cents", "margin_cents")
# A line billed below this percentage of its list amount most likely has a data entry error.
_MIN_BILLED_PERCENT = 10


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add ``revenue_cents`` and ``margin_cents``; the margin is null if revenue or cost is null."""
    with_revenue = lines.withColumn("revenue_cents", to_cents(col("net_revenue")))
    return with_revenue.withColumn(
        "margin_cents", col("revenue_cents") - 100 * col("total_cost")
    )


def is_plausibly_billed() -> Column:
    """Check whether ``revenue_cents`` is plausible for the line's unit price and quantity."""
    list_amount = col("unit_price") * col("quantity")
    return col("revenue_cents").between(
        _MIN_BILLED_PERCENT * list_amount, 100 * list_amount
    )


def with_month(lines: DataFrame) -> DataFrame:
    """Add ``month_no``, which is null where ``date`` is not a valid ``yyyy-MM-dd`` date."""
    return _with_calendar(lines, parse_iso_date(col("date")))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a valid date and add ``sale_day``, ``month_no`` and amount columns."""
    date = col("date")
    return with_amounts(
        _with_calendar(lines.filter(is_iso_date(date)), date.try_cast("date"))
    )


def sales_period_range(
    dated_sales: DataFrame, step: Callable[[Column], Column] = month_number
) -> tuple[Column, Column]:
    """Return the first and last sales month (or other ``step`` period) as scalar subqueries.

    Duplicates do not affect min or max, so Spark drops the deduplication shuffle from these
    subqueries and scans two columns. This optimization only applies if the date is aggregated
    before it is converted to a period.
    """
    first_period = step(F.min("sale_day"))
    last_period = step(F.max("sale_day"))
    return dated_sales.agg(first_period).scalar(), dated_sales.agg(last_period).scalar()


def join_products(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to the product master, adding the given product attributes."""
    return _join_master(df, products, "product_id", attributes)


def join_customers(df: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to the customer master, adding the given customer attributes."""
    return _join_master(df, customers, "customer_id", attributes)


def get_master_ids(master: DataFrame, key: str) -> DataFrame:
    """Return the non-null ids in a master table."""
    return master.select(key).filter(col(key).isNotNull())


def _with_calendar(lines: DataFrame, day: Column) -> DataFrame:
    return lines.withColumn("sale_day", day).withColumn(
        "month_no", month_number(col("sale_day"))
    )


def _join_master(
    df: DataFrame, master: DataFrame, key: str, attributes: tuple[str, ...]
) -> DataFrame:
    return lookup_join(
        df.filter(col(key).isNotNull()), master.select(key, *attributes), [key]
    )
