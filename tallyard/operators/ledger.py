"""Build the monthly stock ledger from stock movements and audit the warehouse statement.

Windows are partitioned by product with one row per month, so the number of months bounds their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    first,
    lag,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallyard.functions.dates import month_label, month_number, parse_month
from tallyard.functions.missing import clip_to_non_negative
from tallyard.functions.money import sum_or_zero
from tallyard.operators.lines import dated_lines
from tallyard.plans.joins import union_by_name
from tallyard.plans.series import fill_gaps
from tallyard.sources.schemas import INVENTORY, STOCK_MEASURES

_PRODUCT_MONTH = ["product_id", "month_no"]


def with_month_number(inventory: DataFrame) -> DataFrame:
    """Add ``month_no`` to ledger rows."""
    return inventory.withColumn("month_no", parse_month(col("month")))


def inventory_month_range(inventory: DataFrame) -> tuple[Column, Column]:
    """Return the first and last month numbers in the inventory as scalar subqueries."""
    first_month = parse_month(F.min("month"))
    last_month = parse_month(F.max("month"))
    return inventory.agg(first_month).scalar(), inventory.agg(last_month).scalar()


def monthly_units_sold(raw_sales: DataFrame) -> DataFrame:
    """Sum units sold per product and month.

    As in the ledger, duplicate lines are included and invalid quantities count as 0.
    """
    month = month_label(col("month_no")).alias("month")
    return _units_sold(raw_sales).select("product_id", month, "sold")


def roll_stock_forward(movements: DataFrame) -> DataFrame:
    """Build ledger rows from consecutive months of ``procured`` and ``sold``.

    Only the first month's ``opening_stock`` is used. Stock is floored at 0 and shortfalls are not
    carried forward. This recurrence needs no iteration: stock equals the unfloored running balance
    minus its running minimum, whenever that minimum is negative.
    """
    window = Window.partitionBy("product_id").orderBy("month_no")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    initial_stock = zeroifnull(first("opening_stock").over(running_window))
    change = col("change")
    balance, zero = col("balance"), lit(0)
    stock_columns = {
        "opening_stock": balance
        - change
        - least(F.min(balance).over(preceding_window), zero),
        "closing_stock": balance - least(F.min(balance).over(running_window), zero),
    }
    return (
        movements.fillna(0, ["procured", "sold"])
        .withColumn("change", col("procured") - col("sold"))
        .withColumn("balance", initial_stock + F.sum(change).over(running_window))
        .withColumns({**stock_columns, "month": month_label(col("month_no"))})
        .select(*INVENTORY.names)
    )


def inventory_rollforward(
    inventory: DataFrame, raw_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Rebuild the ledger from initial opening stock, procurement and raw sales.

    Only products in the product master are included. Each runs from its first inventory month to
    the last month in the inventory data, with gaps filled. The statement's reported sales, closing
    stock and later opening stock are ignored.
    """
    statement = with_month_number(inventory)
    _, last_month = inventory_month_range(inventory)
    month_no = col("month_no")
    measures = ("opening_stock", "procured", "reorder_level")
    reported = statement.select(
        *_PRODUCT_MONTH, *measures, month_no.alias("stated_month")
    )
    movements = (
        union_by_name([reported, _units_sold(raw_sales)])
        .repartition("product_id")
        .groupBy(*_PRODUCT_MONTH)
        .agg(*[F.max(name).alias(name) for name in (*measures, "sold", "stated_month")])
        .join(products.select("product_id"), "product_id")
        .withColumn(
            "first", F.min("stated_month").over(Window.partitionBy("product_id"))
        )
        .filter(month_no.between(col("first"), last_month))
    )
    return roll_stock_forward(fill_gaps(movements, ["product_id"], last=last_month))


def build_open_month_ledger(
    inventory: DataFrame,
    receipts: DataFrame,
    clean_feed: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Build ledger rows for the months after the last stock count, through the last delivery month.

    The rows cover the products in that count, starting from its closing stock and reorder level.
    Goods receipts are deduplicated.
    """
    statement = with_month_number(inventory)
    _, last_count_month = inventory_month_range(inventory)
    month_no = col("month_no")
    end_month = col("through")
    open_months = (
        statement.filter(month_no == last_count_month)
        .withColumn(
            "through", deliveries.agg(month_number(F.max("received_at"))).scalar()
        )
        .filter(month_no < end_month)
        .select(
            "product_id",
            explode(sequence(month_no + 1, end_month)).alias("month_no"),
            col("closing_stock").alias("opening_stock"),
            "reorder_level",
        )
    )
    procured = (
        receipts.distinct()
        .groupBy("product_id", month_number(col("received_at")).alias("month_no"))
        .agg(F.sum("quantity").alias("procured"))
    )
    movements = open_months.join(procured, _PRODUCT_MONTH, "left")
    return roll_stock_forward(
        movements.join(_units_sold(clean_feed), _PRODUCT_MONTH, "left")
    )


def inventory_ledger_audit(inventory: DataFrame) -> DataFrame:
    """Return one row per failed check on the warehouse statement, with its size as ``difference``.

    ``null_value``: measures are null. ``balance``: closing stock does not match the month's
    movements. ``carry_over``: opening stock differs from the previous month's closing stock.
    ``gap``: months are missing before this one. A check is skipped if a value it needs is null.
    """
    window = Window.partitionBy("product_id").orderBy("month_no")
    opening = col("opening_stock")
    closing = col("closing_stock")
    balance = opening + col("procured") - col("sold")
    missing_months = col("month_no") - lag("month_no").over(window) - 1
    differences = {
        "null_value": sum(col(name).isNull().cast("bigint") for name in STOCK_MEASURES),
        "balance": closing - when(balance < 0, 0).otherwise(balance),
        "carry_over": when(missing_months == 0, opening - lag(closing).over(window)),
        "gap": missing_months.cast("bigint"),
    }
    return (
        with_month_number(inventory)
        .withColumns(differences)
        .unpivot(["product_id", "month"], list(differences), "issue", "difference")
        .filter(col("difference") != 0)
    )


def inventory_sales_reconciliation(
    inventory: DataFrame, clean_sales: DataFrame
) -> DataFrame:
    """Reconcile units dispatched with units sold per product over the inventory's month range."""
    statement = with_month_number(inventory)
    dispatched = statement.select(*_PRODUCT_MONTH, col("sold").alias("dispatched"))
    sold = _units_sold(clean_sales).filter(
        col("month_no").between(*inventory_month_range(inventory))
    )
    ledger_units = col("ledger_units")
    sales_units = col("sales_units")
    return (
        union_by_name([dispatched, sold])
        .repartition("product_id")
        .groupBy(*_PRODUCT_MONTH)
        .agg(
            sum_or_zero("dispatched").alias("ledger_units"),
            sum_or_zero("sold").alias("sales_units"),
        )
        .groupBy("product_id")
        .agg(
            F.sum(ledger_units).alias("ledger_units"),
            F.sum(sales_units).alias("sales_units"),
            F.sum(ledger_units - sales_units).alias("difference"),
            count_if(ledger_units != sales_units).alias("months_differing"),
        )
    )


def _units_sold(lines: DataFrame) -> DataFrame:
    return (
        dated_lines(lines)
        .filter(col("product_id").isNotNull())
        .groupBy(*_PRODUCT_MONTH)
        .agg(F.sum(clip_to_non_negative(col("quantity"))).alias("sold"))
    )
