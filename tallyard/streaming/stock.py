"""Streaming low-stock alerts between inventory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from tallyard.functions.dates import month_number, parse_month
from tallyard.functions.missing import clip_to_non_negative
from tallyard.functions.money import sum_or_zero
from tallyard.operators.cleaning import filter_valid_lines
from tallyard.operators.lines import dated_lines
from tallyard.operators.stock import filter_recent_months
from tallyard.plans.joins import fits_broadcast, union_by_name
from tallyard.plans.reuse import cached
from tallyard.sources.schemas import BIGINT, SALE_COLUMNS, TEXT, schema_of
from tallyard.sources.tables import Batch
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import append_batch, deduplicate_stream, sum_by


def start_stock_alerts_stream(
    runner: StreamRunner,
    feed: DataFrame,
    receipts: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
) -> LiveView:
    """Maintain alerts for catalog products below their reorder level as sales and receipts arrive.

    Stock is the latest inventory snapshot plus receipts minus sales dated after that month, floored
    at 0. Movements are stored by month, so a new snapshot takes effect on the next job start, which
    re-evaluates every product. Each batch re-evaluates only the products it has movements for.
    """
    movement_fields = {"product_id": TEXT, "received": BIGINT, "sold": BIGINT}
    warehouse = runner.warehouse
    month_no = col("month_no")
    movements_table = warehouse.table(
        "live/stock_movements", schema_of(**movement_fields, month_no=BIGINT)
    )
    alerts_table = warehouse.table(
        "live/stock_alerts",
        schema_of(**movement_fields, stock=BIGINT, reorder_level=BIGINT),
    )
    latest_inventory = filter_recent_months(inventory, 1).select(
        "product_id", "closing_stock", "reorder_level"
    )
    snapshot = warehouse.store(
        "live/stock_count",
        latest_inventory.dropna().join(products, "product_id", "semi"),
    )
    snapshot_month = inventory.agg(parse_month(F.max("month"))).first()[0]

    def find_low_stock(stock_counts: DataFrame, movements: DataFrame) -> DataFrame:
        recent_movements = movements.filter(month_no > snapshot_month).select(
            *movement_fields
        )
        positions = stock_counts.join(
            recent_movements.transform(sum_by("product_id")), "product_id", "left"
        )
        stock = clip_to_non_negative(
            col("closing_stock") + col("received") - col("sold")
        )
        return (
            positions.fillna(0)
            .withColumn("stock", stock)
            .filter("stock < reorder_level")
        )

    def process_batch(events: DataFrame, batch: Batch) -> None:
        is_receipt = col("receipt_id").isNotNull()
        quantity = col("quantity")
        batch_totals = events.groupBy("product_id", month_no).agg(
            sum_or_zero(when(is_receipt, quantity)).alias("received"),
            sum_or_zero(when(~is_receipt, quantity)).alias("sold"),
        )
        with cached(batch_totals):
            append_batch(
                movements_table, batch_totals, batch, sum_by("product_id", "month_no")
            )
            product_ids = batch_totals.select("product_id")
            hinted_ids = (
                broadcast(product_ids) if fits_broadcast(product_ids) else product_ids
            )
            affected = [
                df.join(hinted_ids, "product_id", "semi")
                for df in (snapshot, movements_table.read())
            ]
            alerts_table.merge(
                find_low_stock(*affected), ["product_id"], remove=product_ids
            )

    alerts_table.replace(find_low_stock(snapshot, movements_table.read()))
    sales = dated_lines(filter_valid_lines(feed)).select(*SALE_COLUMNS, month_no)
    dated_receipts = receipts.withColumn("month_no", month_number(col("received_at")))
    runner.each_batch(
        "stock_alerts",
        deduplicate_stream(union_by_name([sales, dated_receipts])),
        process_batch,
    )
    return LiveView(alerts_table)
