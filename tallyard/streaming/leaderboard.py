"""Top products per sliding seven-day window, updated incrementally from the sales feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode

from tallyard.functions.dates import month_label, month_number
from tallyard.functions.money import to_currency_units, sum_or_zero
from tallyard.operators.lines import dated_lines
from tallyard.plans.ordering import top_per_group
from tallyard.plans.reuse import cached
from tallyard.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, schema_of
from tallyard.sources.tables import Batch
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import append_batch, new_clean_lines, sum_by

WINDOW_DAYS = 7

_MEASURES = ("units_sold", "revenue_cents")
_SUM_BY_DAY_AND_PRODUCT = sum_by("sale_day", "product_id")


def start_top_products_stream(
    runner: StreamRunner, feed: DataFrame, products: DataFrame, limit: int = 10
) -> LiveView:
    """Maintain the top ``limit`` catalog products by revenue for the week ending on each day.

    Late data can move any product into the ranking and a refund can remove one, so daily totals
    are stored for all products. Each batch re-ranks only the windows that contain its sale days,
    using only the daily totals that those windows cover.
    """
    sale_day = col("sale_day")
    window_end = col("window_end")
    daily_table = runner.warehouse.table(
        "live/daily_product_sales",
        schema_of(
            sale_day=DATE, product_id=TEXT, units_sold=BIGINT, revenue_cents=BIGINT
        ),
        partition_by=month_label(month_number(sale_day)),
    )
    leaderboard_table = runner.warehouse.table(
        "live/top_products",
        schema_of(
            window_end=DATE,
            revenue_rank=BIGINT,
            product_id=TEXT,
            units_sold=BIGINT,
            revenue=DOUBLE,
        ),
    )

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        dated = dated_lines(lines)
        batch_totals = (
            dated.withColumnRenamed("quantity", "units_sold")
            .groupBy(sale_day, "product_id")
            .agg(*[sum_or_zero(name).alias(name) for name in _MEASURES])
            .join(products.select("product_id"), "product_id")
        )
        append_batch(daily_table, batch_totals, batch, _SUM_BY_DAY_AND_PRODUCT)
        with cached(
            dated.select(_explode_window_days(sale_day).alias("window_end")).distinct()
        ) as windows:
            window_days = windows.select(
                _explode_window_days(window_end - (WINDOW_DAYS - 1)).alias("sale_day")
            )
            stored = daily_table.read(daily_table.partitions_of(window_days))
            daily_totals = stored.join(
                broadcast(window_days), "sale_day", "semi"
            ).transform(_SUM_BY_DAY_AND_PRODUCT)
            top_products = _rank_top_products(daily_totals, windows, limit)
            leaderboard_table.merge(
                top_products, ["window_end"], remove=windows, batch=batch
            )

    runner.each_batch("top_products", new_clean_lines(feed), process_batch)
    return LiveView(leaderboard_table)


def _explode_window_days(first_day: Column) -> Column:
    return explode(array(*[first_day + offset for offset in range(WINDOW_DAYS)]))


def _rank_top_products(
    daily_totals: DataFrame, windows: DataFrame, limit: int
) -> DataFrame:
    window_totals = (
        daily_totals.withColumn("window_end", _explode_window_days(col("sale_day")))
        # Safe to broadcast: at most one row per calendar day.
        .join(broadcast(windows), "window_end")
        .groupBy("window_end", "product_id")
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )
    top_products = top_per_group(
        window_totals,
        ["window_end"],
        [desc("revenue_cents")],
        ["product_id"],
        limit,
        "revenue_rank",
    )
    return top_products.withColumn("revenue", to_currency_units("revenue_cents"))
