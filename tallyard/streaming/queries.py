"""Entry points that run a streaming job on all available input and return its result.

Rerunning with the same ``warehouse_dir`` processes only the files added since the previous run.
If it is omitted, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming import daily, leaderboard, lines, reports, stock
from tallyard.streaming.runner import StreamRunner


def _open_dataset_and_runner(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Dataset, StreamRunner]:
    return Dataset(spark, data_dir), StreamRunner(Warehouse.open(spark, warehouse_dir))


def stream_sales_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the sales feed, storing each line exactly once."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    return lines.start_clean_sales_stream(runner, dataset.stream("sales_feed")).read()


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the latest line for each transaction in the feed."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    return lines.start_latest_transactions_stream(
        runner, dataset.stream("sales_feed")
    ).read()


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return revenue per month of sale."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    return reports.start_monthly_revenue_stream(
        runner, dataset.stream("sales_feed")
    ).read()


def stream_revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return revenue and margin per category."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    feed = dataset.stream("sales_feed")
    return reports.start_revenue_by_category_stream(
        runner, feed, dataset["products"]
    ).read()


def stream_city_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return revenue and distinct transaction and customer counts per city."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    feed = dataset.stream("sales_feed")
    return reports.start_city_performance_stream(
        runner, feed, dataset["customers"]
    ).read()


def stream_daily_close(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return totals per trading day, with late lines reported separately."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    return daily.start_daily_close_stream(runner, dataset.stream("sales_feed")).read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the feed's data quality metrics per day of receipt."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    return daily.start_feed_quality_stream(runner, dataset.stream("sales_feed")).read()


def stream_top_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the top ten products by revenue per sliding seven-day window."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    feed = dataset.stream("sales_feed")
    return leaderboard.start_top_products_stream(
        runner, feed, dataset["products"]
    ).read()


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply sales and receipts to stock and return the products below their reorder level."""
    dataset, runner = _open_dataset_and_runner(spark, data_dir, warehouse_dir)
    feed = dataset.stream("sales_feed")
    receipts = dataset.stream("stock_receipts")
    alerts = stock.start_stock_alerts_stream(
        runner, feed, receipts, dataset["inventory"], dataset["products"]
    )
    return alerts.read()
