"""Periodic analysis job: builds the clean table and eight CSV reports from four CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyard.functions.money import sum_or_zero
from tallyard.jobs.cleaning import write_clean_sales
from tallyard.jobs.loading import load_source_tables
from tallyard.operators import reports
from tallyard.operators.forecasts import revenue_forecast
from tallyard.operators.quality import data_quality_counts, flagged_transactions
from tallyard.operators.stock import at_risk_inventory
from tallyard.operators.trends import monthly_trend_with_ma
from tallyard.plans.concurrency import run_concurrently
from tallyard.plans.joins import union_by_name
from tallyard.plans.reuse import cached
from tallyard.sources.dataset import Dataset
from tallyard.sources.tables import Batch, batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The column to sum for each report's control total.
CONTROL_TOTAL_COLUMNS = {
    "revenue_by_category": "total_revenue",
    "monthly_revenue_trend": "revenue",
    "top_ten_products": "revenue",
    "customer_segment": "revenue",
    "at_risk_inventory": "closing_stock",
    "city_performance": "revenue",
    "monthly_trend_with_ma": "revenue",
    "revenue_forecast_next3": "forecast_revenue",
}


def run_analysis(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the exports in ``input_dir``, validate and clean the sales, and write all reports.

    ``output_dir`` is used as the warehouse. Each table and report is replaced atomically, so an
    interrupted job is safe to rerun. Returns the result of :func:`compute_report_totals`.
    """
    warehouse = Warehouse(spark, output_dir)
    load_source_tables(warehouse, input_dir)
    data = Dataset(spark, output_dir)
    # The quality counts and the city report share one aggregation of the export by transaction id.
    with cached(flagged_transactions(data["sales_raw"])) as flagged_df:
        sales_step = partial(
            report_sales, repeated_ids=flagged_df.filter("occurrences > 1")
        )
        steps = [report_quality, sales_step, report_stock]
        run_concurrently(spark, lambda step: step(warehouse, data), steps)
    return compute_report_totals(warehouse)


def report_quality(warehouse: Warehouse, data: Dataset) -> None:
    """Write and log the counts of invalid quantities, missing discounts and duplicate ids."""
    counts = warehouse.store(
        "data_quality_counts", data_quality_counts(data["sales_raw"])
    )
    log.info("Raw sales before cleaning: %s", counts.first().asDict())


def report_sales(
    warehouse: Warehouse, data: Dataset, repeated_ids: DataFrame | None = None
) -> None:
    """Refresh the clean table, its five downstream reports, the trend and the forecast.

    Outputs already built from the current files in ``data`` are skipped. Passing the export's
    duplicate ids as ``repeated_ids`` saves two scans and a shuffle of the clean rows.
    """
    fingerprints = run_concurrently(
        data.spark, data.fingerprint, ["sales_raw", "products", "customers"]
    )
    clean = write_clean_sales(warehouse, data["sales_raw"], export_id=fingerprints[0])
    products = data["products"]
    customers = data["customers"]
    with (
        _prepare_report_inputs(clean, repeated_ids) as (
            product_input,
            month_input,
            segment_input,
            city_input,
        ),
        cached(reports.product_totals(product_input)) as product_totals,
    ):
        category_totals = reports.category_totals(product_totals, products)
        sales_reports = {
            "revenue_by_category": reports.category_report(category_totals),
            "monthly_revenue_trend": reports.monthly_revenue_trend(month_input),
            "top_ten_products": reports.product_ranking(
                product_totals, products, limit=10
            ),
            "customer_segment": reports.customer_segment(segment_input, customers),
            "city_performance": reports.city_performance(city_input, customers),
        }
        write_reports(warehouse, sales_reports, batch_from_fingerprints(*fingerprints))

    monthly_revenue = warehouse.report("monthly_revenue_trend").read()
    trend_reports = {
        "monthly_trend_with_ma": monthly_trend_with_ma(monthly_revenue),
        "revenue_forecast_next3": revenue_forecast(monthly_revenue, horizon=3),
    }
    write_reports(warehouse, trend_reports, batch_from_fingerprints(*fingerprints))


def report_stock(warehouse: Warehouse, data: Dataset) -> None:
    """Overwrite the report of products below their reorder level."""
    at_risk_df = at_risk_inventory(data["inventory"], data["products"])
    write_reports(warehouse, {"at_risk_inventory": at_risk_df})


def write_reports(
    warehouse: Warehouse,
    report_dfs: Mapping[str, DataFrame],
    batch: Batch | None = None,
) -> None:
    """Write reports as CSV, preserving row order. Large reports span consecutive files."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.report(name).replace(report_dfs[name], batch),
        report_dfs,
    )


def compute_report_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each report's row count and control total from its output files."""
    return union_by_name(
        warehouse.report(name)
        .read()
        .agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_or_zero(col(column).cast("decimal(28,0)"))
            .cast("double")
            .alias("total"),
        )
        for name, column in CONTROL_TOTAL_COLUMNS.items()
    )


@contextmanager
def _prepare_report_inputs(
    clean: DataFrame, repeated_ids: DataFrame | None
) -> Iterator[list[DataFrame]]:
    """Yield the inputs for the product, month, segment and city reports.

    Uses shared subtotals if ``repeated_ids`` is given, and the clean rows otherwise. Computing the
    duplicate ids just for this would cost more than the pre-aggregation saves.
    """
    if repeated_ids is None:
        yield [clean] * 4
        return
    with cached(reports.subtotals(clean)) as subtotals:
        subtotals_by = partial(reports.subtotals_per, subtotals)
        city_input = reports.split_out_duplicate_ids(
            subtotals_by("customer_id"), clean, repeated_ids
        )
        yield [
            subtotals_by("product_id"),
            subtotals_by("date"),
            subtotals_by("customer_id"),
            city_input,
        ]
