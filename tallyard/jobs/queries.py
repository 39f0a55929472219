"""Entry points that run each batch job on a directory of input tables.

Jobs write their tables to ``warehouse_dir``, which defaults to a new, empty directory under
``spark.checkpoint.dir``. A table derived from an export is reinitialized when the export changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs import (
    analysis,
    cleaning,
    consolidation,
    current_sales,
    dashboard,
    ledger,
    loading,
    pricing,
    publishing,
    restatement,
    sql_script,
)
from tallyard.jobs.sql_script import SqlScript
from tallyard.operators import estimates
from tallyard.sources.dataset import Dataset
from tallyard.sources.tables import batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse


def sales_clean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned export as the canonical sales table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return cleaning.write_clean_sales(
        warehouse, data["sales_raw"], data.fingerprint("sales_raw")
    )


def sales_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected during cleaning, with their rejection reasons."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return cleaning.quarantine_rejects(warehouse, data["sales_raw"])


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse depot export lines into typed rows and quarantine the invalid ones."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return loading.ingest_depot_lines(warehouse, data["sales_csv_lines"])


def sql_script_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the built-in business questions SQL script against the source tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    with sql_script.source_database(data, warehouse) as database:
        return sql_script.extract_headlines(sql_script.run_script(warehouse, database))


def analyst_script_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Run the SQL script at ``path``, or a built-in example, and return one row per result cell."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    script = (
        SqlScript.read(spark, path)
        if path
        else SqlScript.packaged("discount_questions")
    )
    with sql_script.source_database(data, warehouse) as database:
        return sql_script.unpivot_results(
            spark, sql_script.run_script(warehouse, database, script)
        )


def report_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh and publish reports and sheets as single CSV files, and return the report cells."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    output_dir = output_dir or f"{warehouse.folder}/published"
    analysis.report_sales(warehouse, data)
    analysis.report_stock(warehouse, data)
    dashboard.build_dashboard(warehouse)
    dashboard.build_charts(warehouse)
    publishing.publish_reports(warehouse, output_dir)
    return publishing.read_published_cells(spark, output_dir)


def sales_consolidation_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Consolidate corrected sales into one table and aggregate revenue by month and source."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    sales_df = consolidation.consolidate_sales(warehouse, data)
    return consolidation.revenue_by_source(
        sales_df, data["products"], data["product_updates"]
    )


def sales_repair_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair quantities, discounts, IDs and dates, and write the result with a change log."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    master_dfs = data["products"], data["customers"]
    return cleaning.write_repaired_sales(warehouse, data["sales_raw"], *master_dfs)


def dashboard_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales reports, then build the dashboard sheets from those files."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    analysis.report_sales(warehouse, data)
    return dashboard.build_dashboard(warehouse)


def dashboard_charts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sales reports, then build the standard charts' data points from those files."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    analysis.report_sales(warehouse, data)
    return dashboard.build_charts(warehouse)


def sales_clean_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each feed batch into the stored clean sales."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    current_sales.initialize_from_export(
        warehouse, data["sales_raw"], data.fingerprint("sales_raw")
    )
    current_sales.merge_feed(warehouse, data["sales_feed"])
    return current_sales.get_current_sales_table(warehouse).read()


def sales_corrections_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply replacements and voids to the stored clean sales."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    export_args = data["sales_raw"], data.fingerprint("sales_raw")
    current_sales.apply_corrections(warehouse, *export_args, data["sales_corrections"])
    return current_sales.get_corrected_sales_table(warehouse).read()


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate stored revenue for the months that have new lines in the feed."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    restatement.initialize_monthly_revenue(
        warehouse, data["sales_raw"], data.fingerprint("sales_raw")
    )
    return restatement.restate_monthly_revenue(
        warehouse, data["sales_raw"], data["sales_feed"]
    )


def priced_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Price order lines from the product master and export them as sales."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return pricing.export_priced_lines(warehouse, data["order_lines"], data["products"])


def product_master_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all updates into the product master, reinitializing it if either input changed."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    batch = batch_from_fingerprints(
        data.fingerprint("products"), data.fingerprint("product_updates")
    )
    warehouse.source("products").replace(data["products"], batch)
    return pricing.merge_product_updates(warehouse, data["product_updates"])


def inventory_rollforward(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stock ledger from procurement and raw sales, and export it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return ledger.export_rolled_ledger(
        warehouse, data["inventory"], data["sales_raw"], data["products"]
    )


def inventory_month_close(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Close the open months and upsert them into the stock ledger table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    inventory_df = data["inventory"]
    ledger.initialize_from_statement(
        warehouse, inventory_df, data.fingerprint("inventory")
    )
    return ledger.close_months(
        warehouse, inventory_df, data["stock_receipts"], data["sales_feed"]
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per city and month, and estimate distinct counts for each rollup."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    sketches_df = estimates.customer_sketches(data["sales_raw"], data["customers"])
    return estimates.approx_active_customers(
        warehouse.store("customer_sketches", sketches_df)
    )
