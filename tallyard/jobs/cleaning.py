"""Jobs that write the clean, rejected and repaired sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyard.operators import recovery
from tallyard.operators.cleaning import clean_sales, sales_rejects
from tallyard.plans.reuse import cached
from tallyard.sources.tables import batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse


def write_clean_sales(
    warehouse: Warehouse, raw_df: DataFrame, export_id: str | None = None
) -> DataFrame:
    """Overwrite the ``sales_clean`` table and return its rows.

    Deduplication shuffles the whole export. Materializing it once means each report only scans a
    few columns. ``export_id``, the fingerprint of ``raw_df``, is recorded with the table so the
    same export is not reprocessed and queries can check whether the table is up to date.
    """
    table = warehouse.sales_clean
    table.replace(clean_sales(raw_df), batch_from_fingerprints(export_id))
    return table.read()


def quarantine_rejects(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite ``sales_rejects`` with the rows rejected during cleaning, and return them."""
    return warehouse.store("sales_rejects", sales_rejects(raw_df))


def write_repaired_sales(
    warehouse: Warehouse, raw_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Overwrite and return ``sales_repaired``. The raw and clean tables are not modified.

    Changes are recorded in ``repair_log`` and unrepairable rows in ``beyond_repair``. Duplicate
    rows are recorded once. The export is scanned once, and before and after versions are kept
    only for invalid rows.
    """
    with (
        cached(recovery.deduplicate_raw_rows(raw_df)) as deduplicated_df,
        cached(recovery.repair_lines(raw_df, products, customers)) as repairs,
    ):
        warehouse.store("repair_log", recovery.repair_log(repairs))
        warehouse.store("beyond_repair", recovery.beyond_repair(repairs))
        return warehouse.store(
            "sales_repaired", recovery.repaired_sales(repairs, deduplicated_df)
        )
