"""Export the rebuilt stock ledger and run the month-end close on the ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.operators.cleaning import clean_sales
from tallyard.operators.ledger import inventory_rollforward, build_open_month_ledger
from tallyard.plans.reuse import cached
from tallyard.sources.formats import LOSSLESS_CSV
from tallyard.sources.schemas import INVENTORY
from tallyard.sources.tables import StoredTable, batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse


def export_rolled_ledger(
    warehouse: Warehouse,
    inventory_df: DataFrame,
    raw_df: DataFrame,
    products_df: DataFrame,
) -> DataFrame:
    """Rebuild the ledger from raw sales, overwrite the ``rolled_ledger`` CSV and return it."""
    ledger_df = inventory_rollforward(inventory_df, raw_df, products_df)
    return warehouse.store("rolled_ledger", ledger_df, LOSSLESS_CSV)


def get_stock_ledger_table(warehouse: Warehouse) -> StoredTable:
    """Return the ledger table (the statement plus later closed months), partitioned by month."""
    return warehouse.table("stock_ledger", INVENTORY, partition_by=col("month"))


def initialize_from_statement(
    warehouse: Warehouse, inventory_df: DataFrame, statement_id: str
) -> None:
    """Reset the ledger to an inventory statement, unless already based on ``statement_id``."""
    get_stock_ledger_table(warehouse).replace(
        inventory_df, batch_from_fingerprints(statement_id)
    )


def close_months(
    warehouse: Warehouse,
    inventory_df: DataFrame,
    receipts_df: DataFrame,
    feed_df: DataFrame,
) -> DataFrame:
    """Upsert the months after the ``inventory_df`` statement into the ledger and return them.

    These months are always recomputed from the statement's last stock count, so a rerun overwrites
    them and picks up late-arriving lines. Earlier partitions are not rewritten.
    """
    ledger = get_stock_ledger_table(warehouse)
    with cached(
        build_open_month_ledger(
            inventory_df, receipts_df, clean_sales(feed_df), feed_df
        )
    ) as df:
        months = ledger.partitions_of(df)
        ledger.merge(df, ["product_id", "month"], partitions=months)
    return ledger.read(months)
