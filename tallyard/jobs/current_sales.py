"""Incrementally update clean sales between exports by merging feed batches or applying corrections.

Each job has its own table, partitioned by month of sale. Duplicate rows have the same date, so a
batch is deduplicated only against the months it contains, and a correction rewrites only the
affected partitions. For all sources in one table, see :mod:`tallyard.jobs.consolidation`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from tallyard.functions.dates import month_label_from_string, month_number
from tallyard.operators.cleaning import (
    clean_sales,
    get_latest_corrections,
    replacement_lines,
    find_new_lines,
)
from tallyard.plans.joins import lookup_join
from tallyard.plans.reuse import cached
from tallyard.sources.schemas import (
    BOOLEAN,
    LOCAL_TIME,
    SALE_COLUMNS,
    SALE_TYPES,
    TEXT,
    schema_of,
)
from tallyard.sources.tables import (
    MAX_LIVE_FOLDERS,
    Batch,
    StoredTable,
    batch_from_fingerprints,
    empty_dataframe,
)
from tallyard.sources.warehouse import Warehouse

# Values of the ``origin`` column, which records the source of each row.
ORIGIN_EXPORT = "export"
ORIGIN_FEED = "feed"

_CORRECTIONS = "corrections"
_RESOLVED_CORRECTIONS_SCHEMA = schema_of(correction_type=TEXT, **SALE_TYPES)
_KEY_COLUMNS = ["transaction_id"]


def get_current_sales_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of export and feed sales: the ten sale columns plus ``origin``."""
    return _get_month_partitioned_table(warehouse, "sales_current", origin=TEXT)


def get_corrected_sales_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of corrected export sales: the ten sale columns plus ``corrected``."""
    return _get_month_partitioned_table(warehouse, "sales_corrected", corrected=BOOLEAN)


def initialize_from_export(
    warehouse: Warehouse, raw_df: DataFrame, export_id: str
) -> None:
    """Rebuild ``sales_current`` from the export, unless it was already built from ``export_id``."""
    sales = clean_sales(raw_df).withColumn("origin", lit(ORIGIN_EXPORT))
    get_current_sales_table(warehouse).replace(
        sales, batch_from_fingerprints(export_id)
    )


def merge_batch(warehouse: Warehouse, batch_df: DataFrame, batch: Batch) -> None:
    """Append a batch's new, clean rows and mark the batch as applied in the same commit."""
    table = get_current_sales_table(warehouse)
    if not table.has_applied(batch):
        existing_df = table.read(table.partitions_of(batch_df))
        table.append(
            find_new_lines(batch_df, existing_df).withColumn(
                "origin", lit(ORIGIN_FEED)
            ),
            batch,
        )
        table.compact(MAX_LIVE_FOLDERS)


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge the feed in one batch per arrival month, skipping batches already applied.

    The batch id includes a checksum of its rows, so a month is merged again if any row changes.
    """
    received_at = col("received_at")
    checksum_expr = F.sum(
        xxhash64(to_json(struct(*SALE_COLUMNS))).cast("decimal(20,0)")
    )
    month_stats = feed.groupBy(month_number(received_at)).agg(
        F.min(received_at).cast("string"),
        F.max(received_at).cast("string"),
        checksum_expr,
    )
    for _, min_ts, max_ts, checksum in sorted(month_stats.collect()):
        in_month = received_at.between(
            lit(min_ts).cast(LOCAL_TIME), lit(max_ts).cast(LOCAL_TIME)
        )
        merge_batch(
            warehouse,
            feed.filter(in_month),
            Batch(f"{ORIGIN_FEED} {min_ts[:7]} {checksum}"),
        )


def apply_corrections(
    warehouse: Warehouse, raw_df: DataFrame, export_id: str, corrections: DataFrame
) -> None:
    """Sync ``sales_corrected`` with all corrections issued since the export.

    The table is rebuilt if ``export_id`` has changed. Otherwise only transactions whose latest
    correction is new, changed or withdrawn are merged. The merge is skipped if there are none.
    """
    table = get_corrected_sales_table(warehouse)
    table.replace(
        clean_sales(raw_df).withColumn("corrected", lit(False)),
        batch_from_fingerprints(export_id),
    )

    # Alternate between two snapshots so the applied one survives a failure before the merge.
    version = table.last_applied(_CORRECTIONS)
    snapshots = [
        warehouse.table(f"applied_corrections/{slot}", _RESOLVED_CORRECTIONS_SCHEMA)
        for slot in range(2)
    ]
    applied = snapshots[version % 2]
    pending = snapshots[(version + 1) % 2]
    pending.replace(get_latest_corrections(corrections))
    current_df = pending.read()
    previous_df = (
        applied.read()
        if version >= 0
        else empty_dataframe(table.spark, _RESOLVED_CORRECTIONS_SCHEMA)
    )

    withdrawn_ids = previous_df.join(current_df, _KEY_COLUMNS, "anti").select(
        _KEY_COLUMNS
    )
    with cached(
        lookup_join(current_df, previous_df, _RESOLVED_CORRECTIONS_SCHEMA.names, "anti")
    ) as changed_df:
        upserts = replacement_lines(changed_df).withColumn("corrected", lit(True))
        if not withdrawn_ids.isEmpty():
            restored_df = clean_sales(
                lookup_join(raw_df, withdrawn_ids, _KEY_COLUMNS, "semi")
            )
            upserts = upserts.unionByName(
                restored_df.withColumn("corrected", lit(False))
            )
        elif changed_df.isEmpty():
            return
        stale_ids = changed_df.select(_KEY_COLUMNS).union(withdrawn_ids)
        table.merge(
            upserts,
            _KEY_COLUMNS,
            remove=stale_ids,
            batch=Batch(_CORRECTIONS, version + 1),
        )


def _get_month_partitioned_table(
    warehouse: Warehouse, name: str, **extra_columns
) -> StoredTable:
    schema = schema_of(**SALE_TYPES, **extra_columns)
    return warehouse.table(
        name, schema, partition_by=month_label_from_string(col("date"))
    )
