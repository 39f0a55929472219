"""Streaming jobs that write sale lines to warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros

from tallyard.operators.cleaning import filter_valid_lines
from tallyard.sources.schemas import (
    BIGINT,
    LOCAL_TIME,
    SALE_COLUMNS,
    SALE_TYPES,
    SALES,
    schema_of,
)
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import append_batch, new_clean_lines, with_batch_time

_VERSION_ORDER_COLUMNS = ("received_at", "delivery_id", *SALE_COLUMNS)


def start_clean_sales_stream(runner: StreamRunner, feed: DataFrame) -> LiveView:
    """Clean the feed as it arrives and append each line to a stored table exactly once."""
    table = runner.warehouse.table("live/sales_clean", SALES)
    runner.each_batch(
        "sales_clean", new_clean_lines(feed), partial(append_batch, table)
    )
    return LiveView(table)


def start_latest_transactions_stream(runner: StreamRunner, feed: DataFrame) -> LiveView:
    """Maintain the most recently received valid line for each transaction id.

    Ties go to the higher delivery id. Versions are compared in streaming state, so a late-arriving
    older line cannot overwrite a newer one. Each batch appends only changed rows. Superseded rows
    are filtered out on read and removed during compaction.
    """
    schema = schema_of(**SALE_TYPES, delivery_id=BIGINT, received_at=LOCAL_TIME)
    table = runner.warehouse.table("live/latest_transactions", schema)
    # Negate the batch time so that max() picks the earliest batch among identical versions.
    tiebreaker = (-unix_micros("batch_time")).alias("earliness")
    updates = (
        with_batch_time(filter_valid_lines(feed))
        .groupBy("transaction_id")
        .agg(
            F.max(struct(*_VERSION_ORDER_COLUMNS, tiebreaker)).alias("latest"),
            F.min(tiebreaker).alias("now"),
        )
        .filter("latest.earliness = now")
        .select("latest.*")
    )
    runner.each_batch(
        "latest_transactions",
        updates,
        partial(append_batch, table, combine=_get_latest_versions),
    )
    return LiveView(
        table,
        lambda versions: _get_latest_versions(versions).select(
            *SALE_COLUMNS, "delivery_id"
        ),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(struct(*_VERSION_ORDER_COLUMNS)).alias("latest")
    return versions.groupBy("transaction_id").agg(latest).select("latest.*")
