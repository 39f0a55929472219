"""Streaming ingestion of depot CSV exports from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, replace, url_decode

from tallyard.functions.money import (
    HIGH_PRECISION_DECIMAL,
    sum_or_zero,
    sum_unbounded_amounts,
)
from tallyard.sources.dataset import DEFAULT_BATCH_BYTES, file_stream_reader
from tallyard.sources.depot_csv import BAD_NUMBER, BAD_SHAPE, OK, parse_depot_lines
from tallyard.sources.schemas import BIGINT, DOUBLE, SALE_TYPES, TEXT, schema_of
from tallyard.sources.tables import Batch, StoredTable
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import append_batch

_LINE_COUNTS = {f"{status}_lines": status for status in (OK, BAD_SHAPE, BAD_NUMBER)}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read the files under ``landing_dir`` recursively as a stream of text lines.

    Each row has ``file_path`` (a URI), ``file_name`` and ``line_text``. LF is the only line
    separator, so Spark can split a large file across tasks. Move files in only once fully written.
    """
    reader = file_stream_reader(spark, batch_bytes)
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        url_decode(encoded_name).alias("file_name"),
        col("value").alias("line_text"),
    )


def depot_sales_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of successfully parsed lines, which are typed but not cleaned."""
    return warehouse.table("live/depot_sales", schema_of(file_name=TEXT, **SALE_TYPES))


def depot_quarantine(warehouse: Warehouse) -> StoredTable:
    """Return the table of rejected lines, with their file name, raw text and rejection reason."""
    schema = schema_of(file_name=TEXT, line_text=TEXT, reason=TEXT)
    return warehouse.table("live/depot_quarantine", schema)


def start_depot_exports_stream(runner: StreamRunner, lines: DataFrame) -> LiveView:
    """Load each file exactly once into :func:`depot_sales_table` and :func:`depot_quarantine`.

    Return a view of the load log: per file, line counts by status and the revenue of valid lines.
    """
    warehouse = runner.warehouse
    count_fields = dict.fromkeys(_LINE_COUNTS, BIGINT)
    schema = schema_of(
        file_name=TEXT, **count_fields, revenue=HIGH_PRECISION_DECIMAL, oversized=DOUBLE
    )
    load_log = warehouse.table("live/depot_load_log", schema)
    sales = depot_sales_table(warehouse)
    quarantine = depot_quarantine(warehouse)
    status, (exact_sum, oversized_sum) = col("status"), sum_unbounded_amounts(
        col("net_revenue")
    )

    def process_batch(parsed: DataFrame, batch: Batch) -> None:
        rejected = parsed.filter(status != OK).withColumnRenamed("status", "reason")
        log_entries = parsed.groupBy("file_name").agg(
            *[
                count_if(status == value).alias(name)
                for name, value in _LINE_COUNTS.items()
            ],
            exact_sum.alias("revenue"),
            oversized_sum.alias("oversized"),
        )
        append_batch(sales, parsed.filter(status == OK), batch)
        append_batch(quarantine, rejected, batch)
        append_batch(load_log, log_entries, batch)

    parsed_stream = parse_depot_lines(lines.select("file_name", "line_text"))
    runner.each_batch("depot_exports", parsed_stream, process_batch)
    # Files with the same name may land in different subdirectories and batches; the view sums them.
    count_sums = [F.sum(name).alias(name) for name in _LINE_COUNTS]
    revenue = (F.sum("revenue").cast("double") + sum_or_zero("oversized")).alias(
        "revenue"
    )
    return LiveView(
        load_log, lambda df: df.groupBy("file_name").agg(*count_sums, revenue)
    )
