"""Load CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StructField

from tallyard.functions.money import (
    to_cents,
    to_currency_units,
    sum_or_zero,
    wide_sum_or_zero,
)
from tallyard.plans.concurrency import run_concurrently
from tallyard.plans.joins import union_by_name
from tallyard.plans.reuse import cached
from tallyard.sources.depot_csv import OK, parse_depot_lines
from tallyard.sources.formats import CSV_EXPORT
from tallyard.sources.schemas import DOUBLE, SALE_COLUMNS, SOURCE_TABLES, TEXT
from tallyard.sources.warehouse import Warehouse


def load_source_tables(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite the four source tables with the CSV exports in ``input_dir``.

    Each export is a file or directory named ``<table>.csv``. Empty strings and NaN become null;
    all other values are stored unchanged.
    """

    def load_table(name: str) -> None:
        table = warehouse.source(name)
        path = f"{input_dir}/{name}.csv"
        table.replace(CSV_EXPORT.read(warehouse.spark, [path], table.schema))

    run_concurrently(warehouse.spark, load_table, SOURCE_TABLES)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each column's row count, null count and total, to reconcile a load with its source.

    For string columns, the total is the sum of the string lengths.
    """
    stats_dfs = []
    for name in SOURCE_TABLES:
        df = warehouse.source(name).read()
        stats_df = df.agg(array(*map(_column_stats, df.schema)).alias("columns"))
        stats_dfs.append(
            stats_df.select(lit(name).alias("table_name"), inline("columns"))
        )
    return union_by_name(stats_dfs)


def ingest_depot_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Write valid depot export lines as typed sales and quarantine the invalid ones.

    ``depot_quarantine`` retains the raw text and rejection reason for follow-up with the depot.
    Returns the status of every line, read back from both tables.
    """
    key_cols = ["file_name", "line_no"]
    with cached(
        parse_depot_lines(lines_df.select(*key_cols, "line_text"))
    ) as parsed_df:
        is_valid = col("status") == OK
        valid_df = warehouse.store(
            "depot_sales", parsed_df.filter(is_valid).select(*key_cols, *SALE_COLUMNS)
        )
        invalid_df = warehouse.store(
            "depot_quarantine",
            parsed_df.filter(~is_valid).select(
                *key_cols, "line_text", col("status").alias("reason")
            ),
        )
    return union_by_name(
        [
            valid_df.select(*key_cols, lit(OK).alias("status"), *SALE_COLUMNS),
            invalid_df.select(*key_cols, col("reason").alias("status")),
        ]
    )


def _column_stats(field: StructField) -> Column:
    column = col(field.name)
    if field.dataType == TEXT:
        total = sum_or_zero(length(column))
    elif field.dataType == DOUBLE:
        total = to_currency_units(wide_sum_or_zero(to_cents(column)))
    else:
        total = wide_sum_or_zero(column)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        total.cast("double").alias("total"),
    )
