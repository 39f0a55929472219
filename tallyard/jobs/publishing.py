"""Publish reports and sheets as single CSV files at stable paths for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType

from tallyard.jobs.dashboard import SHEETS
from tallyard.plans.joins import union_by_name
from tallyard.plans.ordering import with_file_order_row_number, with_running_totals
from tallyard.sources.csv_records import read_records_with_position
from tallyard.sources.folders import Folder
from tallyard.sources.formats import CSV, CSV_EXPORT
from tallyard.sources.schemas import DOUBLE, REPORT_SCHEMAS, TEXT
from tallyard.sources.warehouse import Warehouse

REPORT_FILES = {name: f"{name}.csv" for name in REPORT_SCHEMAS} | {
    "top_ten_products": "top10_products.csv"
}
# The only report that grows with the product catalogue; the others have one row per month or label.
_LARGE_REPORT = "at_risk_inventory"


def publish_reports(warehouse: Warehouse, output_dir: str) -> list[str]:
    """Copy the eight reports and the dashboard sheets to ``output_dir`` and return their paths.

    Each is written as a single file with one header and atomically replaces the previous version,
    so readers never see a partial file, even if the job is interrupted.
    """
    tables = {file: f"reports/{name}" for name, file in REPORT_FILES.items()}
    tables |= {f"{name}.csv": f"dashboard/{name}" for name in SHEETS}
    source_dirs = {file: warehouse.folders(table) for file, table in tables.items()}
    if missing := [tables[file] for file in source_dirs if not source_dirs[file]]:
        raise FileNotFoundError(
            f"{warehouse.folder} lacks {', '.join(missing)}; build them first."
        )
    output = Folder(warehouse.spark, output_dir)
    for file, (source_dir,) in source_dirs.items():
        output.publish_csv(file, Folder(warehouse.spark, source_dir))
    return [f"{output_dir}/{file}" for file in source_dirs]


def read_published_cells(spark: SparkSession, output_dir: str) -> DataFrame:
    """Unpivot published reports to one row per cell, with a ``number_value`` or ``text_value``."""
    return union_by_name(
        _read_report_cells(spark, output_dir, name) for name in REPORT_FILES
    )


def _read_report_cells(
    spark: SparkSession, output_dir: str, report_name: str
) -> DataFrame:
    paths = [f"{output_dir}/{REPORT_FILES[report_name]}"]
    schema = REPORT_SCHEMAS[report_name]
    if report_name == _LARGE_REPORT:
        records_df = read_records_with_position(spark, paths)
        numbered_df = with_running_totals(
            records_df, [col("place")], {"row_no": lit(1)}
        )
        report_df = CSV_EXPORT.parse(numbered_df, schema)
    else:
        report_df = with_file_order_row_number(CSV.read(spark, paths, schema))

    cells = []
    for field in schema:
        values = [col(field.name), lit(None)]
        text, number = (
            reversed(values) if isinstance(field.dataType, NumericType) else values
        )
        cells.append(
            struct(
                lit(field.name).alias("column_name"),
                text.cast(TEXT).alias("text_value"),
                number.cast(DOUBLE).alias("number_value"),
            )
        )
    file_name = lit(REPORT_FILES[report_name]).alias("file_name")
    return report_df.select(file_name, "row_no", inline(array(*cells)))
