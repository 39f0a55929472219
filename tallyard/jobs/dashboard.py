"""Build the dashboard data as one CSV sheet per summary, with display column headers.

Formatting and chart rendering are left to the spreadsheet or BI tool that opens the sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyard.operators.charts import chart_points
from tallyard.operators.cleaning import sales_sample
from tallyard.operators.reports import kpis_from_reports
from tallyard.plans.concurrency import run_concurrently
from tallyard.plans.joins import union_by_name
from tallyard.plans.ordering import with_file_order_row_number
from tallyard.sources.formats import LOSSLESS_CSV
from tallyard.sources.schemas import TEXT
from tallyard.sources.tables import StoredTable
from tallyard.sources.warehouse import Warehouse

KPI_SHEET = "Dashboard"
SAMPLE_SHEET = "Sales_Clean_Sample"
CHART_SHEET = "Chart_Points"

# Display headings for the KPI columns.
KPI_HEADINGS = {
    "total_revenue": "Total Revenue",
    "gross_margin_pct": "Gross Margin %",
    "total_transactions": "Total Transactions",
    "active_customers": "Active Customers",
}

# Sheet name -> report name -> column -> display heading. Reports appear in the order listed.
SUMMARY_SHEETS = {
    "Category_Summary": {
        "revenue_by_category": {
            name: name
            for name in ("category", "total_revenue", "gross_margin", "margin_pct")
        },
    },
    "Monthly_Summary": {
        "monthly_trend_with_ma": {
            "month": "Month",
            "revenue": "Revenue",
            "moving_avg_3m": "3-Month Moving Avg",
        },
        "revenue_forecast_next3": {
            "month": "Month",
            "forecast_revenue": "Forecast Revenue",
        },
    },
    "Customer_Segment": {
        "customer_segment": {
            "customer_type": "Customer Type",
            "num_customers": "Num Customers",
            "revenue": "Revenue",
            "avg_revenue_per_customer": "Avg Revenue / Customer",
        },
    },
    "City_Summary": {
        "city_performance": {
            "city": "City",
            "revenue": "Revenue",
            "transactions": "Transactions",
        },
    },
    "Top10_Products": {
        "top_ten_products": {
            "product_name": "Product Name",
            "category": "Category",
            "units_sold": "Units Sold",
            "revenue": "Revenue",
        },
    },
}
SHEETS = (KPI_SHEET, *SUMMARY_SHEETS, SAMPLE_SHEET, CHART_SHEET)


def build_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the sheets under ``dashboard/`` from an analysis run's reports and clean sales.

    Returns one row per numeric cell of the KPI and summary sheets, with its ``sheet``, ``row_no``,
    column ``heading``, row ``label`` and ``amount``.
    """
    clean_df = _read_required_table(warehouse.sales_clean)
    sheets = {name: _build_summary_sheet(warehouse, name) for name in SUMMARY_SHEETS}
    sheets[SAMPLE_SHEET] = sales_sample(clean_df)
    sheets[KPI_SHEET] = kpis_from_reports(
        _read_required_table(warehouse.report("revenue_by_category")),
        _read_required_table(warehouse.report("customer_segment")),
        clean_df,
    ).withColumnsRenamed(KPI_HEADINGS)

    def write_sheet(name: str) -> DataFrame:
        return warehouse.store(f"dashboard/{name}", sheets[name], LOSSLESS_CSV)

    written = dict(
        zip(sheets, run_concurrently(warehouse.spark, write_sheet, sheets), strict=True)
    )
    kpi_df = written[KPI_SHEET].withColumns({"Row": lit(1), "label": lit(None)})
    cell_dfs = [_unpivot_sheet(KPI_SHEET, kpi_df, "label", list(KPI_HEADINGS.values()))]
    for name, reports in SUMMARY_SHEETS.items():
        for report, headings in reports.items():
            label_col, *value_cols = headings.values()
            section_df = written[name].filter(col("Source") == report)
            cell_dfs.append(_unpivot_sheet(name, section_df, label_col, value_cols))
    return union_by_name(cell_dfs)


def build_charts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the chart points sheet from an analysis run's reports and return it."""
    report_names = ("monthly_trend_with_ma", "revenue_by_category", "customer_segment")
    points_df = chart_points(
        *[_read_required_table(warehouse.report(name)) for name in report_names]
    )
    sorted_df = points_df.orderBy("chart", "series", "point_no")
    return warehouse.store(f"dashboard/{CHART_SHEET}", sorted_df, LOSSLESS_CSV)


def _read_required_table(table: StoredTable) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(
            f"{table.path} has not been written; run the analysis first."
        )
    return table.read()


def _build_summary_sheet(warehouse: Warehouse, sheet_name: str) -> DataFrame:
    """Union a sheet's reports in order, adding a ``Row`` number and the ``Source`` report name."""
    section_dfs, row_offset = [], lit(0)
    for report, headings in SUMMARY_SHEETS[sheet_name].items():
        report_df = _read_required_table(warehouse.report(report))
        section_df = with_file_order_row_number(report_df).select(
            (col("row_no") + row_offset).alias("Row"),
            *[col(column).alias(heading) for column, heading in headings.items()],
            lit(report).alias("Source"),
        )
        section_dfs.append(section_df)
        row_offset += report_df.agg(count("*")).scalar()
    return union_by_name(section_dfs).orderBy("Row")


def _unpivot_sheet(
    sheet_name: str, df: DataFrame, label_col: str, headings: list[str]
) -> DataFrame:
    numeric_cols = [
        col(heading).cast("double").alias(heading)
        for heading in headings
        if df.schema[heading].dataType != TEXT
    ]
    return df.unpivot(["Row", label_col], numeric_cols, "heading", "amount").select(
        lit(sheet_name).alias("sheet"),
        col("Row").cast("bigint").alias("row_no"),
        "heading",
        col(label_col).cast("string").alias("label"),
        "amount",
    )
