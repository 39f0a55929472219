"""Data points for the standard charts, in long format for plotting and BI tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number

from tallyard.plans.joins import union_by_name

# Chart axes show revenue in lakhs.
LAKH = 100_000


def chart_points(
    trend: DataFrame, categories: DataFrame, segments: DataFrame
) -> DataFrame:
    """Unpivot three aggregated reports into one row per ``chart``, ``series`` and point.

    ``point_no`` is the plotting order. Categories sort by ascending revenue, so the largest
    horizontal bar is on top. There is one point per month, category or customer type, regardless
    of sales volume.
    """
    trend_series = {"revenue": "Actual Revenue", "moving_avg_3m": "3-Month Moving Avg"}
    category_order = [asc("total_revenue"), asc("category")]
    segment_order = [desc("revenue"), asc("customer_type")]
    return union_by_name(
        [
            _build_chart_points(
                "Monthly Revenue Trend", trend, [asc("month")], trend_series
            ),
            _build_chart_points(
                "Revenue by Category",
                categories,
                category_order,
                {"total_revenue": "Revenue"},
            ),
            _build_chart_points(
                "Revenue by Customer Segment",
                segments,
                segment_order,
                {"revenue": "Revenue"},
            ),
        ]
    )


def _build_chart_points(
    title: str, report: DataFrame, order: Sequence[Column], series: Mapping[str, str]
) -> DataFrame:
    numbered = report.select(
        row_number().over(Window.orderBy(*order)).cast("bigint").alias("point_no"),
        report[0].alias("label"),
        *[col(column).alias(name) for column, name in series.items()],
    )
    points = numbered.unpivot(
        ["point_no", "label"], list(series.values()), "series", "amount"
    )
    return points.select(
        lit(title).alias("chart"),
        "series",
        "point_no",
        "label",
        "amount",
        (col("amount") / LAKH).alias("lakhs"),
    )
