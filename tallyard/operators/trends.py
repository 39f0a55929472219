"""Revenue time series: moving averages, trend lines, growth and seasonality.

All windows run over monthly or daily aggregates rather than sales lines, so their size is bounded
by the date range regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    lag,
    lit,
    row_number,
    unix_date,
    when,
)

from tallyard.functions.dates import (
    month_label,
    month_of_year,
    month_start,
    parse_month,
    season,
)
from tallyard.functions.money import (
    safe_divide,
    rounded_ratio,
    round_to_units,
    to_currency_units,
    sum_or_zero,
    wide_sum_or_zero,
)
from tallyard.functions.regression import LinearFit
from tallyard.operators.lines import dated_lines, sales_period_range, join_customers
from tallyard.plans.series import fill_gaps


def trailing_sum(value_column: str, num_rows: int, window: WindowSpec) -> Column:
    """Sum the last ``num_rows`` rows, including the current row; null until the frame is full."""
    frame = window.rowsBetween(1 - num_rows, Window.currentRow)
    return when(row_number().over(window) >= num_rows, F.sum(value_column).over(frame))


def with_trend(
    series: DataFrame, keys: Sequence[str] = (), value_column: str = "revenue"
) -> DataFrame:
    """Add ``moving_avg_3m`` and ``trend_line`` to integer-valued monthly series.

    Both use row position, not calendar distance: missing months are skipped, not treated as 0.
    """
    window = Window.partitionBy(*keys).orderBy("month_no")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("position")
    fit = LinearFit(
        length=count("*").over(unbounded_window),
        sum_y=F.sum(value_column).over(unbounded_window),
        sum_xy=F.sum(position * col(value_column)).over(unbounded_window),
    )
    return (
        series.withColumn("position", row_number().over(window) - 1)
        .withColumn(
            "moving_avg_3m", safe_divide(trailing_sum(value_column, 3, window), lit(3))
        )
        .withColumn("trend_line", fit.at(position))
        .drop("position")
    )


def revenue_series(monthly_report: DataFrame) -> DataFrame:
    """Convert the monthly revenue report to a series, dropping rows with null month or revenue."""
    return monthly_report.dropna(subset=["month", "revenue"]).select(
        parse_month(col("month")).alias("month_no"),
        col("revenue").cast("decimal(28,0)"),
    )


def monthly_trend_with_ma(monthly_report: DataFrame) -> DataFrame:
    """Return monthly revenue with its three-month moving average and least-squares trend line."""
    month_no = col("month_no")
    trend = with_trend(revenue_series(monthly_report)).select(
        month_label(month_no).alias("month"),
        col("revenue").cast("double"),
        month_start(month_no).alias("month_dt"),
        "moving_avg_3m",
        "trend_line",
    )
    return trend.orderBy("month")


def seasonal_profile(monthly_report: DataFrame) -> DataFrame:
    """Return the month count and mean monthly revenue, rounded to the cent, per trading season."""
    per_season = (
        revenue_series(monthly_report)
        .groupBy(season(col("month_no")).alias("season"))
        .agg(count("*").alias("months"), F.sum("revenue").alias("revenue"))
    )
    avg_revenue = rounded_ratio(col("revenue"), col("months"), places=2)
    return per_season.select(
        "season", "months", avg_revenue.alias("avg_monthly_revenue")
    )


def product_trend_with_ma(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return rounded monthly revenue, moving average and trend line for each known product."""
    series = (
        dated_lines(clean_sales)
        .filter(col("net_revenue").isNotNull())
        .groupBy("product_id", "month_no")
        .agg(round_to_units(F.sum("revenue_cents")).alias("revenue"))
        .join(products.select("product_id"), "product_id")
    )
    return with_trend(series, ["product_id"]).select(
        "product_id",
        month_label(col("month_no")).alias("month"),
        col("revenue").cast("double"),
        "moving_avg_3m",
        "trend_line",
    )


def category_series(dated_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly revenue per category over the full sales period, filling gaps with 0."""
    first_month, last_month = sales_period_range(dated_sales)
    sparse_series = (
        dated_sales.groupBy("product_id", "month_no")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .join(products, "product_id")
        .groupBy("category", "month_no")
        .agg(wide_sum_or_zero("revenue_cents").alias("revenue_cents"))
    )
    return fill_gaps(
        sparse_series,
        ["category"],
        first=first_month,
        last=last_month,
        zero=["revenue_cents"],
    )


def category_growth(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per category.

    A ratio is null if the comparison month is missing or its revenue is not positive.
    """
    window = Window.partitionBy("category").orderBy("month_no")

    def growth_ratio(lag_months: int) -> Column:
        prior_revenue = lag("revenue_cents", lag_months).over(window)
        return when(prior_revenue > 0, safe_divide(col("revenue_cents"), prior_revenue))

    series = category_series(dated_lines(clean_sales), products)
    return series.withColumns(
        {"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)}
    ).select(
        "category",
        month_label(col("month_no")).alias("month"),
        to_currency_units("revenue_cents").alias("revenue"),
        "month_ratio",
        "year_ratio",
    )


def category_seasonal_index(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the seasonal index per category and calendar month, where 1 is average.

    Each month is divided by a centred 2x12 moving average: 13 months with both ends at half
    weight. This weights every calendar month equally and removes a linear trend.
    """
    window = Window.partitionBy("category").orderBy("month_no")
    window_13m = window.rowsBetween(-6, 6)
    window_11m = window.rowsBetween(-5, 5)
    revenue = col("revenue_cents")
    weighted_sum = F.sum(revenue).over(window_13m) + F.sum(revenue).over(window_11m)
    return (
        category_series(dated_lines(clean_sales), products)
        .withColumn(
            "twice_the_year", when(count("*").over(window_13m) == 13, weighted_sum)
        )
        .filter(col("twice_the_year") > 0)
        .groupBy("category", month_of_year(col("month_no")).alias("month_of_year"))
        .agg(
            count("*").alias("year_count"),
            avg(safe_divide(24 * revenue, col("twice_the_year"))).alias(
                "seasonal_index"
            ),
        )
    )


def daily_city_moving_average(
    clean_sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return gap-filled daily revenue per city with trailing 7-day and 28-day moving averages."""
    dated_sales = dated_lines(clean_sales)
    first_day, last_day = sales_period_range(dated_sales, step=unix_date)
    sparse_series = (
        join_customers(dated_sales, customers, "city")
        .groupBy("city", unix_date("sale_day").alias("day_no"))
        .agg(sum_or_zero("revenue_cents").alias("cents"))
    )
    daily = fill_gaps(
        sparse_series,
        ["city"],
        first=first_day,
        last=last_day,
        zero=["cents"],
        step="day_no",
    )
    window = Window.partitionBy("city").orderBy("day_no")
    moving_averages = [
        (to_currency_units(trailing_sum("cents", days, window)) / days).alias(
            f"moving_avg_{days}d"
        )
        for days in (7, 28)
    ]
    return daily.select(
        "city",
        date_from_unix_date("day_no").alias("sale_day"),
        to_currency_units("cents").alias("revenue"),
        *moving_averages,
    )
