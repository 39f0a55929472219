"""Revenue forecasts: overall, by city and by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyard.functions.dates import month_label, season
from tallyard.functions.money import to_currency_units, wide_sum_or_zero
from tallyard.functions.regression import LinearFit
from tallyard.operators.lines import (
    dated_lines,
    sales_period_range,
    join_customers,
    join_products,
)
from tallyard.operators.trends import category_series, revenue_series, with_trend
from tallyard.plans.series import fill_gaps, explode_horizon

DEFAULT_HORIZON = 3


def revenue_forecast(
    monthly_report: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Extrapolate the linear trend of the monthly revenue report over the next ``horizon`` months.

    Forecasts are rounded half to even to whole currency units and may be negative. One month of
    history yields null forecasts, and an empty history yields no rows.
    """
    position = row_number().over(Window.orderBy("month_no")) - 1
    regression_sums = (
        revenue_series(monthly_report)
        .withColumn("position", position)
        .agg(
            count("*").alias("months"),
            F.max("month_no").alias("last_month"),
            F.sum("revenue").alias("sum_y"),
            F.sum(col("position") * col("revenue")).alias("sum_xy"),
        )
    )
    num_months = col("months")
    months_ahead = col("ahead")
    fit = LinearFit(num_months, col("sum_y"), col("sum_xy"))
    return (
        regression_sums.filter(num_months > 0)
        .withColumn("ahead", explode_horizon(horizon))
        .select(
            month_label(col("last_month") + months_ahead).alias("month"),
            fit.rounded_at(num_months - 1 + months_ahead).alias("forecast_revenue"),
        )
        .orderBy("month")
    )


def revenue_forecast_backtest(
    monthly_report: DataFrame, horizon: int = DEFAULT_HORIZON, min_months: int = 12
) -> DataFrame:
    """Backtest :func:`revenue_forecast` against actual revenue using an expanding window.

    Forecasts start after ``min_months`` of history. ``error_pct`` is positive for over-forecasts
    and shows how far a linear trend deviates in the peak and off-peak seasons.
    """
    month_no = col("month_no")
    revenue = col("revenue")
    num_months = col("months")
    window = Window.orderBy(month_no)
    future_actuals = [
        struct(
            lit(months_ahead).alias("months_ahead"),
            F.max(revenue)
            .over(window.rangeBetween(months_ahead, months_ahead))
            .cast("double")
            .alias("came"),
        )
        for months_ahead in range(1, horizon + 1)
    ]
    window_columns = {
        "sum_y": F.sum(revenue).over(window),
        "sum_xy": F.sum((num_months - 1) * revenue).over(window),
        "outcomes": array(*future_actuals),
    }
    months_ahead = col("months_ahead")
    actual = col("came")
    forecast = col("forecast_revenue")
    fit = LinearFit(num_months, col("sum_y"), col("sum_xy"))
    return (
        revenue_series(monthly_report)
        .withColumn("months", row_number().over(window))
        .withColumns(window_columns)
        .select("*", inline("outcomes"))
        .filter((num_months >= min_months) & actual.isNotNull())
        .withColumn("forecast_revenue", fit.rounded_at(num_months - 1 + months_ahead))
        .select(
            month_label(month_no).alias("made_after"),
            month_label(month_no + months_ahead).alias("month"),
            months_ahead,
            forecast,
            actual.alias("revenue"),
            when(actual > 0, 100 * (forecast - actual) / actual).alias("error_pct"),
        )
    )


def city_category_forecast(
    clean_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast revenue per city and category by linear trend, with prediction standard errors.

    Each series runs from the pair's first sale to the last month in the sales data, with missing
    months filled with 0. At least three months are required to estimate the error.
    """
    keys = ["city", "category"]
    dated_sales = dated_lines(clean_sales)
    _, last_month = sales_period_range(dated_sales)
    monthly_totals = (
        join_products(
            join_customers(dated_sales, customers, "city"), products, "category"
        )
        .groupBy(*keys, "month_no")
        .agg(wide_sum_or_zero("revenue_cents").alias("cents"))
    )
    series = with_trend(
        fill_gaps(monthly_totals, keys, last=last_month, zero=["cents"]), keys, "cents"
    )

    revenue = col("cents")
    month_no = col("month_no")
    regression_sums = series.groupBy(*keys).agg(
        count("*").alias("months"),
        F.max(month_no).alias("last_month"),
        F.sum(revenue).alias("sum_y"),
        (F.sum(month_no * revenue) - F.min(month_no) * F.sum(revenue)).alias("sum_xy"),
        F.sum((revenue.cast("double") - col("trend_line")) ** 2).alias("squared_error"),
    )
    n = col("months")
    position = n - 1 + col("ahead")
    fit = LinearFit(n, col("sum_y"), col("sum_xy"))
    leverage = 1 / n + (position - (n - 1) / 2) ** 2 / (n * (n**2 - 1) / 12)
    variance = col("squared_error") / (n - 2) * (1 + leverage)
    return (
        regression_sums.filter(n >= 3)
        .withColumn("ahead", explode_horizon(horizon))
        .select(
            *keys,
            month_label(col("last_month") + col("ahead")).alias("month"),
            to_currency_units(fit.at(position)).alias("forecast_revenue"),
            to_currency_units(sqrt(variance)).alias("std_error"),
        )
    )


def seasonal_revenue_forecast(
    clean_sales: DataFrame, products: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast category revenue by least squares with seasonal intercepts and a shared slope.

    The slope pools the within-season variation, and each season's line passes through that
    season's mean. Forecasts are null with under a year of history, as a season may be unobserved.
    """
    x = col("month_no")
    y = to_currency_units("revenue_cents")
    season_stats = (
        category_series(dated_lines(clean_sales), products)
        .groupBy("category", season(x).alias("season"))
        .agg(
            count("*").alias("months"),
            F.max(x).alias("last_month"),
            struct(avg(x).alias("x"), avg(y).alias("y")).alias("centre"),
            regr_sxy(y, x).alias("covariation"),
            regr_sxx(y, x).alias("variation"),
        )
    )
    fits = season_stats.groupBy("category").agg(
        F.sum("months").alias("months"),
        F.max("last_month").alias("last_month"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias("slope"),
        map_from_entries(collect_list(struct("season", "centre"))).alias("centres"),
    )
    target_month = col("last_month") + col("ahead")
    season_mean = col("centres")[season(target_month)]
    forecast = season_mean["y"] + col("slope") * (target_month - season_mean["x"])
    return fits.withColumn("ahead", explode_horizon(horizon)).select(
        "category",
        month_label(target_month).alias("month"),
        when(col("months") >= 12, forecast).alias("forecast_revenue"),
    )
