"""Per-product demand forecasting.

A product's time series is its units sold per calendar month, from its first sale to the last month
in the sales data, with missing months treated as 0. Lines are aggregated by month before they are
collected, so the size of a series does not grow with the product's sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    when,
)

from tallyard.functions.dates import month_label
from tallyard.functions.money import safe_divide, sum_or_zero
from tallyard.functions.regression import LinearFit
from tallyard.functions.series_fits import fit_exponential_smoothing, fit_lad_regression
from tallyard.operators.forecasts import DEFAULT_HORIZON
from tallyard.operators.lines import dated_lines, sales_period_range
from tallyard.plans.series import explode_horizon

BACKTEST_METHODS = ("moving_avg_3m", "linear_trend", "last_year")

# Thresholds from Syntetos, Boylan and Croston (2005), "On the categorization of demand patterns".
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def monthly_demand(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``units`` by product and month for products in the product master.

    Months without sales are omitted. ``age`` is the number of months before ``last_month``.
    """
    dated_sales = dated_lines(clean_sales)
    _, last_month = sales_period_range(dated_sales)
    return (
        dated_sales.groupBy("product_id", "month_no")
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id"), "product_id")
        .withColumn("last_month", last_month)
        .withColumn("age", col("last_month") - col("month_no"))
    )


def product_demand_forecast(
    clean_sales: DataFrame, products: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast monthly units per product from its linear trend, clipping negative values to 0."""
    regression_sums = (
        monthly_demand(clean_sales, products)
        .groupBy("product_id", "last_month")
        .agg(_history_months(), _regression_sums_before(age=-1).alias("sums"))
    )
    history_months = col("history_months")
    months_ahead = col("ahead")
    trend = _fit_linear_trend(history_months, col("sums")).at(
        history_months - 1 + months_ahead
    )
    return (
        regression_sums.withColumn("ahead", explode_horizon(horizon))
        .withColumn("line", trend)
        .select(
            "product_id",
            month_label(col("last_month") + months_ahead).alias("month"),
            history_months,
            when(col("line") < 0, 0.0).otherwise(col("line")).alias("forecast_units"),
        )
    )


def forecast_backtest(
    clean_sales: DataFrame, products: DataFrame, test_months: int = 6
) -> DataFrame:
    """Backtest three one-month-ahead forecast methods on each product's last ``test_months``.

    Each month is predicted from earlier months only, using a three-month moving average, a linear
    trend and a seasonal naive forecast (the same month last year). Products need a year of history
    before the test period. A positive ``bias`` means the method over-forecasts.
    """

    def sum_units_between(min_age: int, max_age: int) -> Column:
        return sum_or_zero(when(col("age").between(min_age, max_age), col("units")))

    folds = [
        struct(
            lit(age).alias("age"),
            sum_units_between(age, age).alias("actual"),
            (sum_units_between(age + 1, age + 3) / 3).alias("moving_avg_3m"),
            sum_units_between(age + 12, age + 12).alias("last_year"),
            _regression_sums_before(age).alias("sums"),
        )
        for age in range(test_months)
    ]
    product_folds = (
        monthly_demand(clean_sales, products)
        .repartition("product_id")
        .groupBy("product_id")
        .agg(_history_months(), array(*folds).alias("trials"))
        .filter(col("history_months") >= 12 + test_months)
    )
    train_months = col("history_months") - 1 - col("age")
    errors = [
        struct(
            lit(method).alias("method"), (col(method) - col("actual")).alias("error")
        )
        for method in BACKTEST_METHODS
    ]
    return (
        product_folds.select("product_id", "history_months", inline("trials"))
        .withColumn(
            "linear_trend",
            _fit_linear_trend(train_months, col("sums")).at(train_months),
        )
        .select("product_id", inline(array(*errors)))
        .groupBy("product_id", "method")
        .agg(avg(F.abs("error")).alias("mean_abs_error"), avg("error").alias("bias"))
    )


def demand_smoothing_fit(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit simple exponential smoothing per product, selecting the best-fitting ``alpha``.

    The level is initialized to the first value and updated by ``alpha`` times each later error.
    Ties are broken by the smallest ``alpha``. The final level is the forecast for the next month.
    """
    fit = fit_exponential_smoothing(col("history_months"), col("points"))
    fitted = _build_demand_series(clean_sales, products, min_months=3).withColumn(
        "fit", fit
    )
    return fitted.select("product_id", "fit.*").withColumnRenamed(
        "level", "forecast_units"
    )


def robust_demand_trend(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least absolute deviations trend per product, robust to outliers such as bulk orders.

    Months are indexed from 0 at the product's first sale.
    """
    fit = fit_lad_regression(col("history_months"), col("points"))
    fitted = _build_demand_series(clean_sales, products, min_months=6).withColumn(
        "line", fit
    )
    return fitted.select("product_id", "history_months", "line.*")


def product_demand_patterns(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each product's demand to show where a trend line or moving average is reliable.

    ``mean_interval`` is the average demand interval (ADI): months of history per month with sales.
    ``size_variation`` is the squared coefficient of variation of units in the months with sales.
    Demand is ``smooth`` if both are low, ``lumpy`` if both are high, ``intermittent`` if only the
    interval is high, and ``erratic`` otherwise.
    """
    units = col("units").cast("decimal(19,0)")
    num_months = count("*")
    squared_sum = F.sum(units) * F.sum(units)
    demand_stats = (
        monthly_demand(clean_sales, products)
        .groupBy("product_id")
        .agg(
            _history_months(),
            num_months.alias("selling_months"),
            (_history_months() / num_months).alias("mean_interval"),
            safe_divide(
                num_months * F.sum(units * units) - squared_sum, squared_sum
            ).alias("size_variation"),
        )
    )
    has_high_adi = col("mean_interval") >= _ADI_THRESHOLD
    has_high_cv = col("size_variation") >= _CV_SQUARED_THRESHOLD
    pattern = (
        when(has_high_adi & has_high_cv, "lumpy")
        .when(has_high_adi, "intermittent")
        .when(has_high_cv, "erratic")
        .otherwise("smooth")
    )
    return demand_stats.withColumn("pattern", pattern)


def _history_months() -> Column:
    return (F.max("age") + 1).cast("bigint").alias("history_months")


def _regression_sums_before(age: int) -> Column:
    """Aggregate the months older than ``age`` into the sums used by :func:`_fit_linear_trend`."""
    units = when(col("age") > age, col("units"))
    months_back = col("age") - age - 1
    return struct(
        sum_or_zero(units).alias("units"),
        sum_or_zero(months_back * units).alias("aged_units"),
    )


def _fit_linear_trend(num_months: Column, sums: Column) -> LinearFit:
    """Fit a trend to ``num_months`` values, converting ages (0 = last) to positions (0 = first)."""
    return LinearFit(
        num_months, sums["units"], (num_months - 1) * sums["units"] - sums["aged_units"]
    )


def _build_demand_series(
    clean_sales: DataFrame, products: DataFrame, min_months: int
) -> DataFrame:
    """Return ``history_months`` and ``points`` (one per month with sales) for each product."""
    return (
        monthly_demand(clean_sales, products)
        .repartition("product_id")
        .groupBy("product_id")
        .agg(_history_months(), collect_list(struct("age", "units")).alias("points"))
        .filter(col("history_months") >= min_months)
    )
