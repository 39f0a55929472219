"""A global demand forecasting model for the whole catalogue.

Most products have too few sales to estimate their own seasonality or to separate trend from noise.
Seasonality is therefore estimated per category, and one regression over all products learns how to
weight a product's average sales over the last month, quarter, half year and year.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyard.functions.dates import month_label
from tallyard.functions.missing import clip_to_non_negative
from tallyard.functions.money import sum_or_zero
from tallyard.models.evaluation import ModelRun, absolute_error
from tallyard.models.training import PREDICTION_DIGITS, L2_REG_PARAM, feature_vector
from tallyard.operators.lines import dated_lines, sales_period_range
from tallyard.plans.joins import lookup_join
from tallyard.plans.reuse import checkpointed

HOLDOUT_MONTHS = 3
LOOKBACK_MONTHS = (1, 3, 6, 12)
# Pseudocount added to each calendar month to shrink a sparse category's seasonal index towards 1.
_SEASON_PRIOR_LINES = 20


def product_demand_model(
    clean_lines: DataFrame, products: DataFrame, bulk_factor: float = 4
) -> ModelRun:
    """Predict each listed product's units in the last three months of the data.

    Those months are held out. The model is trained on the same task for every earlier quarter and
    compared with a naive baseline that repeats the last month's units. To limit the effect of
    mistyped quantities, a month's mean units per line are capped at ``bulk_factor`` times the
    product's geometric mean; infinity disables the cap. Actual units are never capped.
    """
    monthly = checkpointed(
        _monthly_sales(dated_lines(clean_lines), products, bulk_factor)
    )
    examples = checkpointed(_build_examples(monthly))
    is_holdout = col("periods_back") == 0
    training = examples.filter(~is_holdout)
    holdout = examples.filter(is_holdout)

    if training.agg(F.min("label") < F.max("label")).first()[0]:
        regression = LinearRegression(
            weightCol="weight",
            fitIntercept=False,
            regParam=L2_REG_PARAM,
            solver="normal",
        )
        holdout = regression.fit(training).transform(holdout)
    else:
        holdout = holdout.withColumn("prediction", col("usual_level"))
    predicted = F.round(clip_to_non_negative(col("prediction")), PREDICTION_DIGITS)
    holdout = holdout.withColumn("predicted_units", predicted)
    return ModelRun(
        holdout.select("product_id", "month", "actual_units", "predicted_units"),
        absolute_error(
            holdout, "actual_units", model="predicted_units", baseline="previous_units"
        ),
    )


def _monthly_sales(
    sales_lines: DataFrame, products: DataFrame, bulk_factor: float
) -> DataFrame:
    """Aggregate lines, units and outlier-capped ``usual_units`` per product and month."""
    _, last_month = sales_period_range(sales_lines)
    is_training = col("month_no") < col("held_out_from")

    def sum_training_months(name: str) -> Column:
        return F.sum(when(is_training, col(name))).over(
            Window.partitionBy("product_id")
        )

    geomean_quantity = exp(
        sum_training_months("log_units") / sum_training_months("lines")
    )
    return (
        sales_lines.groupBy("product_id", "month_no")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("log_units"),
        )
        .join(products.select("product_id", "category"), "product_id")
        .withColumn("held_out_from", last_month + 1 - HOLDOUT_MONTHS)
        .withColumn(
            "usual_units", least("units", bulk_factor * col("lines") * geomean_quantity)
        )
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("product_id"))
        )
    )


def _category_seasonality(monthly: DataFrame) -> DataFrame:
    """Build each category's ``seasons`` map: month modulo 12 to seasonal index (1 is average)."""
    smoothed_lines = col("lines") + _SEASON_PRIOR_LINES
    return (
        monthly.filter(col("month_no") < col("held_out_from"))
        .groupBy("category", "month_no")
        .agg(F.sum("lines").alias("lines"))
        .repartition("category")
        .groupBy("category", (col("month_no") % 12).alias("slot"))
        .agg(avg("lines").alias("lines"))
        .withColumn(
            "index",
            smoothed_lines / avg(smoothed_lines).over(Window.partitionBy("category")),
        )
        .groupBy("category")
        .agg(map_from_entries(collect_list(struct("slot", "index"))).alias("seasons"))
    )


def _build_examples(monthly: DataFrame) -> DataFrame:
    """Build a labelled row per product, period and month, with pre-period forecasts as features."""
    start = col("period_start")
    periods_back = col("periods_back")
    # The lag is 1 for the month just before the period, and 0 or less from the period start on.
    lag = start - col("month_no")
    history_months = start - F.min("first_month")
    # Each month contributes to its own period, to periods whose lookback covers it, and to the
    # holdout. A period with no contributing months is all zeros and adds no training signal.
    own_period = ceil((col("held_out_from") - col("month_no")) / HOLDOUT_MONTHS)
    last_lookback_period = clip_to_non_negative(
        own_period - math.ceil(max(LOOKBACK_MONTHS) / HOLDOUT_MONTHS)
    )
    affected_periods = array_union(
        sequence(last_lookback_period, own_period), lit([0])
    ).cast("array<int>")

    def get_seasonal_index(month_no: Column) -> Column:
        return coalesce(col("seasons")[month_no % 12], lit(1.0))

    def compute_level(months: int) -> Column:
        """Average seasonally adjusted units over the last ``months``, or all history if shorter."""
        adjusted = col("usual_units") / get_seasonal_index(col("month_no"))
        units = sum_or_zero(when(lag.between(1, months), adjusted))
        return try_divide(units, least(history_months, lit(months)))

    outcomes = [
        struct(
            lit(horizon).alias("ahead"),
            F.max(get_seasonal_index(start + horizon)).alias("index"),
            sum_or_zero(when(lag == -horizon, col("units"))).alias("actual_units"),
            sum_or_zero(when(lag == -horizon, col("usual_units"))).alias("label"),
        )
        for horizon in range(HOLDOUT_MONTHS)
    ]
    periods = (
        lookup_join(monthly, _category_seasonality(monthly), ["category"])
        .withColumn("periods_back", explode(affected_periods))
        .withColumn(
            "period_start", col("held_out_from") - HOLDOUT_MONTHS * periods_back
        )
        .groupBy("product_id", "periods_back", "period_start")
        .agg(
            history_months.alias("history_months"),
            sum_or_zero(when(lag == 1, col("units"))).alias("previous_units"),
            array(*map(compute_level, LOOKBACK_MONTHS)).alias("levels"),
            array(*outcomes).alias("outcomes"),
        )
        .filter(col("history_months") > 0)
    )
    forecasts = [col("levels")[i] * col("index") for i in range(len(LOOKBACK_MONTHS))]
    return periods.select("*", inline("outcomes")).select(
        "product_id",
        "periods_back",
        month_label(start + col("ahead")).alias("month"),
        "actual_units",
        "previous_units",
        "label",
        feature_vector(forecasts),
        forecasts[-1].alias("usual_level"),
        # Variance grows with sales volume; unweighted, a few best sellers would dominate the fit.
        (1 / (1 + forecasts[-1])).alias("weight"),
    )
