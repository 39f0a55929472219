"""Churn model: predict which customers will make no purchase in the next three months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tallyard.functions.dates import month_start
from tallyard.functions.money import sum_or_zero
from tallyard.models.evaluation import ModelRun, area_under_roc
from tallyard.models.training import feature_vector, with_risk_score
from tallyard.operators.customers import CHURN_MONTHS
from tallyard.operators.lines import dated_lines, sales_period_range
from tallyard.plans.reuse import checkpointed


def customer_lapse_model(
    clean: DataFrame, customers: DataFrame, training_periods: int = 4
) -> ModelRun:
    """Score each known customer's risk of making no purchase in the last three months of data.

    Those months are held out. Training examples are built the same way at the start of each of
    the preceding ``training_periods`` quarters, so there are at most that many per customer. The
    default of one year covers every season once. Features always use a customer's full prior
    history. The baseline ranks customers by days since their last purchase.
    """
    examples = checkpointed(
        _build_examples(dated_lines(clean), customers, training_periods)
    )
    is_holdout = col("periods_back") == 0
    days_idle = col("days_idle")
    scored = with_risk_score(
        examples.filter(~is_holdout),
        examples.filter(is_holdout),
        "lapsed",
        fallback=days_idle / (days_idle + 30 * CHURN_MONTHS),
    )
    return ModelRun(
        scored.select("customer_id", "lapsed", col("risk").alias("lapse_risk")),
        area_under_roc(scored, "lapsed", model="risk", baseline="days_idle"),
    )


def _build_examples(
    dated_sales: DataFrame, customers: DataFrame, training_periods: int
) -> DataFrame:
    """Build one row per customer and period, with pre-period features and a churn label."""
    _, last_month = sales_period_range(dated_sales)
    # 1 for the month just before the period, and 0 or less from the period's start onwards.
    age_months = col("period_start") - col("month_no")

    def count_recent_lines(months: int) -> Column:
        return sum_or_zero(when(age_months.between(1, months), col("lines")))

    history = (
        dated_sales.groupBy("customer_id", "month_no")
        .agg(count("*").alias("lines"), F.max("sale_day").alias("last_day"))
        .join(customers.select("customer_id"), "customer_id")
        .repartition("customer_id")
        .withColumn("periods_back", explode(lit(list(range(training_periods + 1)))))
        .withColumn(
            "period_start", last_month + 1 - CHURN_MONTHS * (col("periods_back") + 1)
        )
        .groupBy("customer_id", "periods_back", "period_start")
        .agg(
            (count_if(age_months.between(1 - CHURN_MONTHS, 0)) == 0).alias("lapsed"),
            F.max(when(age_months > 0, col("last_day"))).alias("last_day"),
            F.max(age_months).alias("tenure_months"),
            count_if(age_months.between(1, 12)).alias("active_months"),
            sum_or_zero(when(age_months > 0, col("lines"))).alias("lines"),
            count_recent_lines(3).alias("lines_3m"),
            count_recent_lines(12).alias("lines_12m"),
        )
        .filter(col("tenure_months") > 0)
        .withColumn("days_idle", datediff(month_start(col("period_start")), "last_day"))
    )
    # Scale inactivity by purchase frequency: it is a stronger churn signal for frequent buyers.
    purchases_missed = col("lines") / col("tenure_months") * col("days_idle") / 30
    count_cols = (
        "days_idle",
        "tenure_months",
        "active_months",
        "lines",
        "lines_3m",
        "lines_12m",
    )
    features = [log1p(value) for value in (*count_cols, purchases_missed)]
    return history.select(
        "customer_id", "periods_back", "lapsed", "days_idle", feature_vector(features)
    )
