"""Predict which products will close next month below their reorder level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    last,
    lead,
    log1p,
    when,
    zeroifnull,
)

from tallyard.functions.missing import clip_to_non_negative
from tallyard.models.evaluation import ModelRun, area_under_roc
from tallyard.models.training import feature_vector, with_risk_score
from tallyard.operators.stock import is_low_stock, with_age
from tallyard.plans.reuse import checkpointed


def stock_risk_model(inventory: DataFrame) -> ModelRun:
    """Score each product's risk of closing the latest month below its reorder level.

    That month is held out. The model is trained on all earlier pairs of consecutive months. The
    baseline carries forward the previous month's low-stock status.
    """
    examples = checkpointed(_build_examples(inventory))
    is_holdout = col("age_months") == 1
    scored = with_risk_score(
        examples.filter(~is_holdout),
        examples.filter(is_holdout),
        "at_risk",
        fallback=col("was_low"),
    )
    return ModelRun(
        scored.select("product_id", "at_risk", "risk"),
        area_under_roc(scored, "at_risk", model="risk", baseline="was_low"),
    )


def _build_examples(inventory: DataFrame) -> DataFrame:
    """Build each product's features as of each month, labelled with next month's stock status."""
    product_window = Window.partitionBy("product_id").orderBy("month_no")

    def rolling_mean(value: Column, max_lag: int, min_lag: int = 0) -> Column:
        return avg(value).over(product_window.rangeBetween(-max_lag, -min_lag))

    def forward_fill(name: str) -> Column:
        return last(name, ignorenulls=True).over(product_window)

    low_stock_flag = is_low_stock().cast("int")
    has_next_month = lead("month_no").over(product_window) == col("month_no") + 1
    history = with_age(inventory, inventory).withColumns(
        {
            "at_risk": when(has_next_month, lead(is_low_stock()).over(product_window)),
            "was_low": zeroifnull(low_stock_flag),
            "stock": forward_fill("closing_stock"),
            "level": forward_fill("reorder_level"),
            "demand": rolling_mean(clip_to_non_negative(col("sold")), 2),
            "demand_a_year_ago": rolling_mean(
                clip_to_non_negative(col("sold")), 11, 11
            ),
            "low_last_month": rolling_mean(low_stock_flag, 1, 1),
            "low_share": rolling_mean(low_stock_flag, 11),
        }
    )

    def scale_to_reorder_level(units: Column) -> Column:
        """Return the log ratio of units to reorder level, so that products are comparable."""
        return log1p(clip_to_non_negative(units)) - log1p(
            clip_to_non_negative(col("level"))
        )

    stock = col("stock")
    demand = col("demand")
    was_low = col("was_low")
    base_features = [
        scale_to_reorder_level(stock),
        scale_to_reorder_level(stock - demand),
        scale_to_reorder_level(demand),
        scale_to_reorder_level(coalesce("demand_a_year_ago", demand)),
        log1p(demand),
        col("low_last_month"),
        col("low_share"),
    ]
    # Add interaction terms: low stock triggers a reorder, which changes each feature's effect.
    features = [
        was_low,
        *base_features,
        *[was_low * feature for feature in base_features],
    ]
    return history.filter(col("at_risk").isNotNull()).select(
        "product_id", "age_months", "at_risk", "was_low", feature_vector(features)
    )
