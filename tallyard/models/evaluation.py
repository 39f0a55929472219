"""Holdout evaluation metrics for a model and its baseline."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from tallyard.functions.money import sum_or_zero
from tallyard.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of
from tallyard.sources.tables import StoredTable
from tallyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ModelRun(NamedTuple):
    """A model's predictions, and one row of ``metric``, ``model``, ``baseline`` and ``cases``."""

    predictions: DataFrame
    quality: DataFrame


def model_metrics_table(warehouse: Warehouse, name: str) -> StoredTable:
    """Return the table of holdout metrics for a model's latest run."""
    schema = schema_of(metric=TEXT, model=DOUBLE, baseline=DOUBLE, cases=BIGINT)
    return warehouse.table(f"model_quality/{name}", schema)


def report_model_metrics(warehouse: Warehouse, name: str, run: ModelRun) -> None:
    """Store and log a run's model and baseline metrics."""
    table = model_metrics_table(warehouse, name)
    table.replace(run.quality)
    log.info("Held-out quality of %s: %s", name, table.read().first().asDict())


def area_under_roc(
    predictions: DataFrame, label_col: str, model: str, baseline: str
) -> DataFrame:
    """Compute ROC AUC for the model and baseline scores, counting ties as half.

    Rows are counted per score first. Scores are rounded probabilities or day counts, so the
    window runs over a bounded histogram. The AUC is null unless both classes are present.
    """
    scores = [col(model).alias("model"), col(baseline).cast("double").alias("baseline")]
    histogram = (
        predictions.unpivot([label_col], scores, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
        )
    )
    positives = col("hits")
    negatives = col("misses")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
        - negatives / 2
    )

    def auc(scorer: str) -> Column:
        def scorer_sum(value: Column) -> Column:
            return F.sum(when(col("scorer") == scorer, value.cast("double")))

        return try_divide(
            scorer_sum(positives * col("beaten")),
            scorer_sum(positives) * scorer_sum(negatives),
        )

    row_count = sum_or_zero(when(col("scorer") == "model", positives + negatives))
    metric_cols = _metric_columns(
        "area_under_roc", auc("model"), auc("baseline"), row_count
    )
    return histogram.withColumn("beaten", negatives_below).agg(*metric_cols)


def absolute_error(
    predictions: DataFrame, label_col: str, model: str, baseline: str
) -> DataFrame:
    """Compute the total absolute error of the model and baseline predictions."""
    errors = [
        sum_or_zero(F.abs(col(name) - col(label_col))) for name in (model, baseline)
    ]
    return predictions.agg(
        *_metric_columns("total_absolute_error", *errors, count("*"))
    )


def accuracy(predictions: DataFrame, label_col: str, model: str) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline."""
    per_class = predictions.groupBy(label_col).agg(
        count("*").alias("size"), count_if(col(model) == col(label_col)).alias("right")
    )
    row_count = F.sum("size")
    accuracies = F.sum("right") / row_count, F.max("size") / row_count
    return per_class.agg(*_metric_columns("accuracy", *accuracies, sum_or_zero("size")))


def _metric_columns(
    metric: str, model: Column, baseline: Column, row_count: Column
) -> list[Column]:
    return [
        lit(metric).alias("metric"),
        model.cast("double").alias("model"),
        baseline.cast("double").alias("baseline"),
        row_count.alias("cases"),
    ]
