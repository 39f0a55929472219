"""Entry points that run each model on a directory of input tables and return its predictions.

Holdout metrics are logged and stored under ``model_quality/`` in ``warehouse_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.models import demand, lapse, segments, stock_risk
from tallyard.models.evaluation import ModelRun, report_model_metrics
from tallyard.operators.cleaning import load_clean_sales
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse


def _report_and_get_predictions(
    name: str, run: ModelRun, warehouse_dir: str | None
) -> DataFrame:
    report_model_metrics(
        Warehouse.open(run.quality.sparkSession, warehouse_dir), name, run
    )
    return run.predictions


def product_demand_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a demand model across products and predict the three holdout months."""
    dataset = Dataset(spark, data_dir)
    run = demand.product_demand_model(load_clean_sales(dataset), dataset["products"])
    return _report_and_get_predictions("product_demand", run, warehouse_dir)


def stock_risk_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a low-stock risk model and score the holdout month."""
    run = stock_risk.stock_risk_model(Dataset(spark, data_dir)["inventory"])
    return _report_and_get_predictions("stock_risk", run, warehouse_dir)


def customer_lapse_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a customer churn model and score the three holdout months."""
    dataset = Dataset(spark, data_dir)
    run = lapse.customer_lapse_model(load_clean_sales(dataset), dataset["customers"])
    return _report_and_get_predictions("customer_lapse", run, warehouse_dir)


def customer_type_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a customer type classifier on order history and predict a type for every buyer."""
    dataset = Dataset(spark, data_dir)
    run = segments.customer_type_model(load_clean_sales(dataset), dataset["customers"])
    return _report_and_get_predictions("customer_type", run, warehouse_dir)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five groups by purchasing behaviour."""
    dataset = Dataset(spark, data_dir)
    return segments.customer_clusters(load_clean_sales(dataset), dataset["customers"])
