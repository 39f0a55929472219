"""Tests that the models beat their baselines on held-out data, without data leakage."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyard import Warehouse
from tallyard.catalog import QUERIES, requires_warehouse
from tallyard.models.demand import product_demand_model
from tallyard.models.evaluation import model_metrics_table
from tallyard.models.lapse import customer_lapse_model
from tallyard.models.segments import customer_clusters, customer_type_model
from tallyard.models.stock_risk import stock_risk_model
from tallyard.plans.concurrency import run_concurrently
from tests.support.comparison import DEFINITIONS, assert_same_table, run_sql
from tests.support.rows import sale, table, collect_tuples
from tests.support.worked import units

AGED_LINES_SQL = f"""(
    SELECT *, date_diff('month', month_start, max(month_start) OVER ()) AS age
    FROM ({DEFINITIONS["dated_lines"]})
)"""
DEMAND_CASES_SQL = f"""
    WITH lines AS {AGED_LINES_SQL},
    cases AS (
        SELECT DISTINCT product_id, unnest([0, 1, 2]) AS target
        FROM lines SEMI JOIN products USING (product_id)
        WHERE age >= 3
    )
    SELECT
        product_id,
        strftime((SELECT max(month_start) FROM lines) - to_months(target), '%Y-%m') AS month,
        coalesce(sum(quantity) FILTER (age = target), 0)::BIGINT AS actual_units,
        coalesce(sum(quantity) FILTER (age = 3), 0)::BIGINT AS baseline
    FROM cases JOIN lines USING (product_id)
    GROUP BY product_id, target
"""
LAPSE_CASES_SQL = f"""
    SELECT customer_id, min(age) >= 3 AS lapsed, -epoch(max(sale_day) FILTER (age >= 3)) AS baseline
    FROM {AGED_LINES_SQL} SEMI JOIN customers USING (customer_id)
    GROUP BY ALL
    HAVING max(age) >= 3
"""
STOCK_CASES_SQL = f"""
    WITH counts AS (
        SELECT *, closing_stock < reorder_level AS low FROM ({DEFINITIONS["aged_inventory"]})
    )
    SELECT product_id, latest.low AS at_risk, (earlier.low IS TRUE)::INTEGER AS baseline
    FROM counts AS latest JOIN counts AS earlier USING (product_id)
    WHERE latest.age = 0 AND earlier.age = 1 AND latest.low IS NOT NULL
"""
CUSTOMER_FEATURES_SQL = f"""
    SELECT
        customer_id, customer_type, count(*) AS line_count, sum(quantity)::BIGINT AS units,
        coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM ({DEFINITIONS["clean_lines"]}) JOIN customers USING (customer_id)
    GROUP BY ALL
"""


@pytest.fixture(scope="module")
def runs(spark, folders):
    """Run a model on all three datasets concurrently; return (predictions, warehouse) by folder."""

    @cache
    def run_on_all_datasets(name: str) -> dict:
        def run(data_dir: str):
            warehouse = Warehouse.open(spark, None)
            args = (
                [data_dir, warehouse.folder] if requires_warehouse(name) else [data_dir]
            )
            return data_dir, (QUERIES[name](spark, *args), warehouse)

        return dict(run_concurrently(spark, run, folders.values()))

    return run_on_all_datasets


@pytest.fixture(scope="module")
def held_out_from(sample_dir):
    holdout_start_sql = (
        f"SELECT min(month_start)::VARCHAR FROM {AGED_LINES_SQL} WHERE age < 3"
    )
    return run_sql(holdout_start_sql, sample_dir)[0][0].as_py()


def validate_and_join_cases(
    predictions_df, cases_sql: str, data_dir: str
) -> pd.DataFrame:
    """Assert that predictions match the expected cases on their common columns, then join them."""
    actual = predictions_df.toArrow()
    expected = run_sql(cases_sql, data_dir)
    common_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert_same_table(actual.select(common_columns), expected.select(common_columns))
    return actual.to_pandas().merge(expected.to_pandas(), on=common_columns)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float | None:
    margins = np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def assert_predictions_unchanged(predict, original_df, modified_df) -> None:
    before, after = run_concurrently(
        original_df.sparkSession, predict, [original_df, modified_df]
    )
    assert before and after == before


def get_reported_metrics(warehouse, name: str) -> tuple:
    (metrics,) = collect_tuples(
        model_metrics_table(warehouse, name).read(), "model", "baseline", "cases"
    )
    return metrics


def test_demand_model_beats_last_month_baseline(runs, data_dir):
    predictions_df, warehouse = runs("product_demand_model")[data_dir]
    cases = validate_and_join_cases(predictions_df, DEMAND_CASES_SQL, data_dir)
    assert cases.predicted_units.between(0, np.inf, inclusive="left").all()
    model_error, baseline_error = (
        (cases[name] - cases.actual_units).abs().sum()
        for name in ("predicted_units", "baseline")
    )
    assert get_reported_metrics(warehouse, "product_demand") == pytest.approx(
        (model_error, baseline_error, len(cases))
    )
    assert cases.product_id.nunique() < 200 or model_error < baseline_error


def test_demand_model_trains_on_older_quarters(spark):
    def predict(*early_units: int):
        sales = units("P1", *early_units) + units(
            "P2", *[0] * 30, 4, 5, 6, 7, 8, 9, 1, 1, 1
        )
        products_df = table(
            spark, "products", [("P1", "Pipe", "Plumbing"), ("P2", "Paint", "Paints")]
        )
        run = product_demand_model(table(spark, "sales_raw", sales), products_df)
        return sorted(collect_tuples(run.predictions.where("product_id = 'P2'")))

    assert predict(5, 5, 5, 5, 5, 5) != predict(5, 5, 5, 15, 15, 15)


def test_churn_model_matches_or_beats_recency_baseline(runs, data_dir):
    predictions_df, warehouse = runs("customer_lapse_model")[data_dir]
    cases = validate_and_join_cases(predictions_df, LAPSE_CASES_SQL, data_dir)
    assert cases.lapse_risk.between(0, 1).all()
    model_auc = area_under_roc(cases.lapsed, cases.lapse_risk)
    baseline_auc = area_under_roc(cases.lapsed, cases.baseline)
    assert get_reported_metrics(warehouse, "customer_lapse") == pytest.approx(
        (model_auc, baseline_auc, len(cases))
    )
    assert len(cases) < 200 or model_auc >= baseline_auc


def test_stock_risk_model_beats_no_change_baseline(runs, data_dir):
    predictions_df, warehouse = runs("stock_risk_model")[data_dir]
    cases = validate_and_join_cases(predictions_df, STOCK_CASES_SQL, data_dir)
    assert cases.risk.between(0, 1).all()
    model_auc = area_under_roc(cases.at_risk, cases.risk)
    baseline_auc = area_under_roc(cases.at_risk, cases.baseline)
    assert get_reported_metrics(warehouse, "stock_risk") == pytest.approx(
        (model_auc, baseline_auc, len(cases))
    )
    assert len(cases) < 200 or model_auc > baseline_auc


def test_customer_type_model_beats_majority_class_baseline(runs, data_dir):
    predictions_df, warehouse = runs("customer_type_model")[data_dir]
    customers = validate_and_join_cases(predictions_df, CUSTOMER_FEATURES_SQL, data_dir)
    labeled = customers.dropna(subset="customer_type")
    held_out = customers[customers.held_out]
    assert held_out.customer_type.notna().all()
    assert set(customers.predicted_type) <= set(
        labeled[~labeled.held_out].customer_type
    )
    if len(labeled) >= 500:
        model_accuracy = (held_out.predicted_type == held_out.customer_type).mean()
        baseline_accuracy = held_out.customer_type.value_counts(normalize=True).max()
        expected = (model_accuracy, baseline_accuracy, len(held_out))
        assert get_reported_metrics(warehouse, "customer_type") == pytest.approx(
            expected
        )
        assert 0.15 <= len(held_out) / len(labeled) <= 0.25
        assert model_accuracy >= baseline_accuracy + 0.15


def test_clusters_are_compact_and_converged(runs, data_dir):
    clusters_df, _ = runs("customer_clusters")[data_dir]
    customers = validate_and_join_cases(clusters_df, CUSTOMER_FEATURES_SQL, data_dir)
    assert customers.cluster_id.between(1, 5).all()
    if len(customers) >= 50:
        features = [
            customers.revenue.clip(0) + 1,
            customers.line_count,
            customers.units / customers.line_count,
        ]
        points = np.log(np.column_stack(features))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assignments = customers.cluster_id.to_numpy() - 1
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
        assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2


def test_held_out_quantities_do_not_leak_into_demand_predictions(
    sample, sample_clean, held_out_from
):
    def predict(sales_df):
        run = product_demand_model(sales_df, sample["products"])
        return sorted(
            collect_tuples(run.predictions, "product_id", "month", "predicted_units")
        )

    factor = when(col("date") >= held_out_from, 50).otherwise(1)
    inflated_df = sample_clean.withColumn("quantity", col("quantity") * factor)
    assert_predictions_unchanged(predict, sample_clean, inflated_df)


def test_held_out_purchases_do_not_leak_into_churn_predictions(
    sample, sample_clean, held_out_from
):
    def predict(sales_df):
        run = customer_lapse_model(sales_df, sample["customers"])
        return dict(collect_tuples(run.predictions, "customer_id", "lapse_risk"))

    masked_customer_id = when(col("date") < held_out_from, col("customer_id"))
    assert_predictions_unchanged(
        predict,
        sample_clean,
        sample_clean.withColumn("customer_id", masked_customer_id),
    )


def test_latest_inventory_does_not_leak_into_stock_risk_predictions(sample):
    def predict(df):
        return dict(
            collect_tuples(stock_risk_model(df).predictions, "product_id", "risk")
        )

    inventory_df = sample["inventory"]
    offset = when(
        col("month") == inventory_df.agg(F.max("month")).first()[0], 900
    ).otherwise(0)
    modified_df = inventory_df.withColumns(
        {
            name: col(name) + factor * offset
            for factor, name in enumerate(inventory_df.columns[2:], 1)
        }
    )
    assert_predictions_unchanged(predict, inventory_df, modified_df)


def test_held_out_labels_do_not_leak_into_customer_type_predictions(
    sample, sample_clean
):
    def predict(customers_df):
        run = customer_type_model(sample_clean, customers_df)
        return sorted(
            collect_tuples(run.predictions, "customer_id", "held_out", "predicted_type")
        )

    original = predict(sample["customers"])
    is_held_out = col("customer_id").isin(
        [customer_id for customer_id, held_out, _ in original if held_out]
    )
    masked_type = when(is_held_out, "hidden").otherwise(col("customer_type"))
    assert (
        predict(sample["customers"].withColumn("customer_type", masked_type))
        == original
    )


def test_identical_customers_get_single_cluster_and_only_known_type(spark):
    customer_ids = [f"C{n}" for n in range(8)]
    sales_df = table(
        spark, "sales_raw", [sale("T1", customer_id=key) for key in customer_ids]
    )
    customers_df = table(
        spark,
        "customers",
        [(customer_ids[0],), *[(key, "Shop") for key in customer_ids[1:]]],
    )
    assert Counter(
        collect_tuples(customer_clusters(sales_df, customers_df), "cluster_id")
    ) == {(1,): 8}
    predicted_types = collect_tuples(
        customer_type_model(sales_df, customers_df).predictions, "predicted_type"
    )
    assert Counter(predicted_types) == {("Shop",): 8}


@pytest.mark.parametrize("buyers", [1, 3])
def test_assigns_one_cluster_per_customer_when_fewer_customers_than_clusters(
    spark, buyers
):
    sales = [
        sale("T1", customer_id=f"C{n}", net_revenue=100.0 - n)
        for n in range(1, buyers + 1)
    ]
    sales_df = table(spark, "sales_raw", sales)
    customers_df = table(spark, "customers", sales)
    clusters = collect_tuples(
        customer_clusters(sales_df, customers_df), "customer_id", "cluster_id"
    )
    assert sorted(clusters) == [(f"C{n}", n) for n in range(1, buyers + 1)]
