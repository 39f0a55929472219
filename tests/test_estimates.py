"""Tests that validate approximate aggregations and sampling against exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyard.jobs.queries import approx_active_customers
from tallyard.operators import estimates, queries
from tallyard.sources.schemas import SALE_COLUMNS
from tests.support.comparison import DEFINITIONS, run_sql, sort_key
from tests.support.rows import sale, table, collect_tuples

MASTER_JOINS = {
    "category": "products USING (product_id)",
    "city": "customers USING (customer_id)",
}


def query_lines_with_attribute(
    attribute: str, definition_name: str, data_dir: str
) -> list[dict]:
    from_clause = (
        f"({DEFINITIONS[definition_name]}) AS lines JOIN {MASTER_JOINS[attribute]}"
    )
    sql = f"SELECT lines.*, {attribute} FROM {from_clause}"
    return run_sql(sql, data_dir).to_pylist()


def assert_quantiles(row, values: list[float]) -> None:
    values = sorted(values)
    assert row.line_count == len(values)
    assert row.p50 <= row.p90 <= row.p99
    for name, quantile in estimates.QUANTILES.items():
        lower_rank = bisect_left(values, row[name])
        upper_rank = bisect_right(values, row[name])
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) <= quantile + 0.005
            and upper_rank / len(values) >= quantile - 0.005
        )


def test_approx_active_customers_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    customers_by_group = defaultdict(set)
    for line in query_lines_with_attribute("city", "dated_lines", data_dir):
        city, month = line["city"], line["month"]
        group_keys = (
            ("city,month", city, month),
            ("city", city, None),
            ("month", None, month),
        )
        for key in (*group_keys, ("total", None, None)):
            customers_by_group[key].add(line["customer_id"])

    rows = collect_tuples(approx_active_customers(spark, data_dir))
    assert Counter(row[:3] for row in rows) == Counter(customers_by_group.keys())
    for row in rows:
        assert row[3] == pytest.approx(len(customers_by_group[row[:3]]), rel=0.03)


def test_approx_active_customers_within_tolerance_at_high_cardinality(spark):
    ids_df = spark.range(120_000).select(
        col("id").cast("string").alias("customer_id"), "id"
    )
    customers_df = ids_df.withColumn("city", (col("id") % 2).cast("string"))
    constant_columns = {
        name: lit(value) for name, value in sale("T1").items() if name != "customer_id"
    }
    sketches_df = estimates.customer_sketches(
        ids_df.withColumns(constant_columns), customers_df
    )
    counts = dict(
        collect_tuples(
            estimates.approx_active_customers(sketches_df), "city", "active_customers"
        )
    )
    assert counts == pytest.approx({None: 120_000, "0": 60_000, "1": 60_000}, rel=0.03)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for line in query_lines_with_attribute("category", "dated_lines", data_dir):
        if line["net_revenue"] is not None:
            groups[line["category"], line["month"]].append(line["net_revenue"])

    rows = queries.approx_line_value_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        assert_quantiles(row, groups[row[:2]])


def test_approx_quantiles_stay_accurate_across_many_partitions(spark):
    rng = random.Random(0)
    values = [round(rng.lognormvariate(7, 1.5), 2) for _ in range(60_000)]
    sales_df = table(
        spark, "sales_raw", [sale("T1", net_revenue=value) for value in values]
    )
    products_df = table(spark, "products", [("P1",)])
    (row,) = estimates.approx_line_value_quantiles(
        sales_df.repartition(40), products_df
    ).collect()
    assert_quantiles(row, values)


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    product_ids = (
        [f"P{number}" for number in range(9801)] + ["just in"] * 100 + ["just out"] * 99
    )
    random.Random(0).shuffle(product_ids)
    raw_df = table(
        spark,
        "sales_raw",
        [
            sale("T1", product_id=product_id, customer_id=None)
            for product_id in product_ids
        ],
    )
    assert collect_tuples(estimates.heavy_hitters(raw_df.repartition(7))) == [
        ("product_id", "just in", 100)
    ]


def test_audit_sample_is_uniform_within_each_category(spark, data_dir):
    population = defaultdict(list)
    samples = defaultdict(list)
    for line in query_lines_with_attribute("category", "clean_lines", data_dir):
        population[line["category"]].append(tuple(line[name] for name in SALE_COLUMNS))
    for row in queries.stratified_audit_sample(spark, data_dir).collect():
        samples[row.category].append(row)

    assert samples.keys() == population.keys()
    for category, rows in samples.items():
        lines = sorted(population[category], key=sort_key)
        sample_size = min(100, len(lines))
        sampled_lines = {row[4:] for row in rows}
        assert sorted(row.sample_no for row in rows) == list(range(1, sample_size + 1))
        assert {row[2:4] for row in rows} == {(len(lines), len(lines) / sample_size)}
        assert len(sampled_lines) == sample_size and sampled_lines <= set(lines)
        assert (
            sample_size < 100
            or 25 <= len(sampled_lines & set(lines[: len(lines) // 2])) <= 75
        )


def test_audit_sample_depends_on_seed_not_row_order(sample, sample_clean):
    def collect_sample(sales_df, seed):
        return set(
            collect_tuples(
                estimates.stratified_audit_sample(sales_df, sample["products"], 5, seed)
            )
        )

    baseline = collect_sample(sample_clean, seed=0)
    assert (
        collect_sample(sample_clean.repartition(5, "net_revenue"), seed=0) == baseline
    )
    assert collect_sample(sample_clean, seed=1) != baseline
