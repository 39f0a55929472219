"""Tests that jobs minimize scans and shuffles of sales lines and still handle edge cases."""

from __future__ import annotations

import pytest

from tallyard import Dataset
from tallyard.jobs import analysis, queries, sql_script
from tallyard.plans import joins
from tests.support.comparison import assert_matches_reference_sql, sort_key
from tests.support.counters import collect_stage_metrics
from tests.support.rows import sale, collect_tuples, write_tables
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session
from tests.test_jobs import save_exports

LINE_COUNT = 2000
MASTER_TABLES = {
    "products": [("P1", "Pipe", "Plumbing"), ("P2", "Paint", None)],
    "customers": [
        ("C1", "Retailer", "Delhi"),
        ("C2", "Retailer", "Delhi"),
        ("C3", "Contractor", "Noida"),
        ("C4", None, None),
    ],
    "inventory": [("P1", "2024-01", 5, 0, 4, 1, 3)],
}


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    lines = [sale(f"T{n}", customer_id=f"C{n % 4 + 1}") for n in range(LINE_COUNT)]
    dirty_lines = [sale("T0"), sale("T1", product_id="p1"), sale("T2", quantity=None)]
    return write_tables(
        tmp_path_factory.mktemp("plain"),
        MASTER_TABLES | {"sales_raw": lines + dirty_lines},
    )


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a dataset with null keys, a duplicate customer record and repeated transaction IDs.

    The IDs repeat both within and across customers and cities.
    """
    lines = [
        *[sale("copied")] * 2,
        *[sale("amended", quantity=quantity) for quantity in (1, 2)],
        *[sale("shared", customer_id=key) for key in ("C1", "C2", "C3", "C9", None)],
        sale("half valid", quantity=0),
        sale("half valid", customer_id="C3"),
        sale("single", customer_id="C2", product_id="P2", date=None),
        *[sale(None, customer_id="C3", product_id=key) for key in ("P2", None)],
        sale("unbilled", customer_id="C4", date="2024-02-01", net_revenue=None),
    ]
    tables = {
        "sales_raw": lines,
        "customers": MASTER_TABLES["customers"] + [("C2", "Retailer", "Delhi")],
    }
    return write_tables(tmp_path_factory.mktemp("tangled"), MASTER_TABLES | tables)


TANGLED_REPORTS = {
    "revenue_by_category": [("Plumbing", 900, 360, 40), (None, 200, 80, 40)],
    "monthly_revenue_trend": [(None, 100), ("2024-01", 1100), ("2024-02", None)],
    "top_ten_products": [("Pipe", "Plumbing", 11, 900), ("Paint", None, 2, 200)],
    "customer_segment": [
        ("Retailer", 3, 800, 267),
        ("Contractor", 1, 400, 400),
        (None, 1, None, None),
    ],
    "city_performance": [("Delhi", 800, 4), ("Noida", 400, 2), (None, None, 1)],
}


def test_repair_job_scans_export_once(plain_dir, warehouse):
    spark = warehouse.spark
    stages = collect_stage_metrics(
        spark, lambda: queries.sales_repair_run(spark, plain_dir, warehouse.folder)
    )
    assert sum(stage.rows_read for stage in stages) // LINE_COUNT == 1


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_repair_job_handles_mixed_valid_and_malformed_rows(
    warehouse, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # The malformed IDs and dates are synthetic test data.
    rows = [
        # Once repaired, the second row duplicates the clean line produced by the first.
        sale("T1", discount_pct=float("nan"), net_revenue=90.0),
        sale("T1", customer_id="c1 ", net_revenue=90.0),
        sale("T2", date="15/01/2024"),
        sale("T2", quantity=None),
        sale("T3", date=None, product_id=None, customer_id=None),
        sale("T3", date=None, product_id=None, customer_id=None, quantity=100),
        sale("T4", date="pending", product_id="P9", discount_pct=None, unit_price=None),
        sale("T5", date=None, product_id="p1", customer_id=None, unit_cost=0),
        {"transaction_id": "T6"},
    ]
    folder = write_tables(tmp_path, MASTER_TABLES | {"sales_raw": rows * 2})
    repaired_df = queries.sales_repair_run(warehouse.spark, folder, warehouse.folder)
    assert_matches_reference_sql(repaired_df, "sales_repair_run", folder)

    read_parquet = warehouse.spark.read.parquet
    assert sorted(
        collect_tuples(read_parquet(*warehouse.folders("repair_log"))), key=sort_key
    ) == [
        ("T1", "customer_id", "c1 ", "C1"),
        ("T1", "discount_pct", None, "10.0"),
        ("T2", "date", "15/01/2024", "2024-01-15"),
        ("T2", "quantity", None, "1"),
        ("T3", "quantity", "100", "1"),
        ("T5", "product_id", "p1", "P1"),
    ]
    assert collect_tuples(read_parquet(*warehouse.folders("beyond_repair"))) == [
        ("T6", *[None] * 9)
    ]


def test_sql_script_joins_large_master_table_without_shuffling_lines(spark, plain_dir):
    session = create_isolated_session(spark, LARGE_DATA_CONF)
    stages = collect_stage_metrics(
        spark, lambda: queries.sql_script_run(session, plain_dir)
    )
    # One shuffle each to find duplicate IDs, clean the lines and select the lines with those IDs.
    assert sum(stage.rows_shuffled for stage in stages) // LINE_COUNT == 3


def test_sql_script_counts_distinct_transaction_ids_per_city(tangled_dir, warehouse):
    with sql_script.source_database(
        Dataset(warehouse.spark, tangled_dir), warehouse
    ) as database:
        results = sql_script.run_script(warehouse, database)
    assert {
        name: collect_tuples(results[name]) for name in TANGLED_REPORTS
    } == TANGLED_REPORTS


def test_analysis_shares_scans_and_shuffles_of_sales_lines(
    spark, plain_dir, warehouse, tmp_path
):
    export_dir = save_exports(Dataset(spark, plain_dir), tmp_path)
    session = create_isolated_session(spark, LARGE_DATA_CONF)
    stages = collect_stage_metrics(
        spark, lambda: analysis.run_analysis(session, export_dir, warehouse.folder)
    )
    # Two scans each of the CSV export, the loaded table and the clean table.
    assert sum(stage.rows_read for stage in stages) // LINE_COUNT == 6
    assert sum(stage.rows_shuffled for stage in stages) // LINE_COUNT == 3


@pytest.mark.parametrize("after_checks", [False, True])
def test_reports_preserve_null_keys_and_duplicate_ids(
    tangled_dir, warehouse, tmp_path, after_checks
):
    data = Dataset(warehouse.spark, tangled_dir)
    if after_checks:
        analysis.run_analysis(
            data.spark, save_exports(data, tmp_path), warehouse.folder
        )
    else:
        analysis.report_sales(warehouse, data)
    reports = {
        name: collect_tuples(warehouse.report(name).read()) for name in TANGLED_REPORTS
    }
    assert reports == TANGLED_REPORTS


def test_daily_revenue_in_cents_can_exceed_bigint_range(warehouse, tmp_path):
    lines = [
        sale("T1", product_id=f"P{n}", customer_id=f"C{n}", net_revenue=6e16)
        for n in (1, 2)
    ]
    data = Dataset(
        warehouse.spark, write_tables(tmp_path, MASTER_TABLES | {"sales_raw": lines})
    )
    analysis.run_analysis(data.spark, save_exports(data, tmp_path), warehouse.folder)
    assert collect_tuples(warehouse.report("monthly_revenue_trend").read()) == [
        ("2024-01", 1.2e17)
    ]
