"""Tests for rerunning jobs after their inputs change."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest

from tallyard import Dataset
from tallyard.catalog import QUERIES
from tallyard.jobs import current_sales, restatement
from tests.support.comparison import assert_matches_reference_sql, sort_key
from tests.support.rows import make_delivery, sale, table, collect_tuples, write_tables
from tests.support.stops import fail_before_commit
from tests.support.worked import MASTER_TABLES

pytestmark = pytest.mark.usefixtures("stoppable")


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a function that overwrites the given inputs and runs a job on the same warehouse."""

    def replace_and_run(name: str, check_reference_sql: bool = True, **tables):
        data_dir = write_tables(tmp_path / "data", tables)
        result_df = QUERIES[name](warehouse.spark, data_dir, warehouse.folder)
        if check_reference_sql:
            assert_matches_reference_sql(result_df, name, data_dir)
        return sorted(collect_tuples(result_df), key=sort_key)

    return replace_and_run


def make_feed(*rows):
    return [
        make_delivery(delivery_id, "2024-04-01", row)
        for delivery_id, row in enumerate(rows)
    ]


def make_correction(correction_id: int, correction_type: str, row: dict):
    metadata = {
        "correction_id": correction_id,
        "issued_at": datetime(2024, 5, correction_id),
    }
    return row | metadata | {"correction_type": correction_type}


def test_new_deliveries_are_merged_even_when_ids_are_reused(run, warehouse):
    def ingest(*transaction_ids: str):
        tables = {"sales_feed": make_feed(*map(sale, transaction_ids))}
        return [
            row[0]
            for row in run(
                "sales_clean_incremental", check_reference_sql=False, **tables
            )
        ]

    run(
        "sales_clean_incremental",
        sales_raw=[],
        sales_feed=make_feed(sale("T1"), sale("T2")),
    )
    assert ingest("T3", "T4") == ["T1", "T2", "T3", "T4"]
    assert ingest("T5") == ["T1", "T2", "T3", "T4", "T5"]
    versions = os.listdir(
        f"{current_sales.get_current_sales_table(warehouse).path}/versions"
    )
    ingest("T5")
    assert (
        os.listdir(f"{current_sales.get_current_sales_table(warehouse).path}/versions")
        == versions
    )


def test_feed_and_correction_merges_are_independent(run):
    voided, replaced = sale("T1"), sale("T2")
    tables = {
        "sales_raw": [voided, replaced],
        "sales_feed": make_feed(voided, sale("T3")),
        "sales_corrections": [
            make_correction(1, "void", voided),
            make_correction(2, "replace", replaced),
        ],
    }
    run("sales_corrections_merge", **tables)
    run("sales_clean_incremental")
    run("sales_corrections_merge")


def test_only_new_changed_or_withdrawn_corrections_rewrite_partitions(run, warehouse):
    sales = [sale(f"T{month}", date=f"2024-0{month}-15") for month in (1, 2, 3)]
    corrected_table = current_sales.get_corrected_sales_table(warehouse)
    first_correction = make_correction(1, "replace", sales[0] | {"quantity": 5})

    def merge_and_get_rewritten_months(*corrections) -> list[str]:
        folders_before = corrected_table.folders()
        run("sales_corrections_merge", sales_corrections=corrections)
        return [
            folder[-7:]
            for folder in corrected_table.folders()
            if folder not in folders_before
        ]

    run(
        "sales_corrections_merge", sales_raw=sales, sales_corrections=[first_correction]
    )
    assert merge_and_get_rewritten_months(first_correction, first_correction) == []
    assert merge_and_get_rewritten_months(
        first_correction, make_correction(2, "replace", sales[1])
    ) == ["2024-02"]
    with fail_before_commit(warehouse, "sales_corrected"):
        merge_and_get_rewritten_months(make_correction(3, "void", sales[2]))
    assert merge_and_get_rewritten_months(make_correction(2, "replace", sales[1])) == [
        "2024-01"
    ]


def test_upsert_picks_up_product_master_changes(run):
    updates = [(1, date(2024, 2, 1), "P1", "Long pipe")]
    run(
        "product_master_upsert",
        products=[("P1", "Pipe", None, 6, 10)],
        product_updates=updates,
    )
    assert run(
        "product_master_upsert", products=[("P1", "Pipe", None, 6, 11), ("P2",)]
    ) == [
        ("P1", "Long pipe", None, 6, 11, "updated"),
        ("P2", None, None, None, None, "unchanged"),
    ]


def test_months_no_longer_in_feed_revert_to_export_values(run, warehouse):
    late_feed = make_feed(sale("T2"), sale("T3", date="2024-02-01"))
    run("monthly_revenue_restatement", sales_raw=[sale("T1")], sales_feed=late_feed)
    march_feed = make_feed(sale("T4", date="2024-03-01"))
    assert run("monthly_revenue_restatement", sales_feed=march_feed) == [
        ("2024-03", 1, 0, 100)
    ]
    stored_rows = collect_tuples(
        restatement.monthly_revenue(warehouse).read(), "month", "revenue_cents"
    )
    assert sorted(stored_rows) == [("2024-01", 10_000), ("2024-03", 10_000)]


def test_stale_clean_table_is_detected_in_copied_warehouse(spark, warehouse, tmp_path):
    raw_table = warehouse.source("sales_raw")
    raw_table.replace(table(spark, "sales_raw", [sale("T1")]))
    QUERIES["sales_clean"](spark, warehouse.folder, warehouse.folder)
    current_dir = shutil.copytree(warehouse.folder, tmp_path / "current")
    raw_table.replace(table(spark, "sales_raw", [sale("T2")]))
    stale_dir = shutil.copytree(warehouse.folder, tmp_path / "stale")
    for file in (stale_dir / "sales_clean").rglob("*"):
        file.touch()
    assert Dataset(spark, str(stale_dir)).stored_clean_sales() is None
    assert Dataset(spark, str(current_dir)).stored_clean_sales().count() == 1


def test_current_reports_are_reused_and_stale_reports_are_rebuilt(run, warehouse):
    def get_output_folders():
        return (
            warehouse.sales_clean.folders(),
            warehouse.report("customer_segment").folders(),
        )

    run("dashboard_charts", sales_raw=[sale("T1")], **MASTER_TABLES)
    clean_folders, report_folders = get_output_folders()
    run("dashboard_charts")
    assert get_output_folders() == (clean_folders, report_folders)
    run("dashboard_charts", customers=[("C1", "Builder")])
    assert (
        get_output_folders()[0] == clean_folders
        and get_output_folders()[1] != report_folders
    )


def test_consolidation_excludes_voided_rows_regardless_of_arrival_order(run, warehouse):
    # The malformed depot line is synthetic test data.
    depot_lines = ["D1,2024-01-05,P1,C1,1,100,0,99.125,60,60", "export ended early"]
    tables = {
        "sales_raw": [sale("T1"), sale("T2")],
        "sales_csv_lines": [
            (i, "north.csv", i, text) for i, text in enumerate(depot_lines)
        ],
        "order_lines": [
            ("O1", "2024-01-20", "P2", "C1", 2),
            ("O2", "soon", "P1", "C1", 1),
        ],
        "sales_corrections": [make_correction(1, "void", sale("T2"))],
        "product_updates": [(1, date(2024, 1, 1), "P2", None, "Paints", None, 210)],
    }
    run("sales_consolidation_run", sales_feed=[], **tables, **MASTER_TABLES)
    late_feed = make_feed(
        sale("T1"), sale("T2", quantity=3), sale("T3", date=None, product_id="P9")
    )
    assert run("sales_consolidation_run", sales_feed=late_feed) == [
        (None, "feed", None, 1, 1, 100, 40),
        ("2024-01", "depot", "Plumbing", 1, 1, 99.125, 39.125),
        ("2024-01", "export", "Plumbing", 1, 1, 100, 40),
        ("2024-01", "orders", "Paints", 1, 2, 420, 0),
    ]
    for name, reason in (
        ("undated_orders", "bad_date"),
        ("depot_quarantine", "bad_shape"),
    ):
        quarantined_df = warehouse.spark.read.parquet(*warehouse.folders(name))
        assert collect_tuples(quarantined_df, "reason") == [(reason,)]


def test_repairs_are_logged_and_unrepairable_rows_are_quarantined(run, warehouse):
    rows = [
        sale("T1", quantity=100, discount_pct=None, net_revenue=90.0),
        sale("T2", product_id=" p1", date="2024-15-01"),
        sale("T2"),
        sale("T3", discount_pct=None, net_revenue=90.0),
        sale("T3", net_revenue=90.0),
        sale("T4", quantity=-1, total_cost=61),
    ]
    repaired_rows = run("sales_repair_run", sales_raw=rows * 2, **MASTER_TABLES)
    assert [(row[0], row[4], row[6], row[10]) for row in repaired_rows] == [
        ("T1", 1, 10, True),
        ("T2", 1, 0, False),
        ("T3", 1, 0, False),
    ]
    read_parquet = warehouse.spark.read.parquet
    assert sorted(collect_tuples(read_parquet(*warehouse.folders("repair_log")))) == [
        ("T1", "discount_pct", None, "10.0"),
        ("T1", "quantity", "100", "1"),
        ("T2", "date", "2024-15-01", "2024-01-15"),
        ("T2", "product_id", " p1", "P1"),
    ]
    assert collect_tuples(
        read_parquet(*warehouse.folders("beyond_repair")), "transaction_id"
    ) == [("T4",)]
    assert not warehouse.sales_clean.exists()
