"""Tests for batch job outputs, idempotency and recovery from failures."""

from __future__ import annotations

import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tallyard.catalog import QUERIES
from tallyard.jobs import (
    current_sales,
    dashboard,
    ledger,
    queries,
    restatement,
    sql_script,
)
from tallyard.jobs.analysis import run_analysis
from tallyard.jobs.loading import compute_control_totals, load_source_tables
from tallyard.plans import joins
from tallyard.sources.formats import CSV
from tallyard.sources.schemas import (
    REPORT_SCHEMAS,
    SOURCE_TABLES,
    TABLE_SCHEMAS,
    TEXT,
    schema_of,
)
from tallyard.sources.tables import Batch
from tests.support.comparison import (
    DEFINITIONS,
    assert_matches_reference_sql,
    assert_same_table,
    run_sql,
    sort_key,
)
from tests.support.rows import make_delivery, sale, collect_tuples, write_tables
from tests.support.stops import fail_before_commit

pytestmark = pytest.mark.usefixtures("stoppable")


def save_exports(data, folder: Path) -> str:
    for name in SOURCE_TABLES:
        CSV.writer(data[name]).save(f"{folder}/{name}.csv")
    return str(folder)


def read_csv_rows(folders: list[str]) -> list[list[str]]:
    (folder,) = folders
    (file,) = Path(folder).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_load_preserves_values_and_overwrites_previous_load(
    odd, odd_dir, warehouse, tmp_path
):
    export_dir = save_exports(odd, tmp_path / "exports")
    load_source_tables(warehouse, export_dir)
    load_source_tables(warehouse, export_dir)
    for name in SOURCE_TABLES:
        source_rows = [
            row.values() for row in run_sql(f"FROM {name}", odd_dir).to_pylist()
        ]
        expected = [
            tuple(None if v == "" or v != v else v for v in row) for row in source_rows
        ]
        actual = collect_tuples(warehouse.source(name).read())
        assert sorted(actual, key=sort_key) == sorted(expected, key=sort_key)

    totals = {
        row[:2]: row[2:] for row in collect_tuples(compute_control_totals(warehouse))
    }
    sold = [row[0] for row in collect_tuples(odd["inventory"], "sold")]
    assert len(totals) == 25
    assert totals["inventory", "sold"] == (
        len(sold),
        sold.count(None),
        sum(filter(None, sold)),
    )


def test_analysis_can_be_rerun_after_failure(sample, warehouse, tmp_path, caplog):
    export_dir = save_exports(sample, tmp_path / "exports")
    with fail_before_commit(warehouse, "reports/customer_segment"):
        run_analysis(sample.spark, export_dir, warehouse.folder)
    with caplog.at_level(logging.INFO, "tallyard"):
        totals_df = run_analysis(sample.spark, export_dir, warehouse.folder)

    row_counts = dict(collect_tuples(totals_df, "report", "row_count"))
    for name, schema in REPORT_SCHEMAS.items():
        report = warehouse.report(name)
        expected = run_sql(DEFINITIONS[name], sample.folder)
        assert_same_table(report.read().toArrow(), expected, ordered=True)
        assert read_csv_rows(report.folders())[0] == schema.names
        assert row_counts[name] == expected.num_rows
    (counts,) = run_sql(DEFINITIONS["data_quality_counts"], sample.folder).to_pylist()
    assert str(counts) in caplog.text


def test_dashboard_sheets_use_display_headers_and_are_overwritten(odd, warehouse):
    with pytest.raises(FileNotFoundError, match="run the analysis first"):
        dashboard.build_dashboard(warehouse)
    queries.dashboard_build(odd.spark, odd.folder, warehouse.folder)
    assert_matches_reference_sql(
        dashboard.build_dashboard(warehouse), "dashboard_build", odd.folder
    )

    def read_sheet(name: str) -> list[list[str]]:
        return read_csv_rows(warehouse.folders(f"dashboard/{name}"))

    assert read_sheet("City_Summary")[0] == [
        "Row",
        "City",
        "Revenue",
        "Transactions",
        "Source",
    ]
    assert read_sheet("Dashboard")[0] == list(dashboard.KPI_HEADINGS.values())
    assert len(read_sheet("Sales_Clean_Sample")) == 1 + 100


def test_sql_script_ignores_stale_clean_table_and_returns_full_results(
    odd, warehouse, tmp_path
):
    sql_script.register_tables(odd, warehouse, "analysts")
    stale_dir = write_tables(tmp_path / "stale", {"sales_raw": [sale("left over")]})
    odd.spark.catalog.createTable(
        "analysts.sales_clean", f"{stale_dir}/sales_raw.parquet"
    )

    results = sql_script.run_script(warehouse, "analysts")
    assert_matches_reference_sql(
        odd.spark.table("analysts.sales_clean"), "sales_clean", odd.folder
    )
    assert_matches_reference_sql(
        results["duplicate_transactions"], "duplicate_transactions", odd.folder
    )
    for name in sql_script.HEADLINE_COLUMNS:
        expected = run_sql(DEFINITIONS[name], odd.folder)
        assert_same_table(results[name].toArrow(), expected, ordered=True)
    (counts,) = run_sql(DEFINITIONS["data_quality_counts"], odd.folder).to_pylist()
    for name in ("bad_quantities", "missing_discounts"):
        assert results[name].first().asDict().items() <= counts.items()


def test_rejected_depot_lines_are_quarantined_with_text_and_reason(odd, warehouse):
    status_df = queries.sales_csv_ingest(odd.spark, odd.folder, warehouse.folder)
    with_text_df = status_df.join(odd["sales_csv_lines"], ["file_name", "line_no"])
    rejected_df = with_text_df.filter("status <> 'ok'")
    quarantine = warehouse.table(
        "depot_quarantine", schema_of(line_text=TEXT, reason=TEXT)
    )
    assert sorted(collect_tuples(quarantine.read())) == sorted(
        collect_tuples(rejected_df, "line_text", "status")
    )


def test_every_order_line_is_priced_or_quarantined(odd, warehouse):
    priced_df = queries.priced_lines(odd.spark, odd.folder, warehouse.folder)
    unpriced_df = warehouse.table("unpriced_lines", TABLE_SCHEMAS["order_lines"]).read()
    assert 0 < unpriced_df.count() == odd["order_lines"].count() - priced_df.count()
    assert unpriced_df.join(odd["products"], "product_id").isEmpty()


def test_feed_merge_resumes_after_failure_and_is_idempotent(odd, warehouse):
    def run():
        return queries.sales_clean_incremental(odd.spark, odd.folder, warehouse.folder)

    table = current_sales.get_current_sales_table(warehouse)
    with fail_before_commit(warehouse, "sales_current", after=3):
        run()
    folders_after_failure = set(table.folders())
    assert_matches_reference_sql(run(), "sales_clean_incremental", odd.folder)
    folders_after_resume = set(table.folders())
    run()
    assert folders_after_failure < folders_after_resume == set(table.folders())


def test_merge_handles_overlapping_out_of_order_and_large_batches(
    odd, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    current_sales.initialize_from_export(warehouse, odd["sales_raw"], export_id="March")
    for batch_id, predicate in enumerate(["delivery_id >= 200", "delivery_id < 250"]):
        current_sales.merge_batch(
            warehouse, odd["sales_feed"].filter(predicate), Batch("resent", batch_id)
        )
    stored_df = current_sales.get_current_sales_table(warehouse).read()
    assert_matches_reference_sql(stored_df, "sales_clean_incremental", odd.folder)


def test_corrections_merge_is_atomic_and_idempotent(odd, warehouse):
    def run():
        return queries.sales_corrections_merge(odd.spark, odd.folder, warehouse.folder)

    with fail_before_commit(warehouse, "sales_corrected", after=1):
        run()
    uncorrected_df = (
        current_sales.get_corrected_sales_table(warehouse).read().drop("corrected")
    )
    assert_matches_reference_sql(uncorrected_df, "sales_clean", odd.folder)
    run()
    assert_matches_reference_sql(run(), "sales_corrections_merge", odd.folder)


def test_product_upsert_is_atomic_and_idempotent(odd, warehouse):
    def run():
        return queries.product_master_upsert(odd.spark, odd.folder, warehouse.folder)

    with fail_before_commit(warehouse, "products", after=1):
        run()
    assert_same_table(
        warehouse.source("products").read().toArrow(), odd["products"].toArrow()
    )
    merged_df = run()
    assert_matches_reference_sql(merged_df, "product_master_upsert", odd.folder)
    assert_same_table(
        run().toArrow(), merged_df.withColumn("outcome", lit("unchanged")).toArrow()
    )


def test_revenue_restatement_is_idempotent(odd, warehouse):
    revenue_table = restatement.monthly_revenue(warehouse)
    restatement.initialize_monthly_revenue(
        warehouse, odd["sales_raw"], odd.fingerprint("sales_raw")
    )
    initial_rows = set(collect_tuples(revenue_table.read()))
    changes_df = queries.monthly_revenue_restatement(
        odd.spark, odd.folder, warehouse.folder
    )
    restated_rows = set(collect_tuples(revenue_table.read()))
    assert {row[0] for row in restated_rows - initial_rows} == {
        row[0] for row in collect_tuples(changes_df)
    }
    assert restated_rows & initial_rows
    queries.monthly_revenue_restatement(odd.spark, odd.folder, warehouse.folder)
    assert sorted(collect_tuples(revenue_table.read()), key=sort_key) == sorted(
        restated_rows, key=sort_key
    )


def test_month_close_rerun_includes_late_arriving_lines_without_duplicates(
    odd, warehouse
):
    ledger_table = ledger.get_stock_ledger_table(warehouse)
    inventory_df = odd["inventory"]
    ledger.initialize_from_statement(
        warehouse, inventory_df, odd.fingerprint("inventory")
    )
    initial_folders = set(ledger_table.folders())
    early_feed_df = odd["sales_feed"].filter("delivery_id < 100")
    ledger.close_months(warehouse, inventory_df, odd["stock_receipts"], early_feed_df)

    added_df = queries.inventory_month_close(odd.spark, odd.folder, warehouse.folder)
    assert_matches_reference_sql(added_df, "inventory_month_close", odd.folder)
    assert_same_table(
        ledger_table.read().toArrow(), inventory_df.union(added_df).toArrow()
    )
    assert initial_folders < set(ledger_table.folders())


@pytest.mark.parametrize(
    "name", ["sales_clean_incremental", "monthly_revenue_restatement"]
)
def test_changed_export_reinitializes_stored_table(warehouse, tmp_path, name):
    feed = [make_delivery(1, "2024-02-01", sale("T3"))]
    data_dir = write_tables(
        tmp_path / "data", {"sales_raw": [sale("T1")], "sales_feed": feed}
    )
    QUERIES[name](warehouse.spark, data_dir, warehouse.folder)
    write_tables(tmp_path / "data", {"sales_raw": [sale("T2", net_revenue=7.0)]})
    result_df = QUERIES[name](warehouse.spark, data_dir, warehouse.folder)
    assert_matches_reference_sql(result_df, name, data_dir)
