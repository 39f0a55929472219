"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from tallyard import Dataset, Warehouse
from tallyard.catalog import QUERIES
from tallyard.sources.schemas import SALE_COLUMNS
from tallyard.streaming import daily, depots, queries, reports
from tallyard.streaming.runner import StreamRunner
from tallyard.streaming.state import new_clean_lines
from tests.support.comparison import assert_matches_reference_sql
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import make_delivery, sale, collect_tuples, write_tables
from tests.support.stops import fail_after_commit

pytestmark = pytest.mark.usefixtures("stoppable")

# Maps each stream to the first table its micro-batches write to.
STREAM_OUTPUT_TABLES = {
    "stream_sales_clean": "sales_clean",
    "stream_latest_transactions": "latest_transactions",
    "stream_monthly_revenue": "monthly_revenue",
    "stream_revenue_by_category": "revenue_by_category",
    "stream_city_performance": "city_performance",
    "stream_daily_close": "late_lines",
    "stream_quality_monitor": "feed_quality",
    "stream_top_products": "daily_product_sales",
    "stream_stock_alerts": "stock_movements",
}


def backdate(path: Path, days: int) -> None:
    """Backdate a file's timestamps to simulate it arriving long after it was written."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory, stoppable, started):
    """Run each stream on three progressively older deliveries, failing midway through the second."""
    temp_dir = tmp_path_factory.mktemp("resumed")

    def run_with_restart(name: str):
        session = spark.newSession()
        folder = temp_dir / name
        tables = generate_edge_case_tables()
        warehouse = Warehouse(session, str(folder / "warehouse"))
        stream_tables = {
            table: tables.pop(table) for table in ("sales_feed", "stock_receipts")
        }
        data_dir = write_tables(folder, tables)

        def write_and_run(part: int):
            write_tables(
                folder,
                {table: rows[part::3] for table, rows in stream_tables.items()},
                part,
            )
            for file in folder.glob(f"*.parquet/part-{part}.parquet"):
                backdate(file, days=30 * part)
            return QUERIES[name](session, data_dir, warehouse.folder)

        write_and_run(0)
        with fail_after_commit(warehouse, f"live/{STREAM_OUTPUT_TABLES[name]}"):
            write_and_run(1)
        return write_and_run(2), data_dir

    return started(
        test_a_batch_that_is_replayed_after_a_stop_counts_once, run_with_restart, "name"
    )


@pytest.mark.parametrize("name", STREAM_OUTPUT_TABLES)
def test_a_batch_that_is_replayed_after_a_stop_counts_once(resumed, name):
    result_df, data_dir = resumed[(name,)].result()
    assert_matches_reference_sql(result_df, name, data_dir)


def test_running_stream_updates_table_as_files_arrive(spark, warehouse, tmp_path):
    staging_dir = tmp_path / "staged"
    data_dir = tmp_path / "data"
    first_sale = sale("T1", net_revenue=10.25)
    late_sale = sale("T2", date="2023-12-31")
    write_tables(data_dir, {"sales_feed": [make_delivery(1, "2024-01-15", first_sale)]})
    later_deliveries = [
        make_delivery(2, "2024-06-01", first_sale),
        make_delivery(3, "2024-06-01", late_sale),
    ]
    write_tables(staging_dir, {"sales_feed": later_deliveries}, part=1)

    runner = StreamRunner(warehouse, interval="100 milliseconds")
    view = reports.start_monthly_revenue_stream(
        runner, Dataset(spark, str(data_dir)).stream("sales_feed")
    )
    try:
        runner.catch_up()
        assert collect_tuples(view.read()) == [("2024-01", 1, 10)]
        file = Path("sales_feed.parquet", "part-1.parquet")
        (data_dir / file).hardlink_to(staging_dir / file)
        runner.catch_up()
        assert sorted(collect_tuples(view.read())) == [
            ("2023-12", 1, 100),
            ("2024-01", 1, 10),
        ]
    finally:
        runner.stop()


def test_backlog_is_processed_in_multiple_batches(spark, warehouse, tmp_path):
    for part in range(3):
        write_tables(
            tmp_path,
            {"sales_feed": [make_delivery(part, "2024-01-15", sale("T1"))]},
            part,
        )
    runner = StreamRunner(warehouse)
    feed_df = Dataset(spark, str(tmp_path)).stream("sales_feed", batch_bytes=1)
    assert collect_tuples(
        reports.start_monthly_revenue_stream(runner, feed_df).read()
    ) == [("2024-01", 1, 100)]
    assert [progress.numInputRows for progress in runner.queries[0].recentProgress] == [
        1,
        1,
        1,
    ]


def test_batch_is_recomputed_identically_after_cache_eviction(
    spark, warehouse, tmp_path
):
    batch_reads = []

    def read_twice(batch_df, _batch):
        first_read = sorted(collect_tuples(batch_df, "transaction_id"))
        batch_reads.append(
            (
                first_read,
                sorted(
                    collect_tuples(batch_df.unpersist(blocking=True), "transaction_id")
                ),
            )
        )

    for part, txn_ids in enumerate([("T1", "T2"), ("T2", "T3"), ("T3", "T4")]):
        deliveries = [
            make_delivery(2 * part + i, "2024-01-15", sale(txn_id))
            for i, txn_id in enumerate(txn_ids)
        ]
        dataset = Dataset(
            spark, write_tables(tmp_path / "data", {"sales_feed": deliveries}, part)
        )
        new_lines_df = new_clean_lines(dataset.stream("sales_feed"))
        StreamRunner(warehouse).each_batch("lost", new_lines_df, read_twice)
    assert batch_reads == [
        (expected, expected) for expected in ([("T1",), ("T2",)], [("T3",)], [("T4",)])
    ]


def test_transaction_is_counted_once_per_city(spark, warehouse, tmp_path):
    cities = {"C1": "Agra", "C2": "Agra", "C3": None, "C4": None}
    write_tables(
        tmp_path / "data", {"customers": [(key, "Shop", cities[key]) for key in cities]}
    )

    def write_and_run(part: int, *txn_customer_pairs: str):
        lines = [sale(pair[:2], customer_id=pair[3:]) for pair in txn_customer_pairs]
        deliveries = [
            make_delivery(9 * part + i, "2024-01-15", line)
            for i, line in enumerate(lines)
        ]
        data_dir = write_tables(tmp_path / "data", {"sales_feed": deliveries}, part)
        return set(
            collect_tuples(
                queries.stream_city_performance(spark, data_dir, warehouse.folder)
            )
        )

    assert write_and_run(0, "T1 C2", "T2 unlisted") == {("Agra", 100, 1, 1)}
    with fail_after_commit(warehouse, "live/further_cities"):
        write_and_run(1, "T1 C1", "T1 C3", "T2 C1")
    final_rows = write_and_run(2, "T1 C4", "T2 C2", "T1 C2")
    assert final_rows == {("Agra", 400, 2, 2), (None, 200, 1, 2)}


def test_late_line_is_reclassified_when_earlier_duplicate_arrives(
    spark, warehouse, tmp_path
):
    def write_and_run(part: int, *deliveries):
        data_dir = write_tables(tmp_path / "data", {"sales_feed": deliveries}, part)
        daily_df = queries.stream_daily_close(spark, data_dir, warehouse.folder)
        late_ids = collect_tuples(daily.late_lines(warehouse).read(), "transaction_id")
        return collect_tuples(daily_df, "on_time_lines", "late_lines"), sorted(late_ids)

    late_deliveries = [make_delivery(n, "2024-01-18", sale(f"T{n}")) for n in (1, 2)]
    assert write_and_run(0, *late_deliveries) == ([(0, 2)], [("T1",), ("T2",)])
    duplicates = make_delivery(3, "2024-01-17 23:59:59", sale("T1")), make_delivery(
        4, "2024-02-01", sale("T2")
    )
    assert write_and_run(1, *duplicates) == ([(1, 1)], [("T2",)])


def test_stock_alert_is_raised_by_sales_and_cleared_by_receipts(
    spark, warehouse, tmp_path
):
    def write_and_run(part: int, **tables):
        data_dir = write_tables(tmp_path / "data", tables, part)
        alerts_df = queries.stream_stock_alerts(spark, data_dir, warehouse.folder)
        return dict(collect_tuples(alerts_df, "product_id", "stock"))

    inventory_rows = [
        ("P1", "2023-12", 0, 0, 0, 12, 10),
        ("P2", "2023-12", 0, 0, 0, 3, 10),
    ]
    master_tables = {"inventory": inventory_rows, "products": [("P1",), ("P2",)]}
    sale_delivery = make_delivery(1, "2024-01-15", sale("T1", quantity=20))
    receipt = (1, sale_delivery["received_at"], "P1", 18)
    assert write_and_run(0, **master_tables, sales_feed=[], stock_receipts=[]) == {
        "P2": 3
    }
    assert write_and_run(1, sales_feed=[sale_delivery]) == {"P1": 0, "P2": 3}
    assert write_and_run(2, stock_receipts=[receipt]) == {"P2": 3}


def test_new_stock_count_supersedes_earlier_movements(spark, warehouse, tmp_path):
    def write_and_run(part: int, **tables):
        data_dir = write_tables(tmp_path / "data", tables, part)
        return collect_tuples(
            queries.stream_stock_alerts(spark, data_dir, warehouse.folder)
        )

    def make_sales_feed(delivery_id: int, day: str, quantity: int):
        return [
            make_delivery(
                delivery_id, day, sale(f"T{delivery_id}", date=day, quantity=quantity)
            )
        ]

    initial_tables = {
        "products": [("P1",)],
        "stock_receipts": [],
        "sales_feed": make_sales_feed(1, "2024-01-15", 20),
    }
    assert (
        write_and_run(
            0, inventory=[("P1", "2023-12", 0, 0, 0, 40, 10)], **initial_tables
        )
        == []
    )
    recount = [("P1", "2024-01", 0, 0, 0, 20, 10)]
    assert (
        write_and_run(
            1, inventory=recount, sales_feed=make_sales_feed(2, "2024-03-01", 1)
        )
        == []
    )
    recount = [("P1", "2024-02", 0, 0, 0, 10, 10)]
    assert write_and_run(2, inventory=recount) == [("P1", 0, 1, 9, 10)]


@pytest.mark.parametrize(
    "stream", ["latest_transactions", "daily_close", "top_products", "stock_alerts"]
)
def test_redelivery_with_new_line_does_not_rewrite_existing_rows(
    spark, warehouse, tmp_path, stream
):
    name = f"stream_{stream}"
    inventory_row = ("P1", "2023-12", 0, 0, 0, 5, 9)
    static_tables = {
        "products": [("P1",)],
        "inventory": [inventory_row],
        "stock_receipts": [],
    }
    write_tables(tmp_path / "data", static_tables)

    def write_and_run(part: int, *txn_ids: str) -> set[str]:
        late_rows = [
            make_delivery(9 * part + i, f"2024-02-0{part}", sale(txn_id))
            for i, txn_id in enumerate(txn_ids)
        ]
        data_dir = write_tables(tmp_path / "data", {"sales_feed": late_rows}, part)
        assert_matches_reference_sql(
            QUERIES[name](spark, data_dir, warehouse.folder), name, data_dir
        )
        return set(warehouse.folders(f"live/{STREAM_OUTPUT_TABLES[name]}"))

    assert write_and_run(1, "T1") < write_and_run(2, "T1", "T2")


def test_depot_loader_handles_extremely_large_amount(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The amount is synthetic test data.
    (landing_dir / "north.csv").write_text(
        f"D1,2024-01-05,P1,C1,2,100,10,{10**30},60,120"
    )
    files_df = depots.read_landing_stream(spark, str(landing_dir))
    load_log_df = depots.start_depot_exports_stream(
        StreamRunner(warehouse), files_df
    ).read()
    assert collect_tuples(load_log_df) == [("north.csv", 1, 0, 0, 1e30)]


def test_landing_files_are_loaded_exactly_once(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(filename: str, *lines: str):
        (landing_dir / filename).write_bytes("\r\n".join(lines).encode())
        backdate(landing_dir / filename, days=30 * len(os.listdir(landing_dir)))
        files_df = depots.read_landing_stream(spark, str(landing_dir))
        return depots.start_depot_exports_stream(
            StreamRunner(warehouse), files_df
        ).read()

    # The malformed lines are synthetic test data.
    valid_line = "D1,2024-01-05,P1,C1,2,100,10,180.10,60,120"
    write_and_run(
        "north 1+1%.csv", "\ufeff" + ",".join(SALE_COLUMNS), valid_line, valid_line, ""
    )
    with fail_after_commit(warehouse, "live/depot_sales"):
        write_and_run("south.csv", valid_line, "export ended early")
    load_log_df = write_and_run("west.csv", valid_line.replace(",2,", ",two,"))

    assert sorted(collect_tuples(load_log_df)) == [
        ("north 1+1%.csv", 2, 0, 0, 360.2),
        ("south.csv", 1, 1, 0, 180.1),
        ("west.csv", 0, 0, 1, 0),
    ]
    assert (
        collect_tuples(
            depots.depot_sales_table(warehouse).read(), "quantity", "total_cost"
        )
        == [(2, 120)] * 3
    )
    assert sorted(collect_tuples(depots.depot_quarantine(warehouse).read())) == [
        ("south.csv", "export ended early", "bad_shape"),
        ("west.csv", valid_line.replace(",2,", ",two,"), "bad_number"),
    ]
