"""Tests for stored tables, file formats and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallyard.plans import joins
from tallyard.plans.reuse import checkpointed
from tallyard.sources.folders import Folder, shared_folder
from tallyard.sources.formats import CSV, CSV_EXPORT, LOSSLESS_CSV
from tallyard.sources.schemas import (
    BIGINT,
    INVENTORY,
    PRODUCTS,
    SALES,
    TABLE_SCHEMAS,
    schema_of,
)
from tallyard.sources.tables import MAX_LIVE_FOLDERS, Batch
from tallyard.streaming.state import append_batch
from tests.support.rows import sale, table, collect_tuples

KEY_COLUMNS = ["product_id", "month"]


@pytest.fixture
def ledger(spark, warehouse):
    stored_table = warehouse.table("ledger", INVENTORY, partition_by=col("month"))
    stored_table.replace(
        counts(spark, ("P1", "2024-01", 1), ("P1", "2024-02", 2), (None, None, 3))
    )
    return stored_table


def counts(spark, *rows):
    return table(spark, "inventory", rows)


def read_opening_stock(stored_table, partitions=None):
    return sorted(
        row[0] for row in collect_tuples(stored_table.read(partitions), "opening_stock")
    )


def test_unwritten_table_is_empty(warehouse):
    stored_table = warehouse.table("nothing", INVENTORY)
    assert not stored_table.exists()
    assert (
        stored_table.read().dtypes == counts(warehouse.spark).dtypes
        and read_opening_stock(stored_table) == []
    )


def test_table_can_be_replaced_from_itself_and_retains_old_files(ledger):
    folders_before = ledger.folders()
    ledger.replace(ledger.read().withColumn("opening_stock", col("opening_stock") * 10))
    assert read_opening_stock(ledger) == [10, 20, 30] and read_opening_stock(
        ledger, ["2024-02"]
    ) == [20]
    assert ledger.superseded_folders() == folders_before
    assert all(any(Path(folder).glob("*.parquet")) for folder in folders_before)


def test_failed_write_leaves_table_unchanged(ledger):
    failing_df = ledger.read().withColumn(
        "sold", raise_error(lit("lost")).cast("bigint")
    )
    for write in (
        ledger.replace,
        ledger.append,
        lambda df: ledger.merge(df, KEY_COLUMNS),
    ):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert read_opening_stock(ledger) == [1, 2, 3]


def test_batch_writes_are_idempotent(spark, ledger):
    for batch in (
        Batch("feed", 0),
        Batch("feed", 1),
        Batch("feed", 1),
        Batch("feed", 0),
    ):
        ledger.append(counts(spark, ("P2", "2024-01", 10 + batch.number)), batch)
    ledger.merge(
        counts(spark, ("P1", "2024-01", 99)), KEY_COLUMNS, batch=Batch("feed", 1)
    )
    assert read_opening_stock(ledger) == [1, 2, 3, 10, 11]
    assert ledger.has_applied(Batch("feed", 1)) and not ledger.has_applied(
        Batch("other", 0)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_merge_rewrites_only_affected_partitions(
    spark, ledger, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    january_folder, *other_folders = ledger.folders()
    ledger.merge(
        counts(spark, ("P1", "2024-02", 20), (None, None, 30), ("P2", "2024-03", 40)),
        KEY_COLUMNS,
    )
    assert read_opening_stock(ledger) == [1, 20, 30, 40]
    assert (
        january_folder in ledger.folders()
        and ledger.superseded_folders() == other_folders
    )


def test_compaction_preserves_rows_and_batch_history(spark, ledger):
    untouched_folders = ledger.folders()[1:]
    for batch_id in range(2):
        ledger.append(
            counts(spark, ("P2", "2024-01", 10 + batch_id)), Batch("feed", batch_id)
        )
    ledger.compact()
    assert read_opening_stock(ledger) == [1, 2, 3, 10, 11] and ledger.has_applied(
        Batch("feed", 1)
    )
    assert len(ledger.folders()) == 3 and set(untouched_folders) < set(ledger.folders())


def test_small_appends_are_compacted_without_rewriting_large_folder(spark, warehouse):
    stored_table = warehouse.table("numbers", schema_of(id=BIGINT))
    stored_table.append(spark.range(100_000))
    (large_folder,) = stored_table.folders()
    for batch_id in range(50):
        append_batch(
            stored_table, spark.range(1, numPartitions=1), Batch("feed", batch_id)
        )
        assert len(stored_table.folders()) <= MAX_LIVE_FOLDERS
    assert (
        large_folder in stored_table.folders()
        and stored_table.read().count() == 100_050
    )


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


@pytest.mark.parametrize("dialect", [CSV, LOSSLESS_CSV])
def test_csv_round_trips_edge_case_strings(spark, warehouse, dialect):
    # Synthetic names, each of which breaks at least one CSV reader.
    names = [
        '4" pipe, long',
        "back\\",
        '\\"',
        " padded ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "टाइल",
    ]
    names += ['"', '""', ",", "null", "\t", "x" * 200_000, None]
    rows = [(f"P{i:02d}", name, name, i, None) for i, name in enumerate(names)]
    stored_df = warehouse.store(
        "names", table(spark, "products", [*rows, ("Q", "")]), dialect
    )
    expected_empty = "" if dialect.keep_empty_text else None
    assert sorted(collect_tuples(stored_df)) == [
        *rows,
        ("Q", expected_empty, None, None, None),
    ]


def test_csv_amounts_round_trip_without_scientific_notation(spark, warehouse):
    amounts = [0.05, 9_999_999.99, 12_500_000.0, -123_456_789_012.34, 1e22]
    sales = [
        sale("T1", net_revenue=amount, discount_pct=float("nan")) for amount in amounts
    ]
    stored_table = warehouse.table("amounts", SALES, CSV)
    stored_table.replace(table(spark, "sales_raw", sales))
    assert dict(
        collect_tuples(stored_table.read(), "net_revenue", "discount_pct")
    ) == dict.fromkeys(amounts)
    assert not any(
        "E" in file.read_text()
        for file in Path(stored_table.folders()[0]).glob("*.csv")
    )


@pytest.mark.parametrize("dialect", [CSV, CSV_EXPORT])
def test_csv_reads_spreadsheet_export(spark, tmp_path, dialect):
    file = tmp_path / "customers.csv"
    file.write_bytes(
        '\ufeffcustomer_id,customer_type,city\r\nC1,,"Port ""A"", East"\r\n'.encode()
    )
    customers_df = dialect.read(spark, [str(file)], TABLE_SCHEMAS["customers"])
    assert collect_tuples(customers_df) == [("C1", None, 'Port "A", East')]


@pytest.mark.parametrize("dialect", [CSV, CSV_EXPORT])
def test_csv_reads_pandas_formatted_numbers(spark, tmp_path, dialect):
    lines = [",".join(SALES.names), "T1,,,,6.0,-7,nan,1e-2,,", "T2,,,,,0.0,NaN,5,,"]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    numbers = collect_tuples(
        dialect.read(spark, [str(tmp_path)], SALES), *SALES.names[4:8]
    )
    assert numbers == [(6, -7, None, 0.01), (None, 0, None, 5.0)]


@pytest.mark.parametrize(
    ("columns", "line", "error"),
    [
        (PRODUCTS.names[::-1], "1,2,3,4,5", "FAILED_READ_FILE"),
        (PRODUCTS.names, "P1,Pipe,Paint,1,2,3", "FAILED_READ_FILE"),
        (PRODUCTS.names, "P1,Pipe,Paint,one,2", "unit_cost is not a whole number: one"),
        (
            PRODUCTS.names,
            "P1,Pipe,Paint,1,2.5",
            "unit_price is not a whole number: 2.5",
        ),
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, columns, line, error):
    (tmp_path / "products.csv").write_text(",".join(columns) + "\n" + line)
    with pytest.raises(Exception, match=error):
        CSV.read(spark, [str(tmp_path)], PRODUCTS).collect()


def test_checkpoint_is_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpointed(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
