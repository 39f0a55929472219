"""Test that scalable plans match standard window results and that the queries use those plans."""

from __future__ import annotations

import io
import re
from collections import Counter
from concurrent.futures import wait
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyard.catalog import QUERIES
from tallyard.operators import queries, recovery
from tallyard.plans import joins
from tallyard.plans.concurrency import run_concurrently
from tallyard.plans.ordering import (
    with_file_order_row_number,
    top_per_group,
    with_running_totals,
)
from tallyard.plans.reuse import cached
from tallyard.plans.series import fill_gaps
from tallyard.sources.formats import CSV, PARQUET
from tests.support.comparison import assert_same_table
from tests.support.rows import sale, table, collect_tuples
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session

OPERATOR_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
# These broadcasts are bounded to one row per partition or a fixed row count.
BOUNDED_BROADCAST = re.compile("_slice|cutoff_slot")
CLEANING_SHUFFLE = re.compile(r"- Exchange hashpartitioning\(line#")


@pytest.fixture(scope="module")
def scores(spark):
    """Return a skewed DataFrame with tied scores and a null group key in half of the rows."""
    group = when(col("id") % 2 == 0, col("id") % 7).alias("group")
    return spark.range(3000, numPartitions=5).select(
        "id", group, (F.hash("id") % 9).alias("score")
    )


@pytest.fixture(scope="module")
def large_table_plans(spark, odd_dir, started):
    def inspect_plan(name: str) -> tuple[str, int]:
        result_df = QUERIES[name](
            create_isolated_session(spark, LARGE_DATA_CONF), odd_dir
        )
        return get_query_plan(result_df), count_cleaning_shuffles(result_df)

    test_func = test_large_tables_get_no_pairing_forced_broadcast_or_row_python
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        futures = started(test_func, inspect_plan, "name")
        wait(futures.values())
    return futures


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_cleaning_shuffles(df) -> int:
    """Count shuffles of full sales rows. Exchange reuse is only visible after execution."""
    planned_shuffles = len(CLEANING_SHUFFLE.findall(get_query_plan(df)))
    if planned_shuffles <= 1:
        return planned_shuffles
    df.collect()
    return len(
        CLEANING_SHUFFLE.findall(
            get_query_plan(df).partition("\n+- == Initial Plan ==")[0]
        )
    )


def test_running_totals_match_standard_window(scores):
    order_by = [desc("score"), asc("id")]
    session = create_isolated_session(
        scores.sparkSession, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "9"}
    )
    df = session.createDataFrame(scores.toArrow())
    actual_df = with_running_totals(
        df, order_by, {"so_far": col("score")}, group=["group"]
    )
    expected_total = F.sum("score").over(Window.partitionBy("group").orderBy(*order_by))
    assert_same_table(
        actual_df.toArrow(), scores.withColumn("so_far", expected_total).toArrow()
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_matches_standard_window_using_partial_limits(scores, limit):
    actual_df = top_per_group(
        scores, ["group"], [desc("score")], ["id"], limit, "place"
    )
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("score"), "id"))
    expected_df = scores.withColumn("place", rank.cast("bigint")).filter(
        col("place") <= limit
    )
    assert re.search(
        r"WindowGroupLimit .* Partial|hashpartitioning\(group.*_heat",
        get_query_plan(actual_df),
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize(("file_format", "files"), [(CSV, 1), (CSV, 12), (PARQUET, 12)])
def test_row_numbers_are_consecutive_across_sorted_files(
    scores, warehouse, file_format, files
):
    sorted_df = scores.repartitionByRange(files, "id").sortWithinPartitions("id")
    numbered_df = with_file_order_row_number(
        warehouse.store("sorted", sorted_df, file_format)
    )
    assert sorted(collect_tuples(numbered_df, "id", "row_no")) == [
        (n, n + 1) for n in range(3000)
    ]


def test_fill_gaps_includes_leading_and_trailing_months(spark):
    series_df = spark.sql(
        "VALUES ('a', 2, 5, 'x'), ('a', 4, 7, 'y') AS t(key, month_no, units, note)"
    )
    filled_df = fill_gaps(series_df, ["key"], first=lit(1), last=lit(5), zero=["units"])
    expected = [(1, 0, None), (2, 5, "x"), (3, 0, None), (4, 7, "y"), (5, 0, None)]
    assert sorted(collect_tuples(filled_df, "month_no", "units", "note")) == expected


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = create_isolated_session(spark, LARGE_DATA_CONF | skew_conf)
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    skewed_df = session.range(60_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(
        count("*") - F.max("count"), F.max("value")
    )
    assert {row[1] for row in result_df.collect()} == {0}
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_repair_lines_distributes_skewed_ids_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    session = create_isolated_session(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}
    )
    expected_ids = {"C1": "C1", " c1": "C1", "C9": "C9", None: None, "c2": "C2"}
    raw_ids = ["C1", " c1", "C9", None] * 500 + ["c2"]
    rows = [
        sale(f"T{n:04d}", product_id="p1", customer_id=key)
        for n, key in enumerate(raw_ids)
    ]
    master_dfs = table(session, "products", [("P1",)]), table(
        session, "customers", [("C1",), ("C2",)]
    )
    with cached(
        recovery.repair_lines(table(session, "sales_raw", rows), *master_dfs)
    ) as repairs_df:
        ids = collect_tuples(
            repairs_df, "new.transaction_id", "new.product_id", "new.customer_id"
        )
        rows_per_partition = Counter(
            collect_tuples(repairs_df.select(spark_partition_id()))
        )
    assert sorted(ids) == [
        (row["transaction_id"], "P1", expected_ids[row["customer_id"]]) for row in rows
    ]
    assert max(rows_per_partition.values()) < len(rows) / 6


def test_fits_broadcast_accounts_for_string_length(spark):
    df = spark.range(1000)
    assert joins.fits_broadcast(df) and joins.fits_broadcast(df.limit(0))
    assert not joins.fits_broadcast(df.withColumn("text", repeat(lit("x"), 40_000)))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])


@pytest.mark.parametrize("name", OPERATOR_QUERIES)
def test_large_tables_get_no_pairing_forced_broadcast_or_row_python(
    large_table_plans, name
):
    plan, shuffle_count = large_table_plans[(name,)].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert all(map(BOUNDED_BROADCAST.search, re.findall("BroadcastHashJoin .*", plan)))
    # The outlier query's second shuffle only contains the few high-quantity rows.
    assert shuffle_count <= (2 if name == "quantity_outliers" else 1)


@pytest.mark.parametrize("name", ["category_growth", "discount_margin_profile"])
def test_sales_are_aggregated_by_product_before_master_join(spark, odd_dir, name):
    plan = get_query_plan(
        QUERIES[name](create_isolated_session(spark, LARGE_DATA_CONF), odd_dir)
    )
    join_input_plan = CLEANING_SHUFFLE.split(
        plan.partition("SortMergeJoin [product_id")[2]
    )[0]
    assert "HashAggregate(keys=[product_id" in join_input_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    session = create_isolated_session(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    active_plan = get_query_plan(queries.active_customers_by_month(session, sample_dir))
    assert "GreaterThan(quantity,0)" in active_plan
    assert (
        "ReadSchema: struct<date:string,customer_id:string,quantity:bigint>"
        in active_plan
    )
    at_risk_plan = get_query_plan(queries.at_risk_inventory(session, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(month", at_risk_plan)


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("line_amount_audit", "Filter .*>= 0.01"),
        ("orphan_keys", "BroadcastHashJoin .*LeftAnti"),
        ("sale_date_repairs", "Filter .*RLIKE"),
        ("category_growth", "Filter .*RLIKE"),
    ],
)
def test_irrelevant_rows_are_filtered_before_cleaning_shuffle(
    spark, sample_dir, name, step
):
    _, pre_shuffle_plan, *_ = CLEANING_SHUFFLE.split(
        get_query_plan(QUERIES[name](spark, sample_dir))
    )
    assert re.search(step, pre_shuffle_plan.partition("FileScan")[0])
