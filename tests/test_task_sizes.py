"""Test that task count scales with table size while the data per task stays bounded."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import wait

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyard import Dataset, Warehouse
from tallyard.catalog import QUERIES
from tallyard.jobs.analysis import run_analysis
from tallyard.operators.cleaning import clean_sales
from tallyard.sources import formats
from tallyard.sources.schemas import SOURCE_TABLES
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import sale, collect_tuples, write_tables
from tests.support.sessions import create_isolated_session

FILES, LINES_PER_FILE = 12, 100
# With these settings, Spark defaults to a single task for every scan and shuffle.
SINGLE_CORE_CONF = {
    "spark.sql.leafNodeDefaultParallelism": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
CLEANING_QUERIES = [
    "sales_consolidation_run",
    "sales_rejects",
    "dashboard_build",
    "dashboard_charts",
    "report_export",
    "revenue_bridge",
    "sales_clean",
    "sales_clean_incremental",
    "kpi_summary",
    "monthly_revenue_trend",
    "monthly_trend_with_ma",
    "product_abc_classes",
    "top_ten_products",
    "revenue_forecast_backtest",
    "revenue_forecast_next3",
    "seasonal_profile",
    "customer_clusters",
    "customer_segment",
]


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    """Write the source tables and set the target bytes per task to the size of one sales file."""
    data_dir = tmp_path_factory.mktemp("export")
    write_tables(data_dir, generate_edge_case_tables())
    for part in range(FILES):
        lines = [sale(f"T{part:02d}{n:03d}") for n in range(LINES_PER_FILE)]
        write_tables(data_dir, {"sales_raw": lines}, part)
    bytes_per_task = max(
        file.stat().st_size for file in (data_dir / "sales_raw.parquet").iterdir()
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(formats, "PARQUET_BYTES_PER_TASK", bytes_per_task)
        patch.setattr(formats, "CSV_BYTES_PER_TASK", bytes_per_task)
        yield str(data_dir)


@pytest.fixture(scope="module")
def stage_widths(spark, export_dir, started):
    def count_query_tasks(name: str) -> list[int]:
        session = create_isolated_session(spark, SINGLE_CORE_CONF)
        return count_tasks_per_stage(
            spark, name, lambda: QUERIES[name](session, export_dir).collect()
        )

    futures = started(
        test_queries_scan_and_merge_sales_in_many_tasks, count_query_tasks, "name"
    )
    wait(futures.values())
    return futures


def count_tasks_per_stage(spark, job_group: str, action) -> list[int]:
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [stage.numCompletedTasks for stage in stages if stage]


def count_rows_per_partition(df) -> list[int]:
    return list(Counter(collect_tuples(df.select(spark_partition_id()))).values())


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_scan_and_cleaning_partition_sizes_are_bounded(spark, export_dir, coalescing):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": coalescing,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    raw_df = Dataset(
        create_isolated_session(spark, SINGLE_CORE_CONF | conf), export_dir
    )["sales_raw"]
    for counts in count_rows_per_partition(raw_df), count_rows_per_partition(
        clean_sales(raw_df)
    ):
        assert sum(counts) == FILES * LINES_PER_FILE
        assert max(counts) < 1.5 * LINES_PER_FILE


def test_session_conf_is_unchanged_when_parallelism_is_sufficient(spark, export_dir):
    high_parallelism_conf = {
        "spark.sql.files.minPartitionNum": "50",
        "spark.sql.shuffle.partitions": "50",
    }
    session = create_isolated_session(spark, high_parallelism_conf)
    original_conf = session.conf.getAll
    assert Dataset(session, export_dir)["sales_raw"].count() == FILES * LINES_PER_FILE
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", CLEANING_QUERIES)
def test_queries_scan_and_merge_sales_in_many_tasks(stage_widths, name):
    assert sum(num_tasks >= FILES for num_tasks in stage_widths[(name,)].result()) >= 2


def test_analysis_cleans_single_large_csv_in_parallel(spark, export_dir, tmp_path):
    dataset = Dataset(create_isolated_session(spark, SINGLE_CORE_CONF), export_dir)
    for name in SOURCE_TABLES:
        formats.CSV.writer(dataset[name].coalesce(1)).save(f"{tmp_path}/{name}.csv")
    warehouse = Warehouse(
        create_isolated_session(spark, SINGLE_CORE_CONF), f"{tmp_path}/warehouse"
    )
    run_analysis(warehouse.spark, str(tmp_path), warehouse.folder)
    clean_df = warehouse.sales_clean.read()
    assert clean_df.count() == FILES * LINES_PER_FILE
    assert len(clean_df.inputFiles()) >= FILES
