"""Shared fixtures: a single Spark session and the test datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard import Dataset, Warehouse, build_session
from tallyard.catalog import QUERIES
from tallyard.operators.cleaning import clean_sales
from tallyard.sources.folders import Folder
from tallyard.sources.schemas import TABLE_SCHEMAS
from tests.support.comparison import sort_key
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.stops import publish_unless_trapped
from tests.support.worked import MASTER_TABLES

# Tests run thousands of tiny plans, so favor fast compilation and low memory use over peak throughput.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
)
# On a local disk, the default manager spawns several processes for every file that it renames.
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER,
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(scope="session")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def sample_clean(sample):
    return Warehouse.open(sample.spark, None).store(
        "clean", clean_sales(sample["sales_raw"])
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables plus small master tables, sorting rows and rounding floats."""

    def run_query(name: str, **tables) -> list[tuple]:
        rows = QUERIES[name](
            spark, write_tables(tmp_path, MASTER_TABLES | tables)
        ).collect()
        rounded = [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        ]
        return sorted(rounded, key=sort_key)

    return run_query


@pytest.fixture(scope="module")
def stoppable():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_unless_trapped)
        yield


@pytest.fixture(scope="module")
def started(request):
    """Submit ``run_case`` to a thread pool for each selected test case and return futures by case.

    A query on small tables uses only one core, so running several concurrently is much faster.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_func, run_case, *param_names: str) -> dict:
        selected = [
            item for item in request.session.items if item.function is test_func
        ]
        cases = [
            tuple(item.callspec.params[name] for name in param_names)
            for item in selected
        ]
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
