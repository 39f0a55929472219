"""Shared data and Spark session fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that plans queries on small tables as if the tables were large."""
    return create_isolated_session(spark, LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
