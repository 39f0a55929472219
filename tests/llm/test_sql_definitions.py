"""Tests that corpus queries expressible in plain SQL exactly match their SQL definitions."""

from __future__ import annotations

from importlib.resources import files

import pytest

from tallyard.llm import queries
from tests.support.comparison import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.benchmark_contamination]
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    sql = (files("tallyard.llm") / "sql" / f"{query.__name__}.sql").read_text()
    assert_same_table(query(spark, sample_dir).toArrow(), run_sql(sql, sample_dir))
