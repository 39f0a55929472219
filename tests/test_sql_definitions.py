"""Test that every query with a reference SQL definition returns exactly the same rows as the SQL.

Each query runs on sample, small edge-case and empty tables. The edge-case tables use the
large-table execution plans: shuffle joins and no partition coalescing.
"""

from __future__ import annotations

import pytest

from tallyard.catalog import QUERIES
from tests.support.comparison import DEFINITIONS, assert_same_table, run_sql
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session

ORDERED_QUERIES = {
    "at_risk_inventory",
    "city_performance",
    "customer_segment",
    "monthly_revenue_trend",
    "monthly_trend_with_ma",
    "revenue_by_category",
    "revenue_forecast_next3",
    "sales_sample",
    "top_ten_products",
}


@pytest.fixture(scope="module")
def results(spark, folders, started):
    def run_query(name: str, tables: str):
        session = create_isolated_session(
            spark, LARGE_DATA_CONF if tables == "odd" else {}
        )
        return QUERIES[name](session, folders[tables]).toArrow()

    return started(test_query_matches_its_definition, run_query, "name", "tables")


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
def test_query_matches_its_definition(results, folders, name, tables):
    expected = run_sql(DEFINITIONS[name], folders[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_table(
        results[name, tables].result(), expected, ordered=name in ORDERED_QUERIES
    )
