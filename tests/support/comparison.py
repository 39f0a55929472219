"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()

# Fitted values and unrounded ratios allow floating-point error. Other columns must match exactly.
_APPROXIMATE_COLUMNS = {
    "amount",
    "bias",
    "cumulative_share",
    "forecast_revenue",
    "forecast_units",
    "intercept",
    "margin_pct",
    "mean_abs_error",
    "moving_avg_3m",
    "seasonal_index",
    "slope",
    "squared_error",
    "std_error",
    "trend_line",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the output of the reference SQL query ``name``."""
    assert_same_table(result_df.toArrow(), run_sql(DEFINITIONS[name], data_dir))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, including row order if ``ordered``."""
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"{_column_names_and_types(actual)} is not {_column_names_and_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: name in _APPROXIMATE_COLUMNS
    )
    row_lists = [table.select(sort_columns).to_pylist() for table in (actual, expected)]
    if not ordered:
        row_lists = [
            sorted(rows, key=lambda row: sort_key(row.values())) for rows in row_lists
        ]
    for actual_row, expected_row in zip(*row_lists):
        rows_match = all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in sort_columns
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def sort_key(values: Iterable) -> list:
    """Return a null-safe sort key for a row, ordering nulls first."""
    return [(value is not None, value) for value in values]


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(column: str, actual, expected) -> bool:
    if column in _APPROXIMATE_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-7)
    return actual == expected
