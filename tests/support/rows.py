"""Build small test tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.sources.schemas import TABLE_SCHEMAS


def sale(transaction_id: str, **changes) -> dict:
    """Build a sale line from valid defaults, overridden by ``changes``."""
    return {
        "transaction_id": transaction_id,
        "date": "2024-01-15",
        "product_id": "P1",
        "customer_id": "C1",
        "quantity": 1,
        "unit_price": 100,
        "discount_pct": 0.0,
        "net_revenue": 100.0,
        "unit_cost": 60,
        "total_cost": 60,
    } | changes


def make_delivery(delivery_id: int, received_at: str, line: dict) -> dict:
    """Build a sales feed record by adding delivery metadata to a sale line."""
    return line | {
        "delivery_id": delivery_id,
        "received_at": datetime.fromisoformat(received_at),
    }


def get_month_label(offset: int, year: int = 2024) -> str:
    """Return the ``YYYY-MM`` label for ``offset`` months after January of ``year``."""
    return f"{year + offset // 12}-{offset % 12 + 1:02d}"


def to_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema. Tuples fill leading columns in order."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``."""
    return spark.createDataFrame(to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable], part: int = 0) -> str:
    """Write one Parquet part file for each table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow_table(name, rows), table_dir / f"part-{part}.parquet")
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
