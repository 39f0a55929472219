"""Readers and writers for the supported table file formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StructType

from tallyard.functions.missing import nan_as_null
from tallyard.session import ensure_min_partitions
from tallyard.sources.csv_records import read_csv_records
from tallyard.sources.schemas import BIGINT, DOUBLE, TEXT, schema_of

# About a million sale lines in each format. A task needs roughly 300 MB to deduplicate them.
PARQUET_BYTES_PER_TASK = 16 * 2**20
CSV_BYTES_PER_TASK = 64 * 2**20

# Disable column pruning so queries on a few columns still validate the full header and rows.
_CSV_PARSE_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": "false",
    "escape": '"',
    "nanValue": "nan",
}
# Spark reads fields equal to nullValue (by default the empty string) as null. Any other value
# distinguishes quoted from unquoted empty fields; this sentinel uses a Unicode noncharacter.
_NULL_SENTINEL = "\ufdd0null\ufdd0"


@dataclass(frozen=True)
class Parquet:
    """Parquet format, used for every table that is queried downstream."""

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given files and folders, scaling parallelism to the input size."""
        rows = spark.read.schema(schema).parquet(*paths)
        _tune_partitions_for_scan(rows, PARQUET_BYTES_PER_TASK)
        return rows

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer for ``rows``."""
        return rows.write.format("parquet")


@dataclass(frozen=True)
class Csv:
    """CSV with a header and quotes escaped by doubling, for part files written by Spark.

    Strings keep their surrounding whitespace, backslashes and line breaks. Empty fields and
    NaN are read as null. A wrong header, a malformed row or a malformed number fails the read.
    Each file is written and read by a single task; use :class:`CsvExport` for external files.

    Attributes:
        keep_empty_text: Read ``""`` as an empty string and only an unquoted empty field as null.
    """

    keep_empty_text: bool = False

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given files and folders."""
        reader = spark.read.options(
            **_CSV_PARSE_OPTIONS,
            header=True,
            enforceSchema=False,
            multiLine=True,
            nullValue=_NULL_SENTINEL if self.keep_empty_text else "",
        )
        return _cast_to_schema(
            reader.csv(list(paths), _csv_read_schema(schema)), schema
        )

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a CSV writer for ``rows`` that writes one file per partition."""
        writer = with_plain_numbers(rows).write.format("csv")
        return writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


@dataclass(frozen=True)
class CsvExport:
    """Splittable reader for external files of any size in the same dialect as :class:`Csv`."""

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the given files and folders, scaling parallelism to the input size."""
        _tune_partitions_for_scan(spark.read.text(list(paths)), CSV_BYTES_PER_TASK)
        return self.parse(read_csv_records(spark, paths, schema.names), schema)

    def parse(self, records: DataFrame, schema: StructType) -> DataFrame:
        """Replace the raw ``record`` column with its parsed, typed fields."""
        fields = from_csv(
            "record", _csv_read_schema(schema).toDDL(), _CSV_PARSE_OPTIONS
        )
        parsed = (
            records.withColumn("record", fields).select("*", "record.*").drop("record")
        )
        return _cast_to_schema(parsed, schema)


FileFormat = Parquet | Csv

PARQUET = Parquet()
CSV = Csv()
LOSSLESS_CSV = Csv(keep_empty_text=True)
CSV_EXPORT = CsvExport()


def with_plain_numbers(rows: DataFrame) -> DataFrame:
    """Format doubles as readable strings, e.g. ``12500000.0`` instead of the JVM's ``1.25E7``."""
    double_columns = _columns_of_type(rows.schema, DOUBLE)
    return rows.withColumns(
        {name: _format_plain_decimal(rows[name]) for name in double_columns}
    )


def _tune_partitions_for_scan(df: DataFrame, bytes_per_task: int) -> None:
    """Scale the partition count to the scan size, taken from the file listing without reading rows."""
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if size_bytes > bytes_per_task:
        ensure_min_partitions(df.sparkSession, ceil(size_bytes / bytes_per_task))


def _columns_of_type(schema: StructType, kind: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == kind]


def _csv_read_schema(schema: StructType) -> StructType:
    column_types = {field.name: field.dataType for field in schema}
    return schema_of(
        **column_types | dict.fromkeys(_columns_of_type(schema, BIGINT), TEXT)
    )


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    bigint_columns = {
        name: _parse_bigint(name) for name in _columns_of_type(schema, BIGINT)
    }
    double_columns = {
        name: nan_as_null(col(name)) for name in _columns_of_type(schema, DOUBLE)
    }
    return rows.withColumns(bigint_columns | double_columns)


def _parse_bigint(name: str) -> Column:
    """Parse a string column as bigint. pandas writes 6 as ``6.0`` in columns with nulls."""
    text = col(name)
    digits = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    parse_error = raise_error(concat(lit(f"{name} is not a whole number: "), text))
    return coalesce(digits.try_cast(BIGINT), when(text.isNotNull(), parse_error))


def _format_plain_decimal(value: Column) -> Column:
    decimal_text = value.try_cast("decimal(38,10)").cast("string")
    formatted = when(
        F.abs(value) >= 1e7, regexp_replace(decimal_text, r"(\.[0-9]+?)0*$", "$1")
    )
    return coalesce(formatted, value.cast("string"))
