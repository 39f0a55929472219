"""Batch and streaming access to a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tallyard.sources.folders import Folder
from tallyard.sources.formats import CSV_EXPORT, PARQUET, CsvExport, Parquet
from tallyard.sources.schemas import TABLE_SCHEMAS
from tallyard.sources.tables import batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse

# Maximum input size per micro-batch; any remaining backlog is processed in later batches.
DEFAULT_BATCH_BYTES = 256 * 2**30


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader for new files of any age, limited to ``batch_bytes`` per trigger.

    By default Spark skips files a week older than the newest, and moving a file preserves its
    modification time.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``folder``.

    ``data["products"]`` reads the first source that exists: the loaded table, if the folder is a
    warehouse; a file or folder named ``products.parquet``; or ``products.csv``.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        file_format, paths = self.locate(table)
        return file_format.read(self.spark, paths, TABLE_SCHEMAS[table])

    def locate(self, table: str) -> tuple[Parquet | CsvExport, list[str]]:
        """Return a table's file format and paths."""
        root = Folder(self.spark, self.folder)
        if root.has(table) and (
            stored_paths := Warehouse(self.spark, self.folder).folders(table)
        ):
            return PARQUET, stored_paths
        if root.has(f"{table}.parquet"):
            return PARQUET, [f"{self.folder}/{table}.parquet"]
        if root.has(f"{table}.csv"):
            return CSV_EXPORT, [f"{self.folder}/{table}.csv"]
        raise FileNotFoundError(
            f"{self.folder} has no table {table}, stored or as Parquet or CSV."
        )

    def fingerprint(self, table: str) -> str:
        """Return a hash that changes with a table's files, without reading their contents."""
        if (
            stored_fingerprint := Warehouse(self.spark, self.folder)
            .source(table)
            .fingerprint()
        ):
            return stored_fingerprint
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(self.locate(table)[1])
        metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(files.agg(metadata_hash).first()[0])

    def stored_clean_sales(self) -> DataFrame | None:
        """Return the warehouse's cleaned sales if built from its latest load, otherwise None."""
        warehouse = Warehouse(self.spark, self.folder)
        raw_fingerprint = warehouse.source("sales_raw").fingerprint()
        clean_table = warehouse.sales_clean
        return (
            clean_table.read()
            if raw_fingerprint
            and clean_table.has_applied(batch_from_fingerprints(raw_fingerprint))
            else None
        )

    def stream(self, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Read ``<table>.parquet`` as a stream, limited to ``batch_bytes`` per micro-batch."""
        if not Folder(self.spark, self.folder).has(f"{table}.parquet"):
            raise FileNotFoundError(f"{self.folder} has no {table}.parquet to follow.")
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return (
            file_stream_reader(self.spark, batch_bytes)
            .schema(TABLE_SCHEMAS[table])
            .parquet(pattern)
        )
