"""The warehouse folder where jobs store their tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.sources.folders import new_work_folder
from tallyard.sources.formats import CSV, PARQUET, FileFormat
from tallyard.sources.schemas import REPORT_SCHEMAS, SALES, TABLE_SCHEMAS
from tallyard.sources.tables import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Stored tables under ``folder``, which must be accessible to every executor.

    Rerunning a job on the same warehouse resumes from or overwrites its previous output.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None) -> Warehouse:
        """Open the warehouse at ``folder``, defaulting to a new one in the shared folder."""
        return cls(spark, folder or new_work_folder(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        partition_by: Column | None = None,
    ) -> StoredTable:
        """Return a handle to table ``name``, which need not exist yet."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, file_format, partition_by
        )

    def store(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema, file_format)
        table.replace(df)
        return table.read()

    def folders(self, name: str) -> list[str]:
        """Return the current data folders of table ``name``, for other tools to read."""
        return self.table(name, StructType()).folders()

    def source(self, name: str) -> StoredTable:
        """Return the loaded copy of an input table."""
        return self.table(name, TABLE_SCHEMAS[name])

    def report(self, name: str) -> StoredTable:
        """Return a CSV report table of the periodic analysis."""
        return self.table(f"reports/{name}", REPORT_SCHEMAS[name], CSV)

    @property
    def sales_clean(self) -> StoredTable:
        """The cleaned sales table that all sales reports are built from."""
        return self.table("sales_clean", SALES)
