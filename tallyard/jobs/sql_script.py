"""Run the built-in business questions or a user-supplied SQL script as a single job."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib.resources import files
from itertools import groupby
from pathlib import PurePosixPath
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    map_from_arrays,
    posexplode,
)

from tallyard.plans.concurrency import run_concurrently
from tallyard.plans.joins import union_by_name
from tallyard.plans.ordering import with_file_order_row_number
from tallyard.sources.dataset import Dataset
from tallyard.sources.folders import Folder
from tallyard.sources.formats import PARQUET
from tallyard.sources.schemas import BIGINT, SOURCE_TABLES, TEXT, schema_of
from tallyard.sources.tables import StoredTable, empty_dataframe
from tallyard.sources.warehouse import Warehouse

# The (label, amount) columns used to summarize each built-in query's result.
HEADLINE_COLUMNS = {
    "revenue_by_category": ("category", "total_revenue"),
    "monthly_revenue_trend": ("month", "revenue"),
    "top_ten_products": ("product_name", "revenue"),
    "customer_segment": ("customer_type", "revenue"),
    "at_risk_inventory": ("product_id", "closing_stock"),
    "city_performance": ("city", "revenue"),
}

_CELLS_SCHEMA = schema_of(
    answer_no=BIGINT, row_no=BIGINT, column_name=TEXT, cell_value=TEXT
)
_STATEMENT_NAME = re.compile(r"^-- name: (\w+)\s*$", re.MULTILINE)
# Matches a line comment, block comment opener, quoted text, word or other non-whitespace character.
_TOKEN = re.compile(
    r"""--[^\n]*|/\*|[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\w+|\S""",
    re.DOTALL,
)
_BLOCK_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


class SqlScript(NamedTuple):
    """Semicolon-delimited Spark SQL statements, each optionally named by a ``-- name:`` line.

    ``${new_folder}`` expands to an unused warehouse directory, intended for persistent tables.
    """

    name: str
    text: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> SqlScript:
        """Read a script from any file system accessible to Spark."""
        folder, _, file = path.rpartition("/")
        return cls(
            PurePosixPath(file).stem, Folder(spark, folder or ".").read_text(file)
        )

    @classmethod
    def packaged(cls, name: str = "business_questions") -> SqlScript:
        """Load a script bundled with the package."""
        return cls(
            name, (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
        )

    def statements(self) -> Iterator[str]:
        """Split on semicolons outside quotes and comments, skipping comment-only statements."""
        start, pos, depth, has_code = 0, 0, 0, False
        while token := (_BLOCK_COMMENT_DELIMITER if depth else _TOKEN).search(
            self.text, pos
        ):
            pos = token.end()
            if token[0] in ("/*", "*/"):
                depth += 1 if token[0] == "/*" else -1
            elif token[0] == ";":
                if has_code:
                    yield self.text[start : token.start()].strip()
                start, has_code = pos, False
            elif not token[0].startswith("--"):
                has_code = True
        if has_code or depth:
            yield self.text[start:].strip()


@contextmanager
def source_database(data: Dataset, warehouse: Warehouse) -> Iterator[str]:
    """Create a temporary catalog database with the four source tables and drop it on exit."""
    database = f"tallyard_{uuid.uuid4().hex}"
    try:
        register_tables(data, warehouse, database)
        yield database
    finally:
        data.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def register_tables(data: Dataset, warehouse: Warehouse, database: str) -> None:
    """Create ``database`` in the catalog and register the four sources as external tables.

    Parquet files are referenced in place; CSV exports are loaded into the warehouse first.
    """
    data.spark.sql(
        f"CREATE DATABASE {database} LOCATION '{_escaped_location(warehouse, database)}'"
    )
    for name in SOURCE_TABLES:
        (file_format, paths), table = data.locate(name), warehouse.source(name)
        if file_format != PARQUET or len(paths) > 1:
            table.replace(file_format.read(data.spark, paths, table.schema))
            paths = table.folders()
        location = Folder(data.spark, paths[0]).uri()
        data.spark.catalog.createTable(
            f"{database}.{name}", location, "parquet", table.schema
        )


def run_script(
    warehouse: Warehouse, database: str, script: SqlScript | None = None
) -> dict[str, DataFrame]:
    """Run a script (the business questions by default) on ``database`` and return its results.

    Each query's full result is stored under its name, or as ``answer_<n>`` if unnamed. The results
    atomically replace those of the script's previous run, and only if every statement succeeds.
    Consecutive queries run concurrently. The script uses an isolated session, so its configuration
    and temporary views do not leak to the caller.
    """
    script, spark = script or SqlScript.packaged(), _create_isolated_session(
        warehouse.spark, database
    )
    run_id = uuid.uuid4().hex
    sql_text = script.text.replace(
        "${new_folder}", _escaped_location(warehouse, run_id)
    )
    numbered_statements = enumerate(script._replace(text=sql_text).statements(), 1)

    def run_query(step: tuple[int, str]) -> tuple[str, str]:
        folder = f"runs/{run_id}/{step[0]}"
        with _wrap_statement_errors(script, *step):
            _sanitize_for_parquet(spark.sql(step[1])).write.parquet(
                f"{index.path}/{folder}"
            )
        return step[1], folder

    index = _get_result_index_table(warehouse, script.name)
    folders = {}
    for is_query, steps in groupby(
        numbered_statements, lambda step: _is_query(spark, step[1])
    ):
        if is_query:
            for statement, folder in run_concurrently(spark, run_query, list(steps)):
                *_, name = f"answer_{len(folders) + 1}", *_STATEMENT_NAME.findall(
                    statement
                )
                folders[_make_unique_name(name, folders)] = folder
        else:
            for number, statement in steps:
                with _wrap_statement_errors(script, number, statement):
                    spark.sql(statement)
    # The caller's session may have stale cached file listings for tables that the script rebuilt.
    for table in spark.sql("SHOW TABLES").filter("NOT isTemporary").collect():
        warehouse.spark.catalog.refreshTable(f"{database}.{table.tableName}")
    entries = posexplode(map_from_arrays(lit([*folders]), lit([*folders.values()])))
    index.replace(
        spark.range(1, numPartitions=1).select(entries).toDF(*index.schema.names)
    )
    return read_script_results(warehouse, script.name)


def read_script_results(warehouse: Warehouse, script_name: str) -> dict[str, DataFrame]:
    """Return the results of a script's last successful run, keyed by name in query order."""
    index = _get_result_index_table(warehouse, script_name)
    entries = sorted(index.read().collect())
    return {
        name: index.spark.read.parquet(f"{index.path}/{folder}")
        for _, name, folder in entries
    }


def extract_headlines(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six built-in query results as ``report``, ``row_no``, ``label`` and ``amount``."""
    return union_by_name(
        with_file_order_row_number(results[name]).select(
            lit(name).alias("report"),
            "row_no",
            col(label_col).alias("label"),
            col(amount_col).cast("double").alias("amount"),
        )
        for name, (label_col, amount_col) in HEADLINE_COLUMNS.items()
    )


def unpivot_results(spark: SparkSession, results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per cell, with its result number, row number, column name and string value."""
    cell_dfs = [empty_dataframe(spark, _CELLS_SCHEMA)]
    for number, result_df in enumerate(results.values(), 1):
        renamed_df = result_df.toDF(
            *[f"column_{i}" for i in range(len(result_df.columns))]
        )
        values = array(*[col(name).cast(TEXT) for name in renamed_df.columns])
        cells = inline(arrays_zip(lit(result_df.columns), values))
        unpivoted_df = with_file_order_row_number(renamed_df).select(
            lit(number), "row_no", cells
        )
        cell_dfs.append(unpivoted_df.toDF(*_CELLS_SCHEMA.names))
    return union_by_name(cell_dfs)


def _get_result_index_table(warehouse: Warehouse, script_name: str) -> StoredTable:
    schema = schema_of(place=BIGINT, name=TEXT, folder=TEXT)
    return warehouse.table(f"answers/{script_name}", schema)


def _create_isolated_session(spark: SparkSession, database: str) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(database)
    return session


def _is_query(spark: SparkSession, statement: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException:
        return False
    return True


@contextmanager
def _wrap_statement_errors(
    script: SqlScript, number: int, statement: str
) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise RuntimeError(
            f"Statement {number} of {script.name} failed:\n{statement}"
        ) from error


def _sanitize_for_parquet(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast void columns to string, since Parquet supports neither."""
    names = []
    for name in df.columns:
        names.append(_make_unique_name(name, names))
    void_cols = [name for name, (_, dtype) in zip(names, df.dtypes) if dtype == "void"]
    return df.toDF(*names).withColumns(dict.fromkeys(void_cols, lit(None).cast(TEXT)))


def _make_unique_name(name: str, existing_names) -> str:
    while name.lower() in map(str.lower, existing_names):
        name += "_"
    return name


def _escaped_location(warehouse: Warehouse, name: str) -> str:
    """Return the URI of a catalog directory in the warehouse, escaped for a SQL string literal."""
    path = Folder(warehouse.spark, f"{warehouse.folder}/catalog/{name}").uri()
    return path.replace("\\", "\\\\").replace("'", "\\'")
