"""Command-line interface. Spark config comes from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyard.catalog import QUERIES, requires_warehouse
from tallyard.jobs.analysis import run_analysis
from tallyard.jobs.dashboard import SHEETS, build_charts, build_dashboard
from tallyard.jobs.loading import compute_control_totals, load_source_tables
from tallyard.jobs.publishing import publish_reports
from tallyard.jobs.sql_script import SqlScript, run_script, source_database
from tallyard.session import build_session
from tallyard.sources.dataset import Dataset
from tallyard.sources.formats import CSV, PARQUET, with_plain_numbers
from tallyard.sources.schemas import REPORT_SCHEMAS
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.depots import start_depot_exports_stream, read_landing_stream
from tallyard.streaming.runner import StreamRunner

_OUTPUT_FORMATS = {"parquet": PARQUET, "csv": CSV}
_TRUNCATE_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_query
        and options.warehouse
        and not requires_warehouse(options.name)
    ):
        parser.error(
            f"{options.name} stores no tables; use --output to keep its result"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyard", description="Sales, stock and forecast analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_list_queries.__doc__).set_defaults(
        run=_list_queries
    )

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to print of each table"
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one that 'list' shows"
    )
    query.add_argument("data", help="folder of <table>.parquet or <table>.csv inputs")
    query.add_argument(
        "--warehouse", help="folder for a job's tables; a rerun continues there"
    )
    query.add_argument("--output", help="new folder to write the whole result to")
    query.add_argument("--format", choices=_OUTPUT_FORMATS, default="parquet")

    for command in (
        add_command("load", _run_load),
        add_command("analyse", _run_analyse),
    ):
        command.add_argument("exports", help="folder of the four <table>.csv exports")
        command.add_argument("warehouse", help="folder for the tables and reports")

    dashboard = add_command("dashboard", _run_dashboard)
    dashboard.add_argument("warehouse", help="folder that 'analyse' wrote to")

    export = add_command("export", _run_export)
    export.add_argument("warehouse", help="folder that 'analyse' wrote to")
    export.add_argument("output", help="folder for one <name>.csv per report and sheet")

    sql = add_command("sql", _run_script_on_catalog)
    script = add_command("script", _run_script_on_files)
    sql.add_argument("database", help="catalog database with the four source tables")
    sql.add_argument(
        "--script", help="SQL file to run in place of the business questions"
    )
    script.add_argument(
        "script", help="SQL file on sales_raw, products, customers and inventory"
    )
    script.add_argument("data", help="folder of <table>.parquet or <table>.csv inputs")
    for command in (sql, script):
        command.add_argument("warehouse", help="folder for the answers")

    depots = add_command("depots", _watch_depots)
    depots.add_argument("landing", help="folder that complete exports are moved into")
    depots.add_argument(
        "warehouse", help="folder for the sales, the quarantine and the load log"
    )
    depots.add_argument("--interval", help="keep watching, for example '1 minute'")
    return parser


def _list_queries(_: Namespace) -> None:
    """Name and describe every query."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {query.__doc__}")


def _run_query(options: Namespace) -> None:
    """Run one query, job, stream or model on a folder of input tables."""
    paths = [options.data, options.warehouse] if options.warehouse else [options.data]
    result_df = QUERIES[options.name](build_session(), *paths)
    if options.output:
        _OUTPUT_FORMATS[options.format].writer(result_df).save(options.output)
    else:
        _show(result_df, options)


def _run_load(options: Namespace) -> None:
    """Load four CSV exports into typed tables, and print their control totals."""
    warehouse = Warehouse(build_session(), options.warehouse)
    load_source_tables(warehouse, options.exports)
    _show(compute_control_totals(warehouse), options)


def _run_analyse(options: Namespace) -> None:
    """Load four CSV exports, check and clean the sales, and write the eight reports."""
    warehouse = Warehouse(build_session(), options.warehouse)
    totals = run_analysis(warehouse.spark, options.exports, warehouse.folder)
    for name in REPORT_SCHEMAS:
        report = warehouse.report(name)
        print(f"{name}:", *report.folders())
        _show(report.read(), options)
    _show(totals, options)


def _run_dashboard(options: Namespace) -> None:
    """Build the dashboard's sheets and chart data from the reports of an analysis."""
    warehouse = Warehouse(build_session(), options.warehouse)
    _show(build_dashboard(warehouse), options)
    build_charts(warehouse)
    for name in SHEETS:
        print(f"{name}:", *warehouse.folders(f"dashboard/{name}"))


def _run_export(options: Namespace) -> None:
    """Publish the reports of an analysis and the dashboard's sheets under fixed file names."""
    warehouse = Warehouse(build_session(), options.warehouse)
    build_dashboard(warehouse)
    build_charts(warehouse)
    print(*publish_reports(warehouse, options.output), sep="\n")


def _run_script_on_catalog(options: Namespace) -> None:
    """Run the business questions, or another SQL script, on tables in the catalog."""
    _print_script_results(
        Warehouse(build_session(), options.warehouse), options.database, options
    )


def _run_script_on_files(options: Namespace) -> None:
    """Run a SQL script on a folder of input tables."""
    warehouse = Warehouse(build_session(), options.warehouse)
    with source_database(Dataset(warehouse.spark, options.data), warehouse) as database:
        _print_script_results(warehouse, database, options)


def _print_script_results(
    warehouse: Warehouse, database: str, options: Namespace
) -> None:
    script = options.script and SqlScript.read(warehouse.spark, options.script)
    for name, result_df in run_script(warehouse, database, script).items():
        print(f"{name}:")
        _show(result_df, options)


def _watch_depots(options: Namespace) -> None:
    """Load the depot CSV exports that have landed since the last run, and print the load log."""
    runner = StreamRunner(
        Warehouse(build_session(), options.warehouse), options.interval
    )
    lines = read_landing_stream(runner.warehouse.spark, options.landing)
    load_log = start_depot_exports_stream(runner, lines)
    runner.wait()
    _show(load_log.read(), options)


def _show(df: DataFrame, options: Namespace) -> None:
    with_plain_numbers(df).show(options.rows, truncate=_TRUNCATE_WIDTH)
