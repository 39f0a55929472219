"""End-to-end CLI tests, from hand-written CSV exports to the dashboard."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyard.catalog import QUERIES
from tallyard.cli import main
from tallyard.jobs.sql_script import register_tables
from tallyard.sources.schemas import REPORT_SCHEMAS, TABLE_SCHEMAS
from tests.support.comparison import assert_matches_reference_sql

EXPORTS = {
    "sales_raw": [
        "T1,2024-01-05,P1,C1,2,100,,200.0,60,120",
        "T2,2024-02-05,P1,C1,3,100,0.0,300,60,180",
    ],
    "products": ['P1,"Pipe 4"" long",Plumbing,60,100'],
    "customers": ["C1,Shop,Ashby"],
    "inventory": ["P1,2024-02,300,10,3,307,120"],
}


@pytest.fixture
def exports(spark, tmp_path):
    for name, lines in EXPORTS.items():
        header = ",".join(TABLE_SCHEMAS[name].names)
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
    return str(tmp_path)


@pytest.fixture
def printed(capsys):
    """Provide a CLI runner that returns stdout with spaces removed to ignore table padding."""

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_list_describes_every_query_on_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_analyse_and_dashboard_run_on_csv_exports(exports, warehouse, printed):
    assert "|2024-05|600.0|" in printed("analyse", exports, warehouse.folder)
    (empty_report,) = Path(warehouse.report("at_risk_inventory").folders()[0]).glob(
        "*.csv"
    )
    assert empty_report.read_text().strip() == ",".join(
        REPORT_SCHEMAS["at_risk_inventory"].names
    )
    assert "|Dashboard|1|TotalRevenue|NULL|500.0|" in printed(
        "dashboard", warehouse.folder
    )


def test_export_writes_reports_with_fixed_file_names(
    exports, warehouse, tmp_path, printed
):
    printed("analyse", exports, warehouse.folder)
    paths = printed("export", warehouse.folder, f"{tmp_path}/out").split()
    assert len(paths) == 16 and all(map(os.path.isfile, paths))
    header, top_product = (
        (tmp_path / "out" / "top10_products.csv").read_text().splitlines()
    )
    assert header == "product_name,category,units_sold,revenue"
    assert top_product == '"Pipe 4"" long",Plumbing,5,500.0'


def test_load_prints_control_totals(exports, warehouse, printed):
    assert "|sales_raw|discount_pct|2|1|0.0|" in printed(
        "load", exports, warehouse.folder
    )


def test_warehouse_queries_reuse_clean_table_until_next_load(exports, warehouse):
    def get_sources_and_row_count():
        report_df = QUERIES["monthly_revenue_trend"](warehouse.spark, warehouse.folder)
        return {
            Path(file).parents[2].name for file in report_df.inputFiles()
        }, report_df.count()

    main(["load", exports, warehouse.folder])
    main(["query", "sales_clean", warehouse.folder, "--warehouse", warehouse.folder])
    assert get_sources_and_row_count() == ({"sales_clean"}, 2)
    with Path(exports, "sales_raw.csv").open("a") as csv_file:
        csv_file.write("\nT3,2024-03-05,P1,C1,1,100,0,100,60,60")
    main(["load", exports, warehouse.folder])
    assert get_sources_and_row_count() == ({"sales_raw"}, 3)


@pytest.mark.parametrize("name", ["kpi_summary", "stream_sales_clean"])
def test_missing_table_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="sales_"):
        main(["query", name, str(tmp_path)])


def test_queries_run_on_csv_exports_and_relative_paths(exports, warehouse, printed):
    data_dir = os.path.relpath(exports)
    warehouse_dir = os.path.relpath(warehouse.folder)
    assert '|Pipe4"long|Plumbing|5|500.0|' in printed(
        "query", "top_ten_products", data_dir
    )
    output = printed("query", "sql_script_run", data_dir, "--warehouse", warehouse_dir)
    assert "|city_performance|1|Ashby|500.0|" in output


def test_loads_depot_files_from_landing_directory(warehouse, tmp_path, printed):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "north.csv").write_text("\n".join(EXPORTS["sales_raw"]))
    assert "|north.csv|2|0|0|500.0|" in printed(
        "depots", str(landing_dir), warehouse.folder
    )


def test_query_writes_full_result_and_does_not_overwrite(spark, odd_dir, tmp_path):
    command = ["query", "sales_rejects", odd_dir, "--output", str(tmp_path / "result")]
    main([*command, "--warehouse", str(tmp_path / "tables")])
    assert_matches_reference_sql(
        spark.read.parquet(command[-1]), "sales_rejects", odd_dir
    )
    assert (tmp_path / "tables" / "sales_rejects").is_dir()
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_default_sql_script_runs_on_catalog_database(odd, warehouse, printed):
    register_tables(odd, warehouse, "from_the_command_line")
    assert printed("sql", "from_the_command_line", warehouse.folder).startswith(
        "bad_quantities:"
    )


def test_custom_sql_script_runs_on_catalog_or_files(
    odd, exports, warehouse, tmp_path, printed
):
    script = tmp_path / "mine.sql"
    script.write_text("select max(city) as last_city from customers")
    register_tables(odd, warehouse, "own_script")
    assert "|last_city|" in printed(
        "sql", "own_script", warehouse.folder, "--script", str(script)
    )
    assert "|Ashby|" in printed("script", str(script), exports, warehouse.folder)


@pytest.mark.parametrize(
    "words", [["unknown", "in"], ["kpi_summary", "in", "--warehouse", "out"]]
)
def test_rejects_invalid_arguments_before_starting_spark(words):
    with pytest.raises(SystemExit):
        main(["query", *words])
