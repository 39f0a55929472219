"""Tests for publishing each report as a single file with a fixed name."""

from __future__ import annotations

import csv
from numbers import Number

import pytest

from tallyard.jobs import queries
from tallyard.jobs.dashboard import SHEETS
from tallyard.jobs.publishing import REPORT_FILES
from tallyard.sources.folders import Folder
from tests.support.comparison import DEFINITIONS, run_sql
from tests.support.rows import collect_tuples
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session


def expected_cell(value):
    if isinstance(value, Number):
        return None, pytest.approx(value)
    return str(value or "") or None, None


def test_each_export_overwrites_same_report_files(spark, folders, warehouse, tmp_path):
    output_dir = tmp_path / "published"
    for name, data_dir in folders.items():
        session = create_isolated_session(
            spark, LARGE_DATA_CONF if name == "odd" else {}
        )
        cells = collect_tuples(
            queries.report_export(session, data_dir, warehouse.folder, str(output_dir))
        )
        expected = {}
        for report, file in REPORT_FILES.items():
            reference_table = run_sql(DEFINITIONS[report], data_dir)
            with (output_dir / file).open(newline="", encoding="utf-8") as csv_file:
                header, *data_rows = csv.reader(csv_file)
            assert (header, len(data_rows)) == (
                reference_table.column_names,
                reference_table.num_rows,
            )
            for row_number, row in enumerate(reference_table.to_pylist(), 1):
                expected |= {
                    (file, row_number, column): expected_cell(row[column])
                    for column in row
                }
        assert {row[:3]: row[3:] for row in cells} == expected and len(cells) == len(
            expected
        )
        sheet_files = [f"{sheet}.csv" for sheet in SHEETS]
        assert {file.name for file in output_dir.iterdir()} == {
            *REPORT_FILES.values(),
            *sheet_files,
        }


def test_publish_failure_mid_copy_preserves_existing_file(spark, tmp_path):
    (tmp_path / "report.csv").write_text("a\n1\n")
    (tmp_path / "part-0").write_text("a\n2\n")
    (tmp_path / "part-1").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(Exception, match="part-1"):
        folder.publish_csv("report.csv", folder)
    assert (tmp_path / "report.csv").read_text() == "a\n1\n"
