"""Tests for parsing and running analyst-supplied SQL scripts."""

from __future__ import annotations

import pytest

from tallyard.jobs import queries
from tallyard.jobs.sql_script import SqlScript, read_script_results
from tests.support.comparison import sort_key
from tests.support.rows import collect_tuples


@pytest.fixture
def run(odd_dir, warehouse, tmp_path):
    def save_and_run(sql: str):
        script_path = tmp_path / "mine.sql"
        script_path.write_text(sql)
        cells_df = queries.analyst_script_run(
            warehouse.spark, odd_dir, warehouse.folder, str(script_path)
        )
        return sorted(collect_tuples(cells_df), key=sort_key)

    return save_and_run


def test_semicolons_in_quotes_and_comments_do_not_split_statements():
    statements = [
        r"select ';', 'it\'s;', 'it''s;', r'\'",
        'select "a;--" as `b;`',
        "-- it's;\nselect /* a; /* b; */ c; ' */ 2*/* ; */3",
    ]
    sql = ";;\n".join(statements) + "; -- the end;"
    assert list(SqlScript("mine", sql).statements()) == statements


def test_all_query_forms_return_results_and_other_statements_do_not(run):
    assert (
        run("""
        create temporary view few as values (2), (1), (null) as t(n);
        create table kept (n int) using parquet;
        with some_rows as (from few) insert into kept select * from some_rows;
        show tables;
        (select n as `a.b` from kept order by n desc);
        from few select count(*) as n, null as n;
        TABLE few LIMIT 0;
        values ('x')
        """)
        == [
            (1, 1, "a.b", "2"),
            (1, 2, "a.b", "1"),
            (1, 3, "a.b", None),
            (2, 1, "n", "3"),
            (2, 1, "n_", None),
            (4, 1, "col1", "x"),
        ]
    )


def test_rerun_replaces_all_results_unless_a_statement_fails(run, warehouse):
    databases = warehouse.spark.catalog.listDatabases()
    run("select 1; -- name: not_a_name_line\n-- name: stock\nselect * from inventory")
    with pytest.raises(
        RuntimeError, match="Statement 3 of mine failed:\nselect 2 from products"
    ):
        run("select 1; drop table products; select 2 from products")
    assert list(read_script_results(warehouse, "mine")) == ["answer_1", "stock"]

    assert run("select count(*) > 0 as any from products") == [(1, 1, "any", "true")]
    assert list(read_script_results(warehouse, "mine")) == ["answer_1"]
    assert run("-- nothing to ask") == []
    assert warehouse.spark.catalog.listDatabases() == databases
