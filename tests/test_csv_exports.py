"""Tests that CSV exports parse to the same rows regardless of input split size."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyard import Dataset
from tests.support.rows import collect_tuples
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session

HEADER = "customer_id,customer_type,city\n"
# Synthetic fields that could be misparsed when an input split starts mid-file.
SINGLE_LINE_FIELDS = [
    "",
    "plain",
    '12" Shop',
    'inch"',
    '"a,b"',
    '""""',
    '",x"',
    '"x,"',
    " pad ",
    '"a\rb"',
]
MULTILINE_FIELDS = [
    '"a\nb"',
    '"a\r\n\r\nb"',
    '"\n"',
    '"\n""\n,"',
    f'"a\n{HEADER}"',
    '"' + "x\n" * 99 + '"',
]


def read(spark, data_dir, text: str, split_bytes: int = 2**27):
    (data_dir / "customers.csv").write_bytes(text.encode())
    conf = LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    return Dataset(create_isolated_session(spark, conf), str(data_dir))["customers"]


@pytest.mark.parametrize("split_bytes", [2**27, 1000, 61])
@pytest.mark.parametrize(
    "fields",
    [SINGLE_LINE_FIELDS, SINGLE_LINE_FIELDS + MULTILINE_FIELDS],
    ids=["one line", "spanning"],
)
def test_matches_sequential_reader_for_any_split_size(
    spark, tmp_path, fields, split_bytes
):
    rng = random.Random(split_bytes)
    line_endings = ["\n", "\r\n", "\n\n", "\r\n  \r\n"]
    body = "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(line_endings)
        for _ in range(120)
    )
    rows = [row for row in csv.reader(io.StringIO(body, newline="")) if len(row) == 3]
    expected = Counter(tuple(field or None for field in row) for row in rows)

    customers_df = read(spark, tmp_path, HEADER + body, split_bytes)
    actual = collect_tuples(customers_df.select("*", spark_partition_id()))
    assert Counter(row[:3] for row in actual) == expected
    assert len(rows) == 120 and (
        split_bytes > 1000 or len({row[3] for row in actual}) > 2
    )


def test_reads_single_line_records_without_shuffle(spark, tmp_path, capsys):
    read(spark, tmp_path, HEADER + 'C1,12" Shop,"Port, East"').explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("", []),
        (HEADER, []),
        (
            '\ufeff"customer_id","customer_type","city"\r\nC1,,\r\n',
            [("C1", None, None)],
        ),
        ("\n" + HEADER * 2, [("customer_id", "customer_type", "city")]),
    ],
)
def test_treats_only_first_record_as_header(spark, tmp_path, text, rows):
    assert collect_tuples(read(spark, tmp_path, text)) == rows


@pytest.mark.parametrize("split_bytes", [2**27, 20])
@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("C1,Shop,Ashby\n" + HEADER, "does not begin with the header"),
        (HEADER + 'C1,Shop,"Ashby\nC2,Shop,Brook\n', "ends inside a quoted field"),
        (HEADER + "C1,Shop\n", "MALFORMED"),
        (HEADER + "C1,Shop,Ashby,extra\n", "MALFORMED"),
    ],
)
def test_rejects_malformed_csv_for_any_split_size(
    spark, tmp_path, text, error, split_bytes
):
    with pytest.raises(Exception, match=error):
        read(spark, tmp_path, text, split_bytes).select("customer_id").collect()
