"""End-to-end tests for the corpus CLI, from synthetic Parquet input to a new output directory."""

from __future__ import annotations

import os

import pytest

from tallyard.llm.cli import main
from tests.llm.corpus import row_multiset, documents

TABLES = {
    "benchmark": "SELECT 1 AS item_id, 'write to' AS question",
    "labels": "SELECT 1 AS doc_id, 1 AS quality, 0 AS toxic",
    "spans": """SELECT '#1 is a tag\\nand these words are not' AS text,
        array(named_struct('kind', 'tag', 'start', 0, 'end', 2)) AS spans""",
    "vectors": "SELECT id AS vec_id, array(1D, id * id) AS embedding FROM range(3)",
}
# (command line, output column to check, expected values)
COMMANDS = [
    ("cut_repeats {0}/documents {1} --window 3", "n_removed", [0, 3, 3]),
    ("deduplicate {0}/documents {1}", "doc_id", [1, 3]),
    (
        "decontaminate {0}/documents {0}/benchmark {1} --fields question",
        "doc_id",
        [1, 2],
    ),
    (
        "mask {0}/documents {0}/spans {1}",
        "text",
        ["a b c", "a b c", "write to <email>"],
    ),
    (
        "quality {0}/documents {0}/labels {1}",
        "quality_score",
        pytest.approx([2 / 3] * 3),
    ),
    (
        "toxicity {0}/documents {0}/labels {1}",
        "toxicity_score",
        pytest.approx([1 / 3] * 3),
    ),
    ("mix {0}/documents books=1 {1} --max-epochs 2", "doc_id", [3, 3]),
    ("shard {0}/documents 1 {1}", "shard", [0, 0, 0]),
    ("neighbours {0}/vectors {0}/vectors {1} --k 1", "distance", [1, 1, 3]),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (1, "a b c", "web"),
        (2, "a b c", "web"),
        (3, "write to ada@example.org", "books"),
    ]
    documents(spark, rows).write.parquet(f"{input_dir}/documents")
    for name, sql in TABLES.items():
        spark.sql(sql).write.parquet(f"{input_dir}/{name}")
    return input_dir


@pytest.mark.parametrize("line, column, expected", COMMANDS)
def test_command_writes_expected_output(
    spark, inputs, tmp_path, line, column, expected
):
    main(line.format(inputs, tmp_path / "result").split())
    actual = row_multiset(spark.read.parquet(f"{tmp_path}/result"), column)
    assert sorted(row[0] for row in actual.elements()) == expected


@pytest.mark.parametrize("line, column, expected", COMMANDS[3:6])
def test_saved_model_reproduces_output(spark, inputs, tmp_path, line, column, expected):
    model_path = f"{tmp_path}/model.json"
    main([*line.format(inputs, tmp_path / "first").split(), "--save-as", model_path])
    main(["apply", f"{inputs}/documents", model_path, f"{tmp_path}/again"])
    actual = row_multiset(spark.read.parquet(f"{tmp_path}/again"), column)
    assert sorted(row[0] for row in actual.elements()) == expected


def test_tokenize_does_not_overwrite_existing_output(spark, inputs, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    argv = [
        "tokenize",
        f"{inputs}/documents",
        tokenizer_path,
        "2",
        str(tmp_path),
        "--wordwise",
    ]
    main(argv)
    with pytest.raises(Exception, match="already exists"):
        main(argv)
    assert spark.read.parquet(f"{tmp_path}/documents").count() == 3
