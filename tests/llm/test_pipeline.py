"""End-to-end tests for the five pipeline stages, each run on the previous stage's output."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyard.llm.frames import materialize
from tests.llm.corpus import row_multiset, documents, edge_case_rows


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return results


@pytest.fixture(scope="module")
def planted(spark, sample_dir, sample_documents, sample_labels):
    high_quality_ids = {
        doc_id for doc_id, labels in sample_labels.items() if labels["quality"]
    }
    texts = [
        text
        for doc_id, text, _ in sample_documents
        if doc_id in high_quality_ids and len(text) > 3000
    ]
    # Synthetic data: reverse the word order of high-quality texts so they match no other document.
    first, second = (" ".join(reversed(text.split(" "))) for text in texts[:2])
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    cases = [
        first,
        first,
        f"{first} And more.",
        f"{second} {benchmark_text}",
        "spam " * 400,
    ]
    injected_rows = [(10_000 + i, text, "planted") for i, text in enumerate(cases)]
    sample_rows = [row for row in sample_documents if row[0] < 900]
    return documents(
        spark, [*sample_rows, *edge_case_rows(), *injected_rows], clashing=True
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, sample_dir, planted
):
    results = run_stages(spark, planted, sample_dir)
    remaining_cases = {
        name: sorted(
            {row.doc_id - 10_000 for row in docs_df.filter("doc_id >= 10000").collect()}
        )
        for name, docs_df in results.items()
    }
    assert remaining_cases == {
        "quality": [0, 1, 2, 3],
        "near_duplicates": [0, 3],
        "decontamination": [0],
        "mixing": [0],
        "tokens": [0],
    }
    tokens_df = results.pop("tokens")
    assert all(docs_df.dtypes == planted.dtypes for docs_df in results.values())
    assert row_multiset(tokens_df, "doc_id") == row_multiset(
        results["mixing"], "doc_id"
    )
    assert row_multiset(tokens_df, "doc_id")[10_000,] == 3


def test_all_stages_handle_empty_table(spark, sample_dir):
    assert run_stages(spark, documents(spark, []), sample_dir)["tokens"].count() == 0


def test_token_output_is_deterministic(spark, large, sample_dir):
    first_run = row_multiset(corpus_pipeline.run(spark, sample_dir))
    assert first_run and first_run == row_multiset(
        corpus_pipeline.run(large, sample_dir)
    )
