"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.llm import queries
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.frames import scratch_tables, materialize
from tallyard.llm.jaccard_join import drop_near_duplicates
from tallyard.llm.mixing import compute_corpus_stats
from tallyard.llm.quality import drop_low_quality
from tallyard.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null text is treated as empty.

    If no rules are learned from the labels, nothing is dropped.
    """
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, queries.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the smallest id in each group.

    The threshold is a Jaccard similarity of 0.8 on five-word shingles. Documents with no words
    are kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window=queries.BENCHMARK_WINDOW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null counts as its own source."""
    return (
        queries.plan_standard_mix(compute_corpus_stats(docs))
        .sample(docs)
        .select("document.*")
    )


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row, including duplicates, to token files and return its location and checksum."""
    return queries.export_token_checksums(docs, token_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("tokens", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet for the next.

    Token files go to the new directory ``token_dir``, or by default to the cluster's shared
    directory. Empty input runs through all stages and produces no rows.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    stages = dict(STAGES)
    if token_dir:
        stages["tokens"] = partial(export_tokens, token_dir=token_dir)
    with scratch_tables(spark, "stages") as store:
        for stage in stages.values():
            docs = store(stage(spark, docs, sf_dir))
        return materialize(docs, "exported")


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    options = parser.parse_args()
    exported_df = run(build_session(), options.tables, options.output)
    exported_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
