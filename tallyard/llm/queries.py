"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each returns a compact row per document or search result, with digests in place of texts and ids, so
that two runs can be compared.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyard.llm.decontamination import mark_contamination
from tallyard.llm.jaccard_join import find_similarity_groups
from tallyard.llm.kernels.arrays import list_lengths, lengths_to_offsets
from tallyard.llm.kernels.patterns import KINDS
from tallyard.llm.mixing import CorpusStats, MixPlan, plan_mix, compute_corpus_stats
from tallyard.llm.neighbours import find_nearest_neighbours
from tallyard.llm.personal_data import find_personal_data, fit_tagger
from tallyard.llm.quality import RuleEnsemble, fit_quality_rules, score_quality
from tallyard.llm.sharding import read_shards, assign_shard, write_shards
from tallyard.llm.substring_dedup import remove_repeats
from tallyard.llm.token_files import write_token_files
from tallyard.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyard.sources.folders import new_work_folder

REPEAT_WINDOW = 35
BENCHMARK_WINDOW = 10
SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    single_spaced = regexp_replace(ifnull("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    digest = sha2(trim(single_spaced), 256).alias("kept_sha256")
    return remove_repeats(documents, REPEAT_WINDOW).select(
        "doc_id", "n_words", "n_removed", digest
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, with distances, for each ``vec_id`` divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score").orderBy("query_id", "rank")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, items, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each document's offset and checksum."""
    return export_token_checksums(read_table(spark, data_dir, "documents"))


def export_token_checksums(
    documents: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, by default in the shared folder, and read back a checksum per document.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = folder or new_work_folder(documents.sparkSession, "tokens")
    files = write_token_files(documents, folder, tokenizer_file, END_ID, wordwise=True)
    tokens = files.documents().select("doc_id", "start", "n_tokens", "ids")
    # With a scalar UDF, Spark would also buffer a copy of every row's ids until the UDF returned.
    return tokens.mapInArrow(
        _with_checksums, tokens.drop("ids").schema.add("ids_crc32", "long")
    )


def build_personal_data_report(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Report each document's pattern span counts and digest, and all spans, including learned."""

    def format_spans(spans: Column) -> Column:
        fields = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(fields, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("personal_data", lambda span: ~span.learned)
    return find_personal_data(documents, fit_tagger(labelled)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. A quarter of the ids are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return _select_predictions(score_quality(documents, model), _is_in_fold(4, 2))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit a rule ensemble on the ``quality`` labels, excluding the holdout fold."""
    training = labels.filter(~_is_in_fold(4, 2)).selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_quality_rules(documents, training)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix takes from each document, and its source's target."""
    stats = compute_corpus_stats(read_table(spark, data_dir, "documents"))
    return plan_standard_mix(stats).usage(stats).drop("shards")


def plan_standard_mix(stats: CorpusStats) -> MixPlan:
    """Plan a corpus-sized mix, assigning weights round-robin to the sorted sources, nulls last."""
    sources = sorted(stats.source_sizes, key=lambda source: (source is None, source))
    return plan_mix(stats, dict(zip(sources, cycle(SOURCE_WEIGHTS))), max_epochs=3)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_similarity_groups(documents, n=3, threshold=0.9, count_links=False)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards and return each document's shard and slot, plus its shard if one is added."""
    folder = new_work_folder(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), folder, "doc_id", SHARDS)
    text = ifnull("text", lit("")).cast("binary")
    return read_shards(spark, folder).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. A third of the ids are held out from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training = labels.filter(~_is_in_fold(3, 1)).selectExpr("doc_id", "toxic AS label")
    model = fit_toxicity_model(documents, training)
    return _select_predictions(score_toxicity(documents, model), _is_in_fold(3, 1))


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = batch["ids"].flatten().to_numpy(), lengths_to_offsets(
            list_lengths(batch["ids"])
        )
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
