"""Bounded samples of labelled documents, for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallyard.llm.frames import sample_by_hash


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids, returning ``order`` (id hash), ``label`` and ``text``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Null ids, null labels and ids with
    conflicting labels are ignored. If an id has several texts, the first in sort order is used. The
    sample does not depend on partitioning, and only sampled texts are shuffled.
    """
    consistent_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = sample_by_hash(matched_labels, xxhash64("doc_id"), max_examples)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("order", "label").agg(F.min("text").alias("text"))
