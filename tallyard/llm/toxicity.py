"""A toxicity classifier: a bidirectional GRU with attention over words and their characters.

A text's score is the maximum over its overlapping windows, so an insult at the end of a long
document counts as much as one at its start. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tallyard.llm.examples import sample_labelled_documents
from tallyard.llm.frames import (
    SPANS_TYPE,
    broadcast_model,
    materialize,
    text_udf,
    expand_struct,
)
from tallyard.llm.kernels.window_classifier import NetworkSettings, WindowClassifier


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 20 * 2**20,
    settings: NetworkSettings = NetworkSettings(),
) -> WindowClassifier:
    """Train on at most ``max_examples`` untruncated documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). Examples are deduplicated. Unless both
    classes are present, the model predicts the smoothed positive rate for every text with words,
    or 0.5 if there are no examples.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    sample = sample.groupBy("text", "label").agg(F.min("order").alias("order"))
    sample = materialize(sample.withColumn("bytes", octet_length("text")), "examples")
    sample = sample.filter(col("bytes") <= max_bytes)
    running_totals = sample.select(
        "order", F.sum("bytes").over(Window.orderBy("order")).alias("bytes")
    )
    cutoff = (
        running_totals.filter(col("bytes") <= max_bytes).agg(F.max("order")).first()[0]
    )
    table = sample.filter(col("order") <= cutoff).toArrow().sort_by("order")

    texts = pa.concat_arrays([*table["text"].cast(pa.string()).chunks, pa.array([""])])
    return WindowClassifier.fit(
        texts, np.append(table["label"].to_numpy(), 0), settings
    )


def score_toxicity(
    documents: DataFrame, model: WindowClassifier, output_col: str = "score"
) -> DataFrame:
    """Add the toxicity probability of the full ``text``, or 0 if it is null or has no words.

    The score depends only on the text. Duplicate rows are kept.
    """
    bc_model = broadcast_model(documents.sparkSession, model)
    score_udf = text_udf(lambda texts: pa.array(bc_model.value.scores(texts)), "double")
    return documents.withColumn(output_col, score_udf("text"))


def find_toxic_passages(
    documents: DataFrame, model: WindowClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` as in :func:`score_toxicity`, plus the ``spans`` that caused a high score.

    Spans are the windows that score at least ``threshold``, merged where they overlap, so a long
    document can be reviewed without reading all of it. A text without words has no spans.
    """
    bc_model = broadcast_model(documents.sparkSession, model)
    schema = f"score double, spans {SPANS_TYPE}"
    passages_udf = text_udf(
        lambda texts: bc_model.value.passages(texts, threshold), schema
    )
    return expand_struct(documents, passages_udf("text"))
