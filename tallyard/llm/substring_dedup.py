"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus.

Duplicates are found with one compressed FM-index per shard: text is streamed through the index by
backward search, and matches that reach the length threshold are reported. Searching every shard for
every document would be quadratic, so text is partitioned by content and sent only to the one shard
that can contain its matches:

1. Split documents into passages whose windows share an anchor. Equal windows have equal anchors.
2. Drop passages whose anchor occurs once, as they cannot contain a duplicate, and deduplicate the
   rest, keeping a count. This step shuffles only hashes.
3. Join the remaining passages to their words, partition by anchor, then index and search them.
4. Join the matched intervals back to every occurrence of their passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    xxhash64,
)

from tallyard.llm.frames import (
    SPANS_TYPE,
    compute_num_partitions,
    scratch_tables,
    unique_column_name,
    materialize,
    text_udf,
    expand_struct,
    span_word_count,
)
from tallyard.llm.kernels.passages import (
    split_anchored_passages,
    find_repeated_intervals,
    without_intervals,
)
from tallyard.llm.kernels.words import chunk_texts
from tallyard.plans.joins import lookup_join

_PASSAGE_KEYS = ["anchor", "passage"]
_DOCUMENT_KEY_TYPE = "struct<high: long, low: int>"
_OCCURRENCES_SCHEMA = f"document {_DOCUMENT_KEY_TYPE}, first_word int, n_words int, anchor long, passage long, sites int"


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    anchor_words: int = 10,
    shard_words: int = 2**18,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and those within one document. Adds ``n_words`` (before removal), ``removed`` (spans
    of the original text) and ``n_removed``. A null or empty text is unchanged and has no words.
    Duplicate rows count as repeats of each other; ids may be null or non-unique.

    ``anchor_words`` and ``shard_words`` only affect performance: shorter anchors give fewer
    passages but more chance anchor matches. Passages count as equal if two 64-bit hashes match.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = documents.select("doc_id", "text")
    occurrences = _find_shared_anchor_occurrences(
        texts, window, min(anchor_words, window)
    )
    repeats = _find_repeats(occurrences, texts, window, shard_words)
    interval = struct((col("first_word") + col("offset")).alias("first_word"), "length")
    doc_intervals = (
        lookup_join(occurrences, repeats, _PASSAGE_KEYS)
        .groupBy("document")
        .agg(collect_set(interval))
    )

    key_col = unique_column_name(documents, "document")
    intervals_col = unique_column_name(documents, "intervals")
    joined = _join_documents(
        documents, doc_intervals.toDF(key_col, intervals_col), key_col, "left"
    )
    remove_udf = text_udf(
        without_intervals, f"text string, n_words long, removed {SPANS_TYPE}"
    )
    result = expand_struct(joined, remove_udf("text", intervals_col)).drop(
        key_col, intervals_col
    )
    return result.withColumn("n_removed", span_word_count(col("removed")))


def _document_key() -> Column:
    return struct(xxhash64("doc_id", "text"), F.hash("doc_id", "text")).cast(
        _DOCUMENT_KEY_TYPE
    )


def _join_documents(
    documents: DataFrame, other: DataFrame, key_col: str, how: str
) -> DataFrame:
    """Join on the document key, left as an expression so joins on these columns reuse a shuffle."""
    return documents.join(
        other.hint("shuffle_hash"), _document_key() == col(key_col), how
    )


def _find_shared_anchor_occurrences(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    def split_passages(batches):
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield split_anchored_passages(batch[chunk], window, anchor_words)

    keyed_texts = texts.select(_document_key().alias("document"), "text")
    with scratch_tables(texts.sparkSession, "passages") as store:
        occurrences = store(keyed_texts.mapInArrow(split_passages, _OCCURRENCES_SCHEMA))
        anchor_counts = occurrences.groupBy("anchor").agg(F.sum("sites").alias("sites"))
        shared_anchors = (
            anchor_counts.filter("sites > 1").select("anchor").hint("shuffle_hash")
        )
        return materialize(
            lookup_join(occurrences.drop("sites"), shared_anchors, ["anchor"], "semi"),
            "shared-passages",
        )


def _find_repeats(
    occurrences: DataFrame, texts: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the repeated intervals of each distinct passage."""
    representative = F.min(struct("document", "first_word", "n_words")).alias("place")
    distinct = occurrences.groupBy(*_PASSAGE_KEYS).agg(
        count("*").alias("copies"), representative
    )
    distinct = distinct.select(*_PASSAGE_KEYS, "copies", "place.*")
    skew_flags = distinct.groupBy("anchor").agg(
        (F.sum("n_words") > shard_words / 4).alias("crowded")
    )
    distinct = materialize(
        lookup_join(distinct, skew_flags, ["anchor"]), "distinct-passages"
    )
    non_skewed = distinct.filter("NOT crowded")
    skewed = distinct.filter("crowded")

    num_shards = compute_num_partitions(non_skewed, col("n_words"), shard_words)
    repeats = _search(_with_passage_words(non_skewed, texts), window, num_shards)
    if skewed.isEmpty():
        return repeats
    num_shards = compute_num_partitions(
        skewed, (col("n_words") - window + 1) * window, shard_words
    )
    return repeats.unionByName(
        _search_by_window(_with_passage_words(skewed, texts), window, num_shards)
    )


def _with_passage_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``words`` to each passage, splitting each document only once for all its passages."""
    passage_list = collect_list(
        struct(*_PASSAGE_KEYS, "copies", "first_word", "n_words")
    )
    by_document = passages.groupBy("document").agg(passage_list.alias("wanted"))
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    return (
        _join_documents(texts, by_document, "document", "inner")
        .dropDuplicates(["document"])
        .select(words.alias("words"), "wanted")
        .select("words", inline("wanted"))
        .withColumn("words", F.slice("words", col("first_word") + 1, "n_words"))
        .select(*_PASSAGE_KEYS, "copies", "words")
    )


def _search(passages: DataFrame, window: int, num_shards: int) -> DataFrame:
    def search_shard(shard):
        return find_repeated_intervals(shard, window)

    texts = passages.select(
        *_PASSAGE_KEYS, "copies", array_join("words", " ").alias("text")
    )
    by_shard = texts.withColumn("shard", pmod("anchor", lit(num_shards))).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        search_shard, "anchor long, passage long, offset long, length long"
    )


def _search_by_window(passages: DataFrame, window: int, num_shards: int) -> DataFrame:
    """Search passages with skewed anchors that are too frequent for one shard, such as boilerplate.

    Each window becomes a passage anchored on its own hash, so identical windows are deduplicated
    and the rest are spread across shards.
    """
    windows = (
        passages.withColumn("offset", explode(sequence(lit(0), size("words") - window)))
        .withColumn("words", F.slice("words", col("offset") + 1, window))
        .select(
            struct(*_PASSAGE_KEYS, "offset").alias("origin"),
            "copies",
            "words",
            *_self_anchor_columns(),
        )
    )
    distinct = windows.groupBy(*_PASSAGE_KEYS, "words").agg(
        F.sum("copies").alias("copies")
    )
    repeats = _search(distinct, window, num_shards)
    return lookup_join(windows, repeats, _PASSAGE_KEYS).select("origin.*", "length")


def _self_anchor_columns() -> list[Column]:
    return [xxhash64(lit(name), "words").alias(name) for name in _PASSAGE_KEYS]
