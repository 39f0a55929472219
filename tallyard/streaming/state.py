"""Shared helpers for streaming jobs: stateful deduplication and idempotent table writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyard.operators.cleaning import filter_valid_lines
from tallyard.sources.schemas import SALE_COLUMNS
from tallyard.sources.tables import MAX_LIVE_FOLDERS, Batch, StoredTable


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``. Spark checkpoints it with the micro-batch, so it is stable on replay."""
    return stream.withColumn("batch_time", current_timestamp())


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to a single task. Partial aggregation
    merges duplicates before the shuffle, so a till that keeps resending one line causes no skew.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    distinct_rows = with_batch_time(stream).groupBy(*stream.columns).agg(is_new)
    return distinct_rows.filter("is_new").drop("is_new")


def new_clean_lines(feed: DataFrame) -> DataFrame:
    """Return the feed's valid lines, deduplicated no matter how late the duplicates arrive."""
    return deduplicate_stream(filter_valid_lines(feed).select(*SALE_COLUMNS))


def append_batch(
    table: StoredTable,
    rows: DataFrame,
    batch: Batch,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a batch idempotently and periodically compact small appends, applying ``combine``."""
    table.append(rows, batch)
    table.compact(MAX_LIVE_FOLDERS, combine)


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that groups by ``keys`` and sums all other columns."""

    def sum_measures(rows: DataFrame) -> DataFrame:
        measures = rows.drop(*keys).columns
        return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])

    return sum_measures


def merge_totals(
    table: StoredTable, keys: Sequence[str], deltas: DataFrame, batch: Batch
) -> None:
    """Add a batch's ``deltas`` to the stored totals by key, exactly once.

    This rewrites the whole table, which suits small aggregates by month, day, city or category.
    """
    combined = table.read().unionByName(deltas.select(*table.schema.names))
    table.replace(combined.transform(sum_by(*keys)), batch)
