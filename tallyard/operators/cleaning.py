"""Validate and deduplicate the raw sales export into the canonical table of sale lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    struct,
    when,
)

from tallyard.functions.missing import missing_as_zero
from tallyard.plans.joins import fits_broadcast, lookup_join, union_by_name
from tallyard.sources.dataset import Dataset
from tallyard.sources.schemas import SALE_COLUMNS

REPLACE = "replace"
VOID = "void"


def with_filled_discount(df: DataFrame) -> DataFrame:
    """Fill missing discounts with 0. Amounts are never recomputed."""
    return df.withColumn("discount_pct", missing_as_zero(col("discount_pct")))


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Apply row-level cleaning: keep positive quantities and fill missing discounts."""
    return with_filled_discount(df.filter(col("quantity") > 0))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return the valid lines, deduplicated on all ten sale columns.

    Lines that share a transaction id but differ elsewhere are kept, as are invalid dates and
    unknown ids. Duplicates are merged map-side and the shuffle key includes all columns, so
    neither heavy duplication nor a very common id causes data skew.
    """
    return filter_valid_lines(raw).select(line_dedup_key()).distinct().select("line.*")


def load_clean_sales(dataset: Dataset) -> DataFrame:
    """Read the stored clean table if it is up to date; otherwise clean the raw sales."""
    stored = dataset.stored_clean_sales()
    return clean_sales(dataset["sales_raw"]) if stored is None else stored


def clean_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Clean and deduplicate lines across tables, tagging each with its first ``source``."""
    combined = union_by_name(
        filter_valid_lines(df).select(
            line_dedup_key(), lit(source_index).alias("place")
        )
        for source_index, df in enumerate(sources.values())
    )
    first_source = get(lit(list(sources)), F.min("place")).alias("source")
    return combined.groupBy("line").agg(first_source).select("line.*", "source")


def find_new_lines(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the clean lines of ``raw`` that are not among the clean lines of ``existing``.

    One aggregation deduplicates and compares both sides, whereas an anti-join would shuffle each
    side twice. If ``raw`` is small, only existing lines with matching transaction ids are shuffled.
    """
    ids = raw.select("transaction_id")
    if fits_broadcast(ids):
        existing = lookup_join(existing, broadcast(ids), ids.columns, "left_semi")
    tagged_dfs = [
        filter_valid_lines(df).select(line_dedup_key(), lit(is_existing).alias("known"))
        for df, is_existing in ((raw, False), (existing, True))
    ]
    lines = (
        union_by_name(tagged_dfs).groupBy("line").agg(bool_or("known").alias("known"))
    )
    return lines.filter(~col("known")).select("line.*")


def count_row_occurrences(raw: DataFrame) -> DataFrame:
    """Count each distinct raw row's occurrences as ``copies``, after filling missing discounts."""
    lines = with_filled_discount(raw).select(line_dedup_key())
    return (
        lines.groupBy("line").agg(count("*").alias("copies")).select("line.*", "copies")
    )


def sales_rejects(raw: DataFrame) -> DataFrame:
    """Return each distinct row that cleaning rejects, with the reason and removed row count."""
    quantity = col("quantity")
    reason = (
        when(quantity.isNull(), "null_quantity")
        .when(quantity <= 0, "bad_quantity")
        .otherwise("repeat")
    )
    removed_count = col("copies") - when(quantity > 0, 1).otherwise(0)
    return (
        count_row_occurrences(raw)
        .select(
            *SALE_COLUMNS, reason.alias("reason"), removed_count.alias("removed_rows")
        )
        .filter(col("removed_rows") > 0)
    )


def sales_sample(raw: DataFrame, size: int = 100) -> DataFrame:
    """Return the first ``size`` clean lines, ordered by all ten columns from left to right.

    The lowest ids are checked first. If at least ``size`` are distinct, no higher id can be in the
    result, and the rest of the table needs no cleaning. Otherwise the full table is cleaned.
    """
    id_col = col("transaction_id")
    lowest_ids = filter_valid_lines(raw).select(id_col).orderBy(id_col).limit(4 * size)
    distinct_count, max_id = lowest_ids.agg(
        count_distinct(id_col), F.max(id_col)
    ).first()
    candidates = (
        raw.filter(id_col.isNull() | (id_col <= max_id))
        if distinct_count >= size
        else raw
    )
    return clean_sales(candidates).orderBy(*SALE_COLUMNS).limit(size)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest ``replace`` or ``void`` per transaction, breaking ties by highest id."""
    payload = struct("correction_type", *SALE_COLUMNS[1:])
    return (
        corrections.filter(col("correction_type").isin(REPLACE, VOID))
        .groupBy("transaction_id")
        .agg(max_by(payload, struct("issued_at", "correction_id")).alias("latest"))
        .select("transaction_id", "latest.*")
    )


def replacement_lines(latest_corrections: DataFrame) -> DataFrame:
    """Return the valid replacement lines from the output of :func:`get_latest_corrections`."""
    return filter_valid_lines(
        latest_corrections.filter(col("correction_type") == REPLACE)
    ).select(*SALE_COLUMNS)


def line_dedup_key() -> Column:
    """Pack the ten sale columns into one struct grouping key.

    With plain columns, Spark first tries a small hash map optimised for low-cardinality keys.
    Nearly every line is unique, so that only adds overhead, and a struct key bypasses it.
    """
    return struct(*SALE_COLUMNS).alias("line")
