"""Detect mistyped ids, labels and dates, measure their impact on reports and suggest corrections.

Reports use exact string matching, and these results are intended for the data owners. To apply the
safe repairs, see :mod:`tallyard.operators.recovery`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    regexp_extract,
    size,
    struct,
    when,
)

from tallyard.functions.dates import parse_iso_date
from tallyard.functions.money import to_currency_units, sum_or_zero
from tallyard.functions.text import normalize_text
from tallyard.operators.lines import get_master_ids, with_amounts
from tallyard.plans.joins import lookup_join, union_by_name

_YEAR_FIRST_PATTERN = (
    r"(?s)\A *([1-9][0-9]{3})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})(?:[ T].*)?\z"
)
_YEAR_LAST_PATTERN = (
    r"(?s)\A *([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([1-9][0-9]{3})(?:[ T].*)?\z"
)
# Formats for parsing malformed dates, most likely first: (regex, year/month/day group indices).
DATE_FORMATS = {
    "year_month_day": (_YEAR_FIRST_PATTERN, (1, 2, 3)),
    "year_day_month": (_YEAR_FIRST_PATTERN, (1, 3, 2)),
    "day_month_year": (_YEAR_LAST_PATTERN, (3, 2, 1)),
    "month_day_year": (_YEAR_LAST_PATTERN, (3, 1, 2)),
}


def orphan_keys(
    clean_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ids missing from the master tables, with line count, revenue and a suggested match.

    Null counts as one orphan id per key column. ``suggested_id`` is the smallest master id that
    differs only in leading or trailing spaces and ASCII case. If a master table is small enough to
    broadcast, Spark runs the anti join before the cleaning shuffle, so few rows are shuffled.
    """

    def find_orphans(key: str, master: DataFrame) -> DataFrame:
        orphans = _aggregate_lines_and_revenue(
            lookup_join(clean_df, get_master_ids(master, key), [key], "anti"), key
        )
        return with_suggested_id(orphans, master, key).select(
            lit(key).alias("key_column"),
            col(key).alias("key_value"),
            "line_count",
            "revenue",
            "suggested_id",
        )

    return union_by_name(
        [find_orphans("product_id", products), find_orphans("customer_id", customers)]
    )


def with_suggested_id(df: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Add the smallest master id matching ``key`` ignoring case and padding, or null if none does."""
    grouped_ids = get_master_ids(master, key).groupBy(
        normalize_text(key).alias("tidied")
    )
    suggestions = grouped_ids.agg(F.min(key).alias("suggested_id"))
    joined_df = lookup_join(
        df.withColumn("tidied", normalize_text(key)), suggestions, ["tidied"], "left"
    )
    return joined_df.drop("tidied")


def master_label_variants(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Find case and padding variants of categories, customer types and cities.

    Variants split one group across multiple report rows. Each is returned with its master row
    count and the most frequent spelling of the same label, with ties broken by ascending label.
    """
    labels = [
        products.unpivot([], ["category"], "label_column", "label"),
        customers.unpivot([], ["customer_type", "city"], "label_column", "label"),
    ]
    label_counts = (
        union_by_name(labels)
        .dropna()
        .groupBy("label_column", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("tidied", normalize_text("label"))
    )
    join_keys = ["label_column", "tidied"]
    canonical_label = min_by("label", struct(-col("row_count"), "label")).alias(
        "suggested_label"
    )
    return (
        lookup_join(
            label_counts,
            label_counts.groupBy(*join_keys).agg(canonical_label),
            join_keys,
        )
        .filter(col("label") != col("suggested_label"))
        .drop("tidied")
    )


def sale_date_repairs(clean_df: DataFrame) -> DataFrame:
    """Suggest a correction for each invalid ``date`` that gives clean lines a null month.

    ``reading`` is the first format in :data:`DATE_FORMATS` that yields a valid date, and
    ``ambiguous`` is true if a later format yields a different one. ``suggested_day`` is null if
    no format yields a valid date.
    """

    def parse_with_format(format_name: str) -> Column:
        pattern, groups = DATE_FORMATS[format_name]
        parts = [regexp_extract("date", pattern, group) for group in groups]
        day = concat_ws("-", *parts).try_cast("date")
        return when(
            day.isNotNull(), struct(lit(format_name).alias("name"), day.alias("day"))
        )

    invalid_dates = _aggregate_lines_and_revenue(
        clean_df.filter(parse_iso_date(col("date")).isNull()), "date"
    )
    best_match = get("readings", 0)
    candidates = array_compact(array(*map(parse_with_format, DATE_FORMATS)))
    return invalid_dates.withColumn("readings", candidates).select(
        *invalid_dates.columns,
        best_match["name"].alias("reading"),
        best_match["day"].alias("suggested_day"),
        (size(array_distinct("readings.day")) > 1).alias("ambiguous"),
    )


def _aggregate_lines_and_revenue(lines: DataFrame, key: str) -> DataFrame:
    revenue = to_currency_units(sum_or_zero("revenue_cents")).alias("revenue")
    return with_amounts(lines).groupBy(key).agg(count("*").alias("line_count"), revenue)
