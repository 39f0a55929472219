"""Row-level data quality checks for errors that cleaning does not remove."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyard.functions.missing import is_missing
from tallyard.functions.money import (
    apply_discount,
    extended_amount,
    rounded_ratio,
    to_cents,
    to_currency_units,
)
from tallyard.operators.cleaning import clean_sales, filter_valid_lines
from tallyard.operators.lines import with_amounts
from tallyard.operators.quality import duplicate_transactions
from tallyard.plans.joins import fits_broadcast, lookup_join
from tallyard.plans.reuse import checkpointed
from tallyard.sources.schemas import SALE_COLUMNS

_CENT = Decimal("0.01")
# Generous bound on the error of a few operations on doubles, relative to their largest operand.
_FLOAT_TOLERANCE = 1e-13


def conflicting_transactions(raw: DataFrame) -> DataFrame:
    """Find transaction ids with multiple versions after cleaning, and the columns that differ.

    ``excess_revenue`` is how much reports overstate revenue if only the largest version is correct.
    Unique ids cannot conflict, so only the few duplicated ones are cleaned and compared.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    duplicate_ids = checkpointed(
        duplicate_transactions(filter_valid_lines(raw)).select("transaction_id")
    )
    if fits_broadcast(duplicate_ids):
        duplicate_ids = broadcast(duplicate_ids)
    versions = with_amounts(
        clean_sales(lookup_join(raw, duplicate_ids, ["transaction_id"], "left_semi"))
    )
    conflicting_cols = [when(has_conflict(name), name) for name in SALE_COLUMNS[1:]]
    revenue = zeroifnull("revenue_cents")
    return (
        versions.groupBy("transaction_id")
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *conflicting_cols).alias("differing_columns"),
            to_currency_units(F.sum(revenue)).alias("revenue"),
            to_currency_units(F.sum(revenue) - F.max(revenue)).alias("excess_revenue"),
        )
        .filter(col("versions") > 1)
    )


def line_amount_audit(clean: DataFrame) -> DataFrame:
    """Return one row per line amount inconsistent with the line's price, quantity and discount.

    A one-cent tolerance allows for point-of-sale rounding. A check is skipped if any of its inputs
    is null. Lines that clearly match are filtered out before the deduplication shuffle, so only
    the few candidate mismatches are shuffled and recomputed exactly.
    """
    quantity = col("quantity")
    billed = to_cents(col("net_revenue")) * lit(_CENT)
    gross = extended_amount(col("unit_price"), quantity)
    stated_and_expected = {
        "net_revenue": (billed, apply_discount(gross, col("discount_pct"))),
        "total_cost": (col("total_cost"), extended_amount(col("unit_cost"), quantity)),
    }
    mismatches = [
        when(
            F.abs(expected - stated).cast("decimal(38,3)") > lit(_CENT),
            struct(
                lit(name).alias("amount_column"),
                col(name).cast("double").alias("stated"),
                expected.cast("double").alias("expected"),
            ),
        )
        for name, (stated, expected) in stated_and_expected.items()
    ]
    candidates = clean.filter(
        _is_mismatch_candidate("net_revenue", "unit_price", col("discount_pct"))
        | _is_mismatch_candidate("total_cost", "unit_cost", lit(0))
    )
    return candidates.select(
        "transaction_id", inline(array_compact(array(*mismatches)))
    )


def missing_discount_recovery(raw: DataFrame) -> DataFrame:
    """Infer missing discounts from each line's billed amount."""
    lines = with_implied_discount(
        clean_sales(raw.filter(is_missing(col("discount_pct"))))
    )
    output_cols = "quantity", "unit_price", "net_revenue", "implied_discount_pct"
    return lines.select("transaction_id", *output_cols)


def with_implied_discount(lines: DataFrame) -> DataFrame:
    """Add ``implied_discount_pct``, the percentage reduction from list amount to billed amount.

    It is rounded to one decimal, and null if it cannot be computed or lies outside 0 to 100.
    """
    gross = when(
        col("unit_price") > 0, extended_amount(col("unit_price"), col("quantity"))
    )
    discount_cents = 100 * col("gross") - col("revenue_cents")
    # Exclude amounts far from the list price first: their percentage could overflow a bigint.
    is_plausible = F.abs(discount_cents) <= 200 * col("gross")
    percent = when(is_plausible, rounded_ratio(discount_cents, col("gross"), places=1))
    implied_discount = when(col("percent").between(0, 100), col("percent"))
    return (
        with_amounts(lines)
        .withColumn("gross", gross)
        .withColumn("percent", percent)
        .select(*lines.columns, implied_discount.alias("implied_discount_pct"))
    )


def median_quantities(clean: DataFrame) -> DataFrame:
    """Compute each product's ``line_count`` and exact ``median_quantity``.

    The median is computed from a histogram with one row per distinct quantity, which avoids data
    skew from shuffling all of a best seller's lines to one task.
    """
    histogram = (
        clean.filter(col("product_id").isNotNull())
        .groupBy("product_id", "quantity")
        .count()
    )
    product_window = Window.partitionBy("product_id")
    cumulative_counts = histogram.withColumns(
        {
            "line_count": F.sum("count").over(product_window),
            "up_to_here": F.sum("count").over(product_window.orderBy("quantity")),
        }
    )
    quantity = col("quantity")
    midpoint_offset = 2 * col("up_to_here") - col("line_count")
    lower = F.min(when(midpoint_offset >= 0, quantity))
    upper = F.min(when(midpoint_offset > 0, quantity))
    return cumulative_counts.groupBy("product_id", "line_count").agg(
        (lower / 2 + upper / 2).alias("median_quantity")
    )


def quantity_outliers(
    clean: DataFrame, factor: int = 20, min_lines: int = 10
) -> DataFrame:
    """Find lines above ``factor`` times the median quantity, for products with enough lines."""
    medians = median_quantities(clean).filter(col("line_count") >= min_lines)
    # Clean quantities are at least 1, and so is every median, so smaller lines can be skipped.
    candidates = clean.filter(col("quantity") > factor)
    return (
        lookup_join(candidates, medians, ["product_id"])
        .filter(col("quantity") > factor * col("median_quantity"))
        .select("transaction_id", "product_id", "quantity", "median_quantity")
    )


def _is_mismatch_candidate(
    amount_col: str, per_unit_col: str, discount_pct: Column
) -> Column:
    """Build a cheap floating-point prefilter that matches every amount off by a cent or more."""
    gross = col(per_unit_col).cast("double") * col("quantity")
    difference = F.abs(gross * (1 - discount_pct / 100) - col(amount_col))
    return difference + _FLOAT_TOLERANCE * (F.abs(gross) + F.abs(amount_col)) >= float(
        _CENT
    )
