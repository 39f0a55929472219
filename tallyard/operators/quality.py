"""Table-level data quality checks and revenue reconciliation for the raw sales export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyard.functions.dates import month_label
from tallyard.functions.missing import is_missing, nan_as_null
from tallyard.functions.money import to_currency_units, sum_or_zero, wide_sum_or_zero
from tallyard.operators.cleaning import count_row_occurrences
from tallyard.operators.lines import get_master_ids, with_amounts, with_month
from tallyard.plans.joins import lookup_join, union_by_name
from tallyard.sources.schemas import DOUBLE


def flagged_transactions(raw_df: DataFrame) -> DataFrame:
    """Return issue counts for each transaction id that contributes to :func:`data_quality_counts`."""
    counts_by_id = raw_df.groupBy("transaction_id").agg(
        count_if(col("quantity") <= 0).alias("bad_quantity"),
        count_if(is_missing(col("discount_pct"))).alias("missing_discount"),
        count("*").alias("occurrences"),
    )
    return counts_by_id.filter(
        "bad_quantity > 0 OR missing_discount > 0 OR occurrences > 1"
    )


def data_quality_counts(raw_df: DataFrame) -> DataFrame:
    """Return one row counting non-positive quantities, missing discounts and duplicate ids."""
    return flagged_transactions(raw_df).agg(
        sum_or_zero("bad_quantity").alias("bad_quantity_rows"),
        sum_or_zero("missing_discount").alias("missing_discount_rows"),
        count_if(col("occurrences") > 1).alias("duplicate_transaction_ids"),
    )


def duplicate_transactions(raw_df: DataFrame) -> DataFrame:
    """Return transaction ids that appear in multiple rows, whether or not the rows are identical."""
    counts_by_id = raw_df.groupBy("transaction_id").agg(count("*").alias("occurrences"))
    return counts_by_id.filter(col("occurrences") > 1)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    NaN counts as null. All columns are profiled in one pass by unpivoting values into one slot
    column per data type, which keeps shuffled rows narrow and compares numbers by value.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    slots = {f"slot_{index}": data_type for index, data_type in enumerate(data_types)}

    def build_cell_struct(position: int) -> Column:
        field = df.schema[position]
        value = (
            nan_as_null(df[field.name]) if field.dataType == DOUBLE else df[field.name]
        )
        slot_values = [
            (value if data_type == field.dataType else lit(None).cast(data_type)).alias(
                slot
            )
            for slot, data_type in slots.items()
        ]
        return struct(lit(position).alias("position"), *slot_values)

    positions = range(len(df.columns))
    unpivoted_df = df.select(inline(array(*map(build_cell_struct, positions))))
    frequencies = unpivoted_df.groupBy("position", *slots).count()
    # Ensure every column gets an output row, even when the input is empty.
    placeholder_rows = df.sparkSession.range(len(positions), numPartitions=1).toDF(
        "position"
    )

    has_value = coalesce(
        *[when(col(slot).isNotNull(), True) for slot in slots], lit(False)
    )
    row_count = col("count")
    profile = (
        union_by_name([frequencies, placeholder_rows])
        .groupBy("position")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(~has_value, row_count)).alias("null_count"),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, row_count).otherwise(0)).alias("top_value_rows"),
        )
    )
    column_name = get(lit(df.columns), col("position").cast("int"))
    return profile.select(column_name.alias("column_name"), *profile.columns[1:])


def revenue_reconciliation(
    raw_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile raw revenue to clean revenue by month, and show the revenue that reports omit.

    Raw revenue is the sum of invalid-quantity revenue, duplicate revenue and clean revenue. The
    last two columns hold the clean revenue with no match in the product and customer master
    tables, respectively. Undated rows are grouped under a null month.
    """
    lines = with_amounts(with_month(count_row_occurrences(raw_df)))
    for key, master in (("product_id", products), ("customer_id", customers)):
        master_ids = get_master_ids(master, key).withColumn(f"listed_{key}", lit(True))
        lines = lookup_join(lines, master_ids, [key], "left")

    cents = col("revenue_cents")
    occurrences = col("copies")
    is_valid = col("quantity") > 0
    metrics = {
        "raw_revenue": cents * occurrences,
        "bad_quantity_revenue": when(is_valid, None).otherwise(cents * occurrences),
        "repeat_revenue": when(is_valid, cents * (occurrences - 1)),
        "clean_revenue": when(is_valid, cents),
        "no_product_revenue": when(is_valid & isnull("listed_product_id"), cents),
        "no_customer_revenue": when(is_valid & isnull("listed_customer_id"), cents),
    }
    monthly_totals = lines.groupBy("month_no").agg(
        *[
            to_currency_units(wide_sum_or_zero(amount)).alias(name)
            for name, amount in metrics.items()
        ]
    )
    return monthly_totals.select(month_label(col("month_no")).alias("month"), *metrics)
