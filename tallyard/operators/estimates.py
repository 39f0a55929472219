"""Approximate aggregations and sampling for queries that do not need an exact count or full sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyard.functions.dates import month_label
from tallyard.operators.cleaning import filter_valid_lines
from tallyard.operators.lines import dated_lines, join_products
from tallyard.plans.cubes import grouping_label
from tallyard.plans.joins import lookup_join
from tallyard.plans.ordering import top_per_group
from tallyard.sources.schemas import SALE_COLUMNS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# 2**14 HyperLogLog buckets: a standard error of 0.8% for at most 16 kB per sketch.
_HLL_LG_CONFIG_K = 14
# Categories are hashed into this many sampling cutoff slots, which bounds the broadcast size.
_CUTOFF_SLOTS = 4096


def customer_sketches(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active customers per city and month.

    Only customers in the customer master are included. Duplicate lines do not affect a sketch,
    so the full deduplication shuffle is not needed.
    """
    buyers = (
        dated_lines(filter_valid_lines(raw_sales))
        .select("customer_id", "month_no")
        .distinct()
    )
    # Hash the ids first because sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return (
        buyers.join(customers, "customer_id")
        .groupBy("city", "month_no")
        .agg(sketch.alias("sketch"))
        .select("city", month_label(col("month_no")).alias("month"), "sketch")
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate active customers by city and month, by each alone and overall."""
    dimensions = ("city", "month")
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers")
    cube = sketches.cube(*dimensions).agg(grouping_label(dimensions), estimate)
    return cube.select("grouped_by", *dimensions, "active_customers")


def approx_line_value_quantiles(
    clean_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line revenue per category and month."""
    quantiles = percentile_approx(
        "net_revenue", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    billed_lines = dated_lines(clean_sales).filter(col("net_revenue").isNotNull())
    return (
        join_products(billed_lines, products, "category")
        .groupBy("category", "month_no")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .select(
            "category",
            month_label(col("month_no")).alias("month"),
            "line_count",
            *[col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def heavy_hitters(raw_sales: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Find the product and customer ids that appear in at least ``min_percent`` of the raw rows.

    A fixed-size frequent-items summary yields at most ``200 / min_percent`` candidates per column,
    with no false negatives. A second scan counts only those candidates, so the long tail of ids
    is never shuffled.
    """
    key_columns = ["product_id", "customer_id"]
    frequent_items = raw_sales.freqItems(key_columns, support=min_percent / 200).first()
    candidates = sorted(
        {key for keys in frequent_items for key in keys if key is not None}
    )
    total_rows = raw_sales.agg(count("*")).scalar()
    return (
        raw_sales.unpivot([], key_columns, "key_column", "key_value")
        .filter(col("key_value").isin(candidates))
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(100 * col("estimated_rows") >= min_percent * total_rows)
    )


def stratified_audit_sample(
    clean_sales: DataFrame, products: DataFrame, per_category: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly sample lines per category; ``weight`` is the number of lines each one represents.

    Lines are hashed on their contents and the ``seed``, and the lowest hashes are selected, so the
    sample is deterministic regardless of input order, partitioning or retries. A histogram of hash
    lengths in hex digits gives a cutoff for pre-filtering, so only a few lines are sorted.
    """
    hashed_lines = (
        join_products(clean_sales, products, "category")
        .withColumn("lot", xxhash64(lit(seed), *SALE_COLUMNS))
        .withColumn("digits", length(F.hex("lot")))
    )
    length_counts = hashed_lines.groupBy("category", "digits").count()
    num_shorter = F.sum("count").over(
        Window.partitionBy("category").orderBy("digits")
    ) - col("count")
    slot = xxhash64("category").bitwiseAND(_CUTOFF_SLOTS - 1).alias("cutoff_slot")
    cutoffs = (
        length_counts.withColumn("shorter", num_shorter)
        .filter(col("shorter") < per_category)
        .groupBy(slot)
        .agg(F.max("digits").alias("most_digits"))
    )
    candidates = hashed_lines.select("*", slot).join(broadcast(cutoffs), "cutoff_slot")
    sampled_lines = top_per_group(
        candidates.filter(col("digits") <= col("most_digits")),
        group=["category"],
        order=[col("digits"), col("lot")],
        identity=SALE_COLUMNS,
        limit=per_category,
        rank_column="sample_no",
    )
    category_counts = length_counts.groupBy("category").agg(
        F.sum("count").alias("category_lines")
    )
    weight = col("category_lines") / least("category_lines", lit(per_category))
    return lookup_join(sampled_lines, category_counts, ["category"]).select(
        "category", "sample_no", "category_lines", weight.alias("weight"), *SALE_COLUMNS
    )
