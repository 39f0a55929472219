"""Market basket analysis: products frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    row_number,
    size,
)

from tallyard.operators.cleaning import filter_valid_lines
from tallyard.operators.lines import dated_lines, join_customers, join_products
from tallyard.plans.joins import lookup_join
from tallyard.plans.ordering import top_per_group
from tallyard.plans.reuse import checkpointed

# Accounts of this customer type are shared by unrelated buyers.
POOLED_ACCOUNTS = "Counter Sales"

_BASKET_KEYS = ["customer_id", "sale_day"]


def products_bought_together(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    limit: int = 10,
    chunk_size: int = 256,
) -> DataFrame:
    """Return each known product's top ``limit`` partners by co-occurrence; smaller ids win ties.

    A basket is one known customer's purchases on one day. ``confidence`` is the fraction of the
    product's baskets that contain the partner, and ``lift`` divides that by the partner's support.
    Duplicate lines do not affect a basket, so ``sales`` may be raw or clean.

    Basket size is not capped. Large baskets are split into chunks of ``chunk_size`` products, and
    the chunk pairs are repartitioned across all tasks.
    """
    buyers = customers.filter(~col("customer_type").eqNullSafe(POOLED_ACCOUNTS))
    items = (
        dated_lines(filter_valid_lines(sales))
        .select(*_BASKET_KEYS, "product_id")
        .distinct()
    )
    item_index = (
        row_number().over(Window.partitionBy(*_BASKET_KEYS).orderBy("product_id")) - 1
    )
    chunks = checkpointed(
        join_customers(join_products(items, products), buyers)
        .withColumn("piece", floor(item_index / chunk_size))
        .groupBy(*_BASKET_KEYS, "piece")
        .agg(collect_list("product_id").alias("items"))
    )
    pair_counts = (
        chunks.join(chunks.toDF(*_BASKET_KEYS, "other_piece", "others"), _BASKET_KEYS)
        .filter(size(array_union("items", "others")) > 1)
        .repartition(*_BASKET_KEYS, "piece", "other_piece")
        .select(explode("items").alias("product_id"), "others")
        .select("product_id", explode("others").alias("partner_id"))
        .filter("product_id != partner_id")
        .groupBy("product_id", "partner_id")
        .agg(count("*").alias("basket_count"))
    )
    top_pairs = top_per_group(
        pair_counts,
        ["product_id"],
        [desc("basket_count")],
        ["partner_id"],
        limit,
        "partner_rank",
    )

    basket_counts = (
        chunks.select(explode("items").alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    total_baskets = chunks.agg(count_if(col("piece") == 0)).scalar()
    top_pairs = lookup_join(
        top_pairs, basket_counts.toDF("partner_id", "partner_baskets"), ["partner_id"]
    )
    confidence = col("basket_count") / col("count")
    return top_pairs.join(basket_counts, "product_id").select(
        "product_id",
        "partner_rank",
        "partner_id",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / total_baskets)).alias("lift"),
    )
