"""Standard sales reports and KPIs.

Sales lines are aggregated by product or customer before joining to master data, so a hot key, such
as a best-selling product or a walk-in account, reaches the join as one row. Lines with no match in
a master table are excluded from the reports built on it. Grouping values are compared exactly, and
null forms its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    octet_length,
    posexplode,
    when,
)

from tallyard.functions.dates import month_label
from tallyard.functions.money import (
    safe_divide,
    rounded_ratio,
    round_to_units,
    sum_or_zero,
    round_to_units_as_double,
    wide_sum,
)
from tallyard.operators.lines import AMOUNTS, with_amounts, join_customers, with_month
from tallyard.plans.joins import lookup_join, union_by_name

_SUBTOTAL_KEYS = ("product_id", "customer_id", "date")


def subtotals(clean_sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by product, by customer and by date in a single scan.

    Revenue is a decimal because a daily total may overflow a bigint. Quantity and margin are only
    computed for products. Use :func:`subtotals_per` to select one of the three groupings.
    """
    # Null out strings of the wrong length for a date: free text could create one group per line.
    candidate_date = when(octet_length("date") == len("yyyy-MM-dd"), col("date"))
    exploded_keys = posexplode(array(*_SUBTOTAL_KEYS)).alias("key_no", "key")
    is_product_group = _is_grouped_by("product_id")
    return (
        with_amounts(clean_sales.withColumn("date", candidate_date))
        .select(exploded_keys, "quantity", *AMOUNTS)
        .groupBy("key_no", "key")
        .agg(
            count("*").alias("line_count"),
            wide_sum("revenue_cents").alias("revenue_cents"),
            F.sum(when(is_product_group, col("quantity"))).alias("quantity"),
            F.sum(when(is_product_group, col("margin_cents"))).alias("margin_cents"),
        )
    )


def subtotals_per(shared: DataFrame, key: str) -> DataFrame:
    """Select the :func:`subtotals` rows for one grouping key.

    :func:`product_totals`, :func:`customer_segment` and :func:`monthly_totals` each accept the
    subtotals for their key instead of sales lines, and return the same result.
    """
    return (
        shared.filter(_is_grouped_by(key)).drop("key_no").withColumnRenamed("key", key)
    )


def split_out_duplicate_ids(
    per_customer: DataFrame, clean_sales: DataFrame, repeated_ids: DataFrame
) -> DataFrame:
    """Prepare customer subtotals for the distinct transaction count in :func:`city_performance`.

    A line counts as one transaction unless its id is null or duplicated. For each such line, append
    a row with its id and a ``line_count`` of -1. ``repeated_ids`` must contain every duplicated id
    exactly once; extra ids do not affect the count.
    """
    # A shuffled hash join on the few ids per partition avoids sorting the sales lines.
    flagged_ids = repeated_ids.select(
        "transaction_id", lit(True).alias("repeated")
    ).hint("shuffle_hash")
    adjustments = (
        lookup_join(clean_sales, flagged_ids, ["transaction_id"], "left")
        .filter(col("repeated") | isnull("transaction_id"))
        .select("customer_id", "transaction_id", lit(-1).alias("line_count"))
    )
    return union_by_name([per_customer, adjustments])


def product_totals(clean_sales: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and margin by product id, including unknown ids."""
    return (
        _as_subtotals(clean_sales)
        .groupBy("product_id")
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            F.sum("quantity").alias("units_sold"),
            *[F.sum(name).cast("bigint").alias(name) for name in AMOUNTS],
        )
    )


def category_totals(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up :func:`product_totals` by category. The totals are additive across batches."""
    per_category = per_product.join(products, "product_id").groupBy("category")
    return per_category.agg(*[wide_sum(name).alias(name) for name in AMOUNTS])


def category_report(totals: DataFrame) -> DataFrame:
    """Round and sort :func:`category_totals`; the margin percentage uses the unrounded sums."""
    revenue, margin = map(col, AMOUNTS)
    return totals.select(
        "category",
        round_to_units_as_double(revenue).alias("total_revenue"),
        round_to_units_as_double(margin).alias("gross_margin"),
        rounded_ratio(100 * margin, revenue, places=1).alias("margin_pct"),
    ).orderBy(desc("total_revenue"), "category")


def revenue_by_category(clean_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, gross margin and margin percentage per category, highest revenue first."""
    return category_report(category_totals(product_totals(clean_sales), products))


def monthly_totals(clean_sales: DataFrame) -> DataFrame:
    """Sum ``line_count`` and ``revenue_cents`` by ``month``, which is null for undated lines."""
    sum_fn = F.sum if _are_subtotals(clean_sales) else wide_sum
    return (
        _as_subtotals(with_month(clean_sales))
        .groupBy("month_no")
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            sum_fn("revenue_cents").alias("revenue_cents"),
        )
        .select(
            month_label(col("month_no")).alias("month"), "line_count", "revenue_cents"
        )
    )


def monthly_revenue_trend(clean_sales: DataFrame) -> DataFrame:
    """Return revenue in whole currency units for each month with sales, null month first."""
    monthly = monthly_totals(clean_sales).select(
        "month", round_to_units_as_double("revenue_cents").alias("revenue")
    )
    return monthly.orderBy("month")


def top_products(
    clean_sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue. Products are keyed by id, so names may repeat."""
    return product_ranking(product_totals(clean_sales), products, limit)


def product_ranking(
    per_product: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Build the :func:`top_products` report from precomputed :func:`product_totals`."""
    return (
        per_product.withColumn("revenue", round_to_units_as_double("revenue_cents"))
        .join(products, "product_id")
        .orderBy(desc("revenue"), "product_id")
        .limit(limit)
        .select("product_name", "category", "units_sold", "revenue")
    )


def customer_segment(clean_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return active customer count, revenue and revenue per customer for each customer type."""
    revenue_cents = col("revenue_cents")
    num_customers = col("num_customers")
    per_type = (
        _as_subtotals(clean_sales)
        .groupBy("customer_id")
        .agg(F.sum(revenue_cents).cast("bigint").alias("revenue_cents"))
        .join(customers, "customer_id")
        .groupBy("customer_type")
        .agg(
            count("*").alias("num_customers"),
            wide_sum(revenue_cents).alias("revenue_cents"),
        )
    )
    return per_type.select(
        "customer_type",
        num_customers,
        round_to_units_as_double(revenue_cents).alias("revenue"),
        rounded_ratio(revenue_cents, 100 * num_customers).alias(
            "avg_revenue_per_customer"
        ),
    ).orderBy(desc("revenue"), "customer_type")


def city_performance(clean_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue and distinct transaction count per customer city.

    Spark shuffles on both city and id for the distinct count, so a large city is spread across all
    tasks. Passing the output of :func:`split_out_duplicate_ids` instead of sales lines leaves few
    ids to count.
    """
    revenue_cents = wide_sum("revenue_cents")
    transaction_count = count_distinct("transaction_id")
    cities = customers.select("customer_id", "city")
    if _are_subtotals(clean_sales):
        # As with line-level input, duplicate customer rows multiply revenue but not transactions.
        cities = cities.groupBy(*cities.columns).agg(count("*").alias("listings"))
        revenue_cents = F.sum(col("revenue_cents") * col("listings"))
        transaction_count += sum_or_zero("line_count")
    return (
        _as_subtotals(join_customers(clean_sales, cities, *cities.columns[1:]))
        .groupBy("city")
        .agg(
            round_to_units_as_double(revenue_cents).alias("revenue"),
            transaction_count.alias("transactions"),
        )
        .orderBy(desc("revenue"), "city")
    )


def kpi_summary(
    clean_sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row with revenue, gross margin ratio, clean line count and active customers.

    Revenue and margin sum the rounded category totals, so they reconcile with the category report.
    The result equals :func:`kpis_from_reports`, but the sales lines are cleaned only once.
    """
    categories = (
        product_totals(clean_sales)
        .join(products.withColumn("listed", lit(True)), "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[wide_sum(when(col("listed"), col(name))).alias(name) for name in AMOUNTS],
        )
    )
    active_customers = (
        clean_sales.select("customer_id").distinct().join(customers, "customer_id")
    )
    return _aggregate_kpis(
        categories.select(
            round_to_units("revenue_cents").alias("revenue"),
            round_to_units("margin_cents").alias("margin"),
            "line_count",
        ),
        active_customers.agg(count("*").alias("buyers")),
    )


def kpis_from_reports(
    categories: DataFrame, segments: DataFrame, clean_sales: DataFrame
) -> DataFrame:
    """Compute the :func:`kpi_summary` metrics from existing category and segment reports."""
    return _aggregate_kpis(
        categories.select(
            col("total_revenue").cast("bigint").alias("revenue"),
            col("gross_margin").cast("bigint").alias("margin"),
        ),
        clean_sales.agg(count("*").alias("line_count")),
        segments.select(col("num_customers").alias("buyers")),
    )


def _is_grouped_by(key: str) -> Column:
    return col("key_no") == _SUBTOTAL_KEYS.index(key)


def _are_subtotals(df: DataFrame) -> bool:
    return "net_revenue" not in df.columns


def _as_subtotals(df: DataFrame) -> DataFrame:
    """Convert each sales line to a one-line subtotal; return existing subtotals unchanged."""
    return (
        df if _are_subtotals(df) else with_amounts(df).withColumn("line_count", lit(1))
    )


def _aggregate_kpis(*dfs: DataFrame) -> DataFrame:
    """Compute KPIs by summing the inputs' ``revenue``, ``margin``, ``line_count``, ``buyers``."""
    return union_by_name(dfs).agg(
        sum_or_zero("revenue").cast("double").alias("total_revenue"),
        safe_divide(sum_or_zero("margin"), sum_or_zero("revenue")).alias(
            "gross_margin_pct"
        ),
        sum_or_zero("line_count").alias("total_transactions"),
        sum_or_zero("buyers").alias("active_customers"),
    )
