"""Sales drill-downs beyond the standard reports: the sales cube and product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    rank,
    row_number,
    when,
)

from tallyard.functions.dates import month_label
from tallyard.functions.money import (
    safe_divide,
    to_currency_units,
    sum_or_zero,
    wide_sum,
)
from tallyard.operators.lines import AMOUNTS, dated_lines, join_customers, join_products
from tallyard.operators.reports import product_totals
from tallyard.plans.cubes import grouping_label
from tallyard.plans.ordering import top_per_group, with_running_totals
from tallyard.plans.reuse import checkpointed

CUBE_DIMENSIONS = ("month", "category", "city", "customer_type")


def sales_cube(
    clean_sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute line count, exact distinct customers, revenue and margin for all 16 grouping sets.

    ``grouped_by`` lists a row's dimensions, which distinguishes a null value from a rolled-up one.

    A distinct count inside a cube would shuffle sixteen copies of the lines. However, a customer
    has one city and one type, so can only be double-counted across months or categories. Flagging
    one row per customer for each month, each category and overall turns the count into a sum.
    """
    customer_totals = (
        join_products(dated_lines(clean_sales), products, "category")
        .groupBy("customer_id", "month_no", "category")
        .agg(
            count("*").alias("line_count"),
            *[sum_or_zero(name).alias(name) for name in AMOUNTS],
        )
        .join(customers, "customer_id")
    )
    customer_window = Window.partitionBy("customer_id")
    by_month = customer_window.orderBy("month_no")
    by_category = customer_window.orderBy("category")
    distinct_flags = {
        "in_cell": lit(True),
        "in_month": row_number().over(by_month) == rank().over(by_month),
        "in_category": row_number().over(by_category) == rank().over(by_category),
        "overall": row_number().over(by_month) == 1,
    }
    base_aggregates = (
        customer_totals.withColumns(distinct_flags)
        .groupBy("month_no", "category", "city", "customer_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[wide_sum(name).alias(name) for name in AMOUNTS],
            *[count_if(flag).alias(flag) for flag in distinct_flags],
        )
        .withColumn("month", month_label(col("month_no")))
    )
    has_month = grouping("month") == 0
    has_category = grouping("category") == 0
    num_customers = (
        when(has_month & has_category, F.sum("in_cell"))
        .when(has_month, F.sum("in_month"))
        .when(has_category, F.sum("in_category"))
        .otherwise(F.sum("overall"))
    )
    measures = {
        "line_count": F.sum("line_count"),
        "num_customers": num_customers,
        "revenue": to_currency_units(F.sum("revenue_cents")),
        "gross_margin": to_currency_units(F.sum("margin_cents")),
    }
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        grouping_label(CUBE_DIMENSIONS),
        *[value.alias(name) for name, value in measures.items()],
    )
    return cube.select("grouped_by", *CUBE_DIMENSIONS, *measures)


def top_products_by_city(
    clean_sales: DataFrame, products: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue per city and month, breaking ties by lowest product id."""
    totals = (
        join_customers(dated_lines(clean_sales), customers, "city")
        .groupBy("city", "month_no", "product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            sum_or_zero("revenue_cents").alias("cents"),
        )
        .join(products.select("product_id", "product_name"), "product_id")
    )
    top_products = top_per_group(
        totals,
        ["city", "month_no"],
        [desc("cents")],
        ["product_id"],
        limit,
        "revenue_rank",
    )
    return top_products.select(
        "city",
        month_label(col("month_no")).alias("month"),
        "revenue_rank",
        "product_id",
        "product_name",
        "units_sold",
        to_currency_units("cents").alias("revenue"),
    )


def product_abc_classes(
    clean_sales: DataFrame,
    products: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is ``A`` if the products ranked above it account for less than ``a_percent`` of total
    revenue, ``B`` if they account for less than ``b_percent``, and ``C`` otherwise.
    """
    revenue = col("revenue_cents")
    matched_totals = product_totals(clean_sales).join(products, "product_id")
    positive_totals = checkpointed(
        matched_totals.filter(revenue > 0).select("product_id", revenue)
    )
    ranked = with_running_totals(
        positive_totals,
        order=[revenue.desc(), col("product_id")],
        totals={"revenue_rank": lit(1), "so_far": revenue.cast("decimal(19,0)")},
    ).withColumn("overall", positive_totals.agg(wide_sum(revenue)).scalar())
    scaled_preceding_revenue = 100 * (col("so_far") - revenue)
    total_revenue = col("overall")
    abc_class = (
        when(scaled_preceding_revenue < a_percent * total_revenue, "A")
        .when(scaled_preceding_revenue < b_percent * total_revenue, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        to_currency_units(revenue).alias("revenue"),
        "revenue_rank",
        safe_divide(col("so_far"), total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
