"""Customer activity, revenue and recency metrics, limited to customers in the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from tallyard.functions.dates import month_label
from tallyard.functions.money import (
    safe_divide,
    to_currency_units,
    sum_or_zero,
    wide_sum,
)
from tallyard.operators.lines import AMOUNTS, dated_lines, sales_period_range
from tallyard.plans.joins import lookup_join
from tallyard.plans.ordering import with_running_totals
from tallyard.plans.reuse import checkpointed
from tallyard.plans.series import fill_gaps

# A customer counts as churned after this many calendar months without a purchase.
CHURN_MONTHS = 3


def customer_months(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate revenue per customer and active month, and join the master attributes."""
    return (
        dated_lines(clean)
        .groupBy("customer_id", "month_no")
        .agg(sum_or_zero("revenue_cents").alias("revenue_cents"))
        .join(customers, "customer_id")
    )


def segment_share_by_month(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the monthly buyer count, revenue and revenue share of each customer type."""
    cents = col("revenue_cents")
    return (
        customer_months(clean, customers)
        .groupBy("month_no", "customer_type")
        .agg(count("*").alias("num_customers"), wide_sum(cents).alias("revenue_cents"))
        .select(
            month_label(col("month_no")).alias("month"),
            "customer_type",
            "num_customers",
            to_currency_units(cents).alias("revenue"),
            safe_divide(cents, F.sum(cents).over(Window.partitionBy("month_no"))).alias(
                "revenue_share"
            ),
        )
    )


def active_customers_by_month(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact monthly counts of active, three-month active, new and churned customers.

    Each active month is carried forward until the customer buys again or churns. This gives at
    most one row per customer and month, so plain counts are distinct counts. Duplicate lines do
    not affect the result, so ``clean`` may also be valid lines that are not deduplicated.
    """
    month_no = col("month_no")
    idle_months = col("idle_months")
    customer_window = Window.partitionBy("customer_id").orderBy(month_no)
    months_to_fill = least(
        lead(month_no).over(customer_window) - month_no - 1, lit(CHURN_MONTHS)
    )
    conditions = {
        "active_customers": idle_months == 0,
        "active_3m": idle_months < CHURN_MONTHS,
        "new_customers": (idle_months == 0) & col("is_first"),
        "lapsed_customers": idle_months == CHURN_MONTHS,
    }
    monthly = (
        customer_months(clean, customers)
        .withColumns(
            {
                "reach": months_to_fill,
                "is_first": lag(month_no).over(customer_window).isNull(),
            }
        )
        .withColumn("idle_months", explode(sequence(lit(0), col("reach"))))
        .groupBy((month_no + idle_months).alias("month_no"))
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    last_active = F.max(when(col("active_customers") > 0, month_no)).over(
        Window.partitionBy()
    )
    observed = monthly.withColumn("last", last_active).filter(month_no <= col("last"))
    gap_filled = fill_gaps(observed, [], last=col("last"), zero=list(conditions))
    return gap_filled.select(month_label(month_no).alias("month"), *conditions)


def customer_cohorts(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    ``retention`` is the fraction of a cohort that buys in a month. The earliest cohorts also
    include customers acquired before the data begins.
    """
    month_no = col("month_no")
    active_count = col("active_customers")
    sparse_cohorts = (
        customer_months(clean, customers)
        .withColumn("joined", F.min(month_no).over(Window.partitionBy("customer_id")))
        .groupBy("joined", "month_no")
        .agg(
            count("*").alias("active_customers"),
            wide_sum("revenue_cents").alias("cents"),
        )
        .withColumn("last", F.max(month_no).over(Window.partitionBy()))
    )
    cohorts = fill_gaps(
        sparse_cohorts, ["joined"], last=col("last"), zero=["active_customers", "cents"]
    )
    cohort_size = first(active_count).over(
        Window.partitionBy("joined").orderBy(month_no)
    )
    return cohorts.select(
        month_label(col("joined")).alias("cohort"),
        (month_no - col("joined")).cast("bigint").alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_count,
        (active_count / cohort_size).alias("retention"),
        to_currency_units("cents").alias("revenue"),
    )


def customer_scorecard(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency, revenue, margin and revenue rank within its type.

    Customers without purchases are included. Equal revenues share a rank. There are only a few
    types, so ranks come from a distributed running count over the distinct revenue values.
    """
    dated_sales = dated_lines(clean)
    _, last_day_no = sales_period_range(dated_sales, step=unix_date)
    purchases = dated_sales.groupBy("customer_id").agg(
        F.max("sale_day").alias("last_sale"),
        count_distinct("transaction_id").alias("transactions"),
        *[F.sum(name).alias(name) for name in AMOUNTS],
    )
    scorecards = checkpointed(
        customers.select("customer_id", "customer_type")
        .join(purchases, "customer_id", "left")
        .withColumns({name: zeroifnull(name) for name in ("transactions", *AMOUNTS)})
    )
    rank_keys = ["customer_type", "revenue_cents"]
    ranks = with_running_totals(
        scorecards.groupBy(*rank_keys).count(),
        order=[desc("revenue_cents")],
        totals={"at_or_above": col("count")},
        group=["customer_type"],
    )
    return lookup_join(scorecards, ranks, rank_keys, "left").select(
        "customer_id",
        "customer_type",
        "last_sale",
        (last_day_no - unix_date("last_sale")).cast("bigint").alias("days_idle"),
        "transactions",
        to_currency_units("revenue_cents").alias("revenue"),
        to_currency_units("margin_cents").alias("gross_margin"),
        (col("at_or_above") - col("count") + 1).alias("segment_rank"),
    )
