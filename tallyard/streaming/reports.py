"""Streaming versions of the standard reports. Exact totals are stored, then rounded on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from tallyard.functions.money import round_to_units_as_double, wide_sum
from tallyard.operators.cleaning import filter_valid_lines
from tallyard.operators.lines import with_amounts, join_customers
from tallyard.operators.reports import (
    category_report,
    category_totals,
    monthly_totals,
    product_totals,
)
from tallyard.plans.joins import lookup_join, union_by_name
from tallyard.plans.reuse import cached
from tallyard.sources.schemas import (
    BIGINT,
    SALE_COLUMNS,
    SALE_TYPES,
    TEXT,
    TOTAL_CENTS,
    schema_of,
)
from tallyard.sources.tables import Batch
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import (
    merge_totals,
    append_batch,
    new_clean_lines,
    with_batch_time,
)


def start_monthly_revenue_stream(runner: StreamRunner, feed: DataFrame) -> LiveView:
    """Maintain monthly line counts and revenue; late lines count toward their month of sale."""
    schema = schema_of(month=TEXT, line_count=BIGINT, revenue_cents=TOTAL_CENTS)
    table = runner.warehouse.table("live/monthly_revenue", schema)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        merge_totals(table, ["month"], monthly_totals(lines), batch)

    runner.each_batch("monthly_revenue", new_clean_lines(feed), process_batch)
    return LiveView(table, _with_rounded_revenue)


def start_revenue_by_category_stream(
    runner: StreamRunner, feed: DataFrame, products: DataFrame
) -> LiveView:
    """Maintain revenue and margin per category for products in the catalog."""
    schema = schema_of(
        category=TEXT, revenue_cents=TOTAL_CENTS, margin_cents=TOTAL_CENTS
    )
    table = runner.warehouse.table("live/revenue_by_category", schema)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        merge_totals(
            table, ["category"], category_totals(product_totals(lines), products), batch
        )

    runner.each_batch("revenue_by_category", new_clean_lines(feed), process_batch)
    return LiveView(table, category_report)


def start_city_performance_stream(
    runner: StreamRunner, feed: DataFrame, customers: DataFrame
) -> LiveView:
    """Maintain cumulative revenue and exact distinct transaction and customer counts per city.

    Streaming does not support distinct counts, so each line is exploded into three facts: line,
    transaction and customer. Each fact is counted when first seen, in the city of its first
    customer. The rare transaction that spans cities has its additional cities stored separately
    and counts once in each. Cities are joined after the stateful step, where Spark can split
    skewed join partitions.
    """
    schema = schema_of(
        city=TEXT,
        revenue_cents=TOTAL_CENTS,
        transactions=BIGINT,
        active_customers=BIGINT,
    )
    table = runner.warehouse.table("live/city_performance", schema)
    multi_city_table = runner.warehouse.table(
        "live/further_cities", schema_of(transaction_id=TEXT, city=TEXT)
    )

    def process_batch(facts: DataFrame, batch: Batch) -> None:
        extra_cities = _additional_cities(facts, customers)
        with cached(
            lookup_join(
                extra_cities, multi_city_table.read(), extra_cities.columns, "left_anti"
            )
        ) as new_cities:
            first_seen = join_customers(facts.filter("is_new"), customers, "city")
            new_facts = union_by_name(
                [first_seen, new_cities.withColumn("kind", lit("transaction"))]
            )
            # Write the multi-city table last, or a replayed batch would anti-join against its own rows.
            merge_totals(table, ["city"], _city_totals(new_facts), batch)
            if not new_cities.isEmpty():
                append_batch(multi_city_table, new_cities, batch)

    runner.each_batch("city_performance", _fact_updates(feed), process_batch)
    return LiveView(table, _with_rounded_revenue)


def _fact_updates(feed: DataFrame) -> DataFrame:
    """Return the facts in each micro-batch, with their first customer and an ``is_new`` flag."""
    fact_structs = array(
        _build_fact("line", *SALE_COLUMNS),
        _build_fact("transaction", "transaction_id"),
        _build_fact("customer", "customer_id"),
    )
    facts = with_batch_time(filter_valid_lines(feed)).select(
        struct("batch_time", "customer_id").alias("sighting"), inline(fact_structs)
    )
    fact_state = facts.groupBy("kind", *SALE_COLUMNS).agg(
        F.min("sighting").alias("first"),
        F.max("sighting.batch_time").alias("last_time"),
    )
    is_new = col("first.batch_time") == col("last_time")
    updates = fact_state.withColumns(
        {"customer_id": col("first.customer_id"), "is_new": is_new}
    )
    return updates.drop("first", "last_time")


def _additional_cities(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the cities of each transaction's new lines, excluding its first customer's city."""
    keys = ["transaction_id", "customer_id"]
    first_customers = facts.filter("kind = 'transaction'").select(*keys)
    other_customers = lookup_join(
        facts.filter("kind = 'line' AND is_new").select(*keys),
        first_customers,
        keys,
        "left_anti",
    )
    other_cities, first_cities = (
        join_customers(df, customers, "city").select("transaction_id", "city")
        for df in (other_customers, first_customers)
    )
    return other_cities.subtract(first_cities)


def _city_totals(facts: DataFrame) -> DataFrame:
    return (
        with_amounts(facts)
        .groupBy("city")
        .agg(
            wide_sum("revenue_cents").alias("revenue_cents"),
            count_if(col("kind") == "transaction").alias("transactions"),
            count_if(col("kind") == "customer").alias("active_customers"),
        )
    )


def _with_rounded_revenue(totals: DataFrame) -> DataFrame:
    renamed = totals.withColumnRenamed("revenue_cents", "revenue")
    return renamed.withColumn("revenue", round_to_units_as_double("revenue"))


def _build_fact(kind: str, *key_columns: str) -> Column:
    """Build a sale struct with only ``key_columns`` set, so all fact kinds share one state store."""
    fields = [
        col(name) if name in key_columns else lit(None).cast(data_type).alias(name)
        for name, data_type in SALE_TYPES.items()
    ]
    return struct(lit(kind).alias("kind"), *fields)
