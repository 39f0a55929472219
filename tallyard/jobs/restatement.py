"""Maintain the monthly revenue table, restating months with new or late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from tallyard.functions.dates import month_label_from_string
from tallyard.functions.money import sum_or_zero, round_to_units_as_double
from tallyard.operators.cleaning import clean_sales, find_new_lines
from tallyard.operators.reports import monthly_totals
from tallyard.plans.joins import lookup_join, union_by_name
from tallyard.plans.reuse import cached
from tallyard.sources.schemas import BIGINT, TEXT, TOTAL_CENTS, schema_of
from tallyard.sources.tables import StoredTable, batch_from_fingerprints
from tallyard.sources.warehouse import Warehouse


def monthly_revenue(warehouse: Warehouse) -> StoredTable:
    """Return the monthly table of exported revenue (if any), new line count and current revenue."""
    schema = schema_of(
        month=TEXT,
        exported_cents=TOTAL_CENTS,
        new_lines=BIGINT,
        revenue_cents=TOTAL_CENTS,
    )
    return warehouse.table("monthly_revenue", schema)


def initialize_monthly_revenue(
    warehouse: Warehouse, raw_df: DataFrame, export_id: str
) -> None:
    """Rebuild the table from an export, unless it is already based on ``export_id``."""
    revenue = zeroifnull("revenue_cents")
    monthly_df = monthly_totals(clean_sales(raw_df)).withColumns(
        {"exported_cents": revenue, "new_lines": lit(0), "revenue_cents": revenue}
    )
    monthly_revenue(warehouse).replace(monthly_df, batch_from_fingerprints(export_id))


def restate_monthly_revenue(
    warehouse: Warehouse, raw_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Upsert months with feed lines missing from the export, and return revenue before and after.

    ``feed_df`` must contain all batches since the export. Each month is recomputed from its
    exported revenue, so reruns are idempotent and a month that no longer has new lines reverts to
    its exported value. Only export lines in the months covered by the feed are shuffled.
    """
    month = coalesce(month_label_from_string(col("date")), lit(""))
    feed_months = [row[0] for row in feed_df.select(month).distinct().collect()]
    new_totals_df = monthly_totals(
        find_new_lines(feed_df, raw_df.filter(month.isin(feed_months)))
    )

    table = monthly_revenue(warehouse)
    exported_cents = zeroifnull("exported_cents")
    existing_df = table.read()
    affected_df = (
        union_by_name(
            [new_totals_df, existing_df.filter("new_lines > 0").select("month")]
        )
        .groupBy("month")
        .agg(
            sum_or_zero("line_count").alias("new_lines"),
            sum_or_zero("revenue_cents").alias("new"),
        )
    )
    joined_df = lookup_join(
        affected_df, existing_df.select("month", "exported_cents"), ["month"], "left"
    )
    with cached(
        joined_df.withColumn("revenue_cents", exported_cents + col("new"))
    ) as restated_df:
        upserts_df = restated_df.filter("new_lines > 0 OR exported_cents IS NOT NULL")
        table.merge(upserts_df, ["month"], remove=restated_df)
    return (
        table.read()
        .filter(col("new_lines") > 0)
        .select(
            "month",
            "new_lines",
            round_to_units_as_double(exported_cents).alias("revenue_before"),
            round_to_units_as_double("revenue_cents").alias("revenue_after"),
        )
    )
