"""Daily streaming aggregations of the sales feed: the trading close and data quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    lit,
    pmod,
    timestamp_diff,
    to_date,
    unix_micros,
    when,
)

from tallyard.functions.dates import month_label_from_string, parse_iso_date
from tallyard.functions.missing import is_missing
from tallyard.functions.money import to_currency_units, wide_sum_or_zero
from tallyard.operators.cleaning import filter_valid_lines
from tallyard.operators.lines import dated_lines
from tallyard.sources.schemas import (
    BIGINT,
    DATE,
    LOCAL_TIME,
    SALE_COLUMNS,
    SALE_TYPES,
    TOTAL_CENTS,
    schema_of,
)
from tallyard.sources.tables import MAX_LIVE_FOLDERS, Batch, StoredTable
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.runner import LiveView, StreamRunner
from tallyard.streaming.state import merge_totals, with_batch_time

# A line is on time if it arrives at most this many calendar days after its trading day.
GRACE_PERIOD_DAYS = 2


def late_lines(warehouse: Warehouse) -> StoredTable:
    """Return the table of late-arriving clean lines; ``arrived_at`` is the earliest arrival."""
    return warehouse.table(
        "live/late_lines",
        schema_of(**SALE_TYPES, arrived_at=LOCAL_TIME),
        partition_by=month_label_from_string(col("date")),
    )


def start_daily_close_stream(runner: StreamRunner, feed: DataFrame) -> LiveView:
    """Maintain line counts and revenue per trading day, split into on-time and late arrivals.

    A line's arrival time is that of its earliest duplicate, which may be processed out of order. A
    line already counted as late is then reclassified, so processing order does not affect results.
    """
    schema = schema_of(
        sale_day=DATE,
        on_time_lines=BIGINT,
        on_time_cents=TOTAL_CENTS,
        late_lines=BIGINT,
        late_cents=TOTAL_CENTS,
    )
    daily_close_table = runner.warehouse.table("live/daily_close", schema)
    late_table = late_lines(runner.warehouse)

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        previously_late = lines.filter("was_late")
        late_table.merge(
            lines.filter("is_late"),
            SALE_COLUMNS,
            remove=previously_late,
            partitions=late_table.partitions_of(previously_late),
            batch=batch,
        )
        late_table.compact(MAX_LIVE_FOLDERS)
        on_time_delta = col("newly_on_time").cast("int")
        late_delta = col("is_late").cast("int") - col("was_late").cast("int")
        daily_deltas = (
            dated_lines(lines)
            .groupBy("sale_day")
            .agg(
                F.sum(on_time_delta).alias("on_time_lines"),
                wide_sum_or_zero(on_time_delta * col("revenue_cents")).alias(
                    "on_time_cents"
                ),
                F.sum(late_delta).alias("late_lines"),
                wide_sum_or_zero(late_delta * col("revenue_cents")).alias("late_cents"),
            )
        )
        merge_totals(daily_close_table, ["sale_day"], daily_deltas, batch)

    def format_report(totals: DataFrame) -> DataFrame:
        return totals.select(
            "sale_day",
            "on_time_lines",
            to_currency_units("on_time_cents").alias("on_time_revenue"),
            "late_lines",
            to_currency_units("late_cents").alias("late_revenue"),
        )

    runner.each_batch("daily_close", _arrival_updates(feed), process_batch)
    return LiveView(daily_close_table, format_report)


def start_feed_quality_stream(runner: StreamRunner, feed: DataFrame) -> LiveView:
    """Count the raw feed's rows and each type of data quality issue per day of receipt.

    A single aggregation groups each row under two keys: its batch, to count the issues, and its
    transaction id, to detect whether that id has already been seen that day.
    """
    metrics = {
        "row_count": lit(True),
        "bad_quantity_rows": col("quantity") <= 0,
        "missing_discount_rows": is_missing(col("discount_pct")),
        "undated_rows": parse_iso_date(col("date")).isNull(),
        "late_rows": _is_late(col("received_at")),
    }
    schema = schema_of(
        received_day=DATE, **dict.fromkeys(metrics, BIGINT), distinct_ids=BIGINT
    )
    table = runner.warehouse.table("live/feed_quality", schema)

    by_id = col("by_id")
    metric_counts = (
        with_batch_time(feed)
        .withColumns(metrics)
        .withColumn("by_id", explode(lit([False, True])))
        .groupBy(
            to_date("received_at").alias("received_day"),
            when(by_id, col("transaction_id")).alias("transaction_id"),
            when(~by_id, col("batch_time")).alias("batch"),
        )
        .agg(
            *[count_if(~by_id & col(name)).alias(name) for name in metrics],
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .withColumn("distinct_ids", col("batch").isNull().cast("int"))
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge_totals(table, ["received_day"], batch_df, batch)

    runner.each_batch("feed_quality", metric_counts, process_batch)
    duplicate_count = (col("row_count") - col("distinct_ids")).alias("repeated_id_rows")
    return LiveView(
        table, lambda counts: counts.select("received_day", *metrics, duplicate_count)
    )


def _is_late(arrival_time: Column) -> Column:
    return (
        datediff(to_date(arrival_time), parse_iso_date(col("date"))) > GRACE_PERIOD_DAYS
    )


def _arrival_updates(feed: DataFrame) -> DataFrame:
    """Return dated clean lines with a new earliest arrival, and their old and new late status."""
    batch_time = col("batch_time")
    # Pack arrival and batch time into one sort key. A struct would force a sort-based aggregation.
    received_us = timestamp_diff(
        "microsecond", lit("1970").cast(LOCAL_TIME), "received_at"
    )
    arrival_sort_key = received_us.cast("decimal(18,0)") * 10**18 + unix_micros(
        batch_time
    )
    arrival_state = (
        with_batch_time(dated_lines(filter_valid_lines(feed)))
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.min("received_at").alias("arrived_at"),
            F.min(arrival_sort_key).alias("arrival"),
            F.min(batch_time).alias("first_batch"),
            F.min(when(~_is_late(col("received_at")), batch_time)).alias(
                "on_time_batch"
            ),
            F.max(batch_time).alias("this_batch"),
        )
        .filter(pmod("arrival", lit(10**18)) == unix_micros("this_batch"))
    )
    is_late = col("on_time_batch").isNull()
    newly_on_time = col("on_time_batch").eqNullSafe(col("this_batch"))
    seen_before = col("first_batch") < col("this_batch")
    return arrival_state.select(
        *SALE_COLUMNS,
        "arrived_at",
        is_late.alias("is_late"),
        newly_on_time.alias("newly_on_time"),
        (seen_before & (is_late | newly_on_time)).alias("was_late"),
    ).filter(col("is_late") | col("newly_on_time"))
