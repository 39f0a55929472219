"""Running totals, ranks and row numbers over groups too large for one task.

A plain window sends a whole group to one task. These functions split the rows into partitions,
process each independently, and combine the results using only a small summary per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
)

from tallyard.plans.joins import lookup_join
from tallyard.plans.reuse import checkpointed

# For limits up to this threshold, Spark applies a per-task top-N to each group before the shuffle.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
# Above the threshold, each group is salted into this many buckets for a partial top-N.
_SALT_BUCKETS = 1024


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order`` must have no ties within a group. Range boundaries are sampled, so the partitioned
    rows are checkpointed: both uses below must see the same partitions, even after a retry.
    """
    range_partitioned = df.repartitionByRange(*group, *order)
    checkpointed_df = checkpointed(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    offset_columns = {name: f"_before_{name}" for name in totals}

    offset_window = Window.partitionBy(*group).orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        checkpointed_df.groupBy(*group, "_slice")
        .agg(
            *[
                F.sum(value).alias(offset_columns[name])
                for name, value in totals.items()
            ]
        )
        .withColumns(
            {name: F.sum(name).over(offset_window) for name in offset_columns.values()}
        )
        .dropna(how="all", subset=list(offset_columns.values()))
    )

    # Only a partition's first group can have earlier rows: at most one offset row per partition.
    joined = lookup_join(
        checkpointed_df, broadcast(offsets), [*group, "_slice"], "left"
    )
    running_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(value).over(running_window) + coalesce(offset_columns[name], lit(0))
        for name, value in totals.items()
    }
    return joined.withColumns(running_totals).drop("_slice", *offset_columns.values())


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    identity: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's top ``limit`` rows by ``order``, ranked from 1 in ``rank_column``.

    The ``identity`` columns uniquely identify rows within a group and break ties. No task processes
    a whole group: each emits only its local top ``limit`` rows. Spark does this automatically for
    small limits; for larger ones, groups are salted and ranked per bucket before the final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order, *identity)
        )
        return candidates.withColumn(rank_column, rank).filter(
            col(rank_column) <= limit
        )

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        salted = df.withColumn("_heat", pmod(F.hash(*identity), lit(_SALT_BUCKETS)))
        df = take_top_n(salted, *group, "_heat").drop("_heat", rank_column)
    return take_top_n(df, *group).withColumn(
        rank_column, col(rank_column).cast("bigint")
    )


def with_file_order_row_number(scan: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` to a scan of files that Spark wrote from a sorted result.

    Rows are numbered within each file, then offset by the row counts of the preceding files.
    """
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    df = scan.withColumns({"_file": col("_metadata.file_name"), "_place": position})
    row_no = (
        row_number().over(Window.partitionBy("_file").orderBy("_place")).cast("bigint")
    )
    if len(scan.inputFiles()) > 1:
        row_counts = scan.groupBy(col("_metadata.file_name").alias("_file")).count()
        cumulative_count = F.sum("count").over(Window.orderBy(length("_file"), "_file"))
        offsets = row_counts.select(
            "_file", (cumulative_count - col("count")).alias("_offset")
        )
        df = df.join(offsets, "_file")
        row_no = row_no + col("_offset")
    return df.select(row_no.alias("row_no"), *scan.columns)
