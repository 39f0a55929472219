"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

# Maximum estimated size that :func:`fits_broadcast` accepts.
MAX_BROADCAST_BYTES = 32 * 2**20
# Target rows per salt bucket for each key in :func:`skew_safe_lookup_join`.
ROWS_PER_SLICE = 100_000


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_table`` with one row per key.

    The join is null-safe. There is no broadcast hint because master tables grow over time: Spark
    broadcasts ``lookup_table`` if it is small enough and shuffles otherwise, in which case adaptive
    query execution (AQE) splits skewed partitions across tasks.

    AQE only does so when both sides are shuffled for the join itself and no downstream operator
    relies on that partitioning. Null-safe keys are hashed differently from plain keys, which
    ensures both conditions, even if ``lookup_table`` was just grouped by the same keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_table.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_safe_lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Run a left :func:`lookup_join` for a cached result, where AQE does not handle skew.

    ``lookup_table`` is broadcast if it is small enough. Otherwise hot keys are salted by row hash,
    so identical rows share a bucket, and only the few hot keys are broadcast. Key frequencies come
    from ``keys_df``: the join key columns of ``rows``, or of a cheaper superset of those rows.
    """
    join_keys = keys_df.columns
    if fits_broadcast(lookup_table):
        return lookup_join(rows, broadcast(lookup_table), join_keys, "left")

    buckets_per_key = keys_df.groupBy(*join_keys).agg(
        ceil(count("*") / ROWS_PER_SLICE).alias("_slices")
    )
    hot_keys = broadcast(buckets_per_key.filter(col("_slices") > 1))
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, hot_keys, join_keys, "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
    replicated_lookup = add_salt(
        lookup_table, explode(sequence(lit(0), num_buckets - 1))
    )
    return lookup_join(
        salted_rows, replicated_lookup, [*join_keys, "_slice"], "left"
    ).drop("_slice")


def fits_broadcast(rows: DataFrame) -> bool:
    """Estimate whether a flat DataFrame is small enough to broadcast, counting string lengths."""
    string_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, lit(16 * (1 + len(rows.columns))))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
