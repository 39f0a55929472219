"""Assign records to weighted shards using rendezvous hashing.

Each key gets a hash score for every shard and goes to the highest-scoring one (Thaler and
Ravishankar, 1998; with the logarithmic weights of Schindelhauer and Schomaker, 2005). A score
depends only on that key and that shard, so adding, removing or reweighting a shard moves records
only into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    expr,
    lit,
    log,
    regexp_extract,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyard.llm.frames import quoted_column, unique_column_name

# Weights by shard number, or the number of equally weighted shards.
Shards = Mapping[int, float] | int
# Spark file names contain the task's partition id and a per-task file counter.
_FILE_NAME_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


def assign_shard(key: Column | str, shards: Shards, seed: int = 0) -> Column:
    """Return the shard for each key. Keys are distributed in proportion to the shard weights.

    Keys are hashed as strings, so assignments are stable if the key's type changes, and null is a
    valid key. Ties go to the higher shard number.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    map_args = ", ".join(
        f"{int(shard)}, {float(weight)!r}D" for shard, weight in weights.items()
    )
    key_hash = xxhash64(
        lit(seed), (col(key) if isinstance(key, str) else key).cast("string")
    )

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, shard["key"]), 12) + 0.5
        ) / 2**52
        return struct(
            (log(uniform) / shard["value"]).alias("lot"), shard["key"].alias("shard")
        )

    return array_max(transform(expr(f"map_entries(map({map_args}))"), score_shard))[
        "shard"
    ]


def moves(
    records: DataFrame, key: str, old_shards: Shards, new_shards: Shards, seed: int = 0
) -> DataFrame:
    """Return the records that resharding would move, with their ``shard`` and ``new_shard``."""
    assignments = {
        "shard": assign_shard(key, old_shards, seed),
        "new_shard": assign_shard(key, new_shards, seed),
    }
    return records.withColumns(assignments).filter("shard != new_shard")


def write_shards(
    records: DataFrame, folder: str, key: str, shards: Shards, seed: int = 0
) -> None:
    """Write all records to ``shard=<n>`` under the new ``folder``, sorted by key within a shard.

    Shards are range-partitioned across tasks, and records with the same key can be split across
    tasks unless they are identical. Duplicate rows are kept. Ties on the key are broken by a hash
    of the record, null keys sort first, and an empty shard gets no partition folder.
    """
    records = records.withColumn("shard", assign_shard(key, shards, seed))
    row_hash = xxhash64(
        *[quoted_column(name).cast("string") for name in records.columns]
    )
    sort_keys = [col("shard"), col(key), row_hash]
    writer = (
        records.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).write
    )
    # A partitioned write of an empty DataFrame would leave no file to read the schema from.
    writer.parquet(folder, partitionBy=None if records.isEmpty() else "shard")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read records with their ``shard`` and ``slot``, the zero-based row index in that shard."""
    records = spark.read.parquet(folder)
    file_col = unique_column_name(records, "file")
    offset_col = unique_column_name(records, "before")
    metadata = records.metadataColumn("_metadata")
    file_numbers = [
        regexp_extract(metadata["file_name"], _FILE_NAME_PATTERN, group)
        for group in (1, 2)
    ]
    position_cols = {
        file_col: array(*file_numbers).cast("array<int>"),
        "slot": metadata["row_index"],
    }
    records = records.withColumns(position_cols)

    # One narrow row per file, so this is small enough to broadcast.
    row_counts = records.groupBy("shard", file_col).count()
    file_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(file_col)
    ) - col("count")
    offsets = broadcast(
        row_counts.select("shard", file_col, file_offset.alias(offset_col))
    )
    joined = records.join(offsets, ["shard", file_col])
    return joined.withColumn("slot", col("slot") + col(offset_col)).drop(
        file_col, offset_col
    )
