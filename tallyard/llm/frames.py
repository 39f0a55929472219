"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    regexp_count,
    to_json,
    zeroifnull,
)

from tallyard.llm.kernels.words import CHUNK_BYTES, chunk_texts
from tallyard.plans.joins import MAX_BROADCAST_BYTES
from tallyard.sources.folders import new_work_folder, scratch_folder

# Positions are zero-based character offsets, and ``end`` is exclusive.
SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"

Materializer = Callable[[DataFrame], DataFrame]


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(r"\S+"))).cast("long")


def span_word_count(spans: Column) -> Column:
    """Count the words covered by a :data:`SPANS_TYPE` column of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until no lower-cased column name in ``df`` ends with it."""
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once per row and add each of its fields as a column."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to chunks of a named text column and any others."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_texts(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic to prevent filter pushdown, which would process every text twice.
    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text_col, *other_cols: udf(col(text_col).cast("string"), *other_cols)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, together with its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    is columnar, so downstream steps read only the columns they need.
    """
    return _write_and_reload(df, new_work_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with scratch_folder(spark, purpose) as folder:
        table_ids = count()
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df``, including nested values, fits the limit."""
    size_bytes = (
        df.agg(F.sum(octet_length(to_json(F.struct("*"))) + 32)).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def sample_by_hash(df: DataFrame, row_hash: Column, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest 64-bit hashes, adding the hash as ``order``.

    High hashes are filtered out first to limit the number of rows sent to a single task.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    candidates = df.withColumn("order", row_hash).filter(
        col("order") / 2.0**64 + 0.5 <= fraction
    )
    return candidates.orderBy("order").limit(sample_size)


def compute_num_partitions(df: DataFrame, row_size: Column, partition_size: int) -> int:
    """Return the partition count: total ``row_size`` over ``partition_size``, rounded up, at least 1."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(1, -(-total_size // partition_size))


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)
