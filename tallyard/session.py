"""SparkSession creation and default configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Delete checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_QUERY_DEFAULTS = {
    # Use a shuffled hash join to avoid a sort when every build-side partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep a task's per-month category or city sketches in memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Landing directories hold many small files; avoid launching one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Does not affect streaming state partitions, but only applies when AQE coalescing is enabled.
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AQE_COALESCE_KEYS = [
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
]
# Tables are read concurrently; a smaller table must not overwrite a larger one's partition count.
_PARTITION_CONFIG_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving the master and SQL settings from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyard")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    _set_defaults(spark, _QUERY_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_min_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the session's scan and shuffle partition counts to at least ``min_partitions``.

    By default Spark plans one scan partition per core, up to 128 MB each, and a fixed number of
    shuffle partitions, so rows per task grow with the table. Both settings are read at execution
    time, so they remain set on the session and are never lowered. Small files and small shuffle
    partitions are still coalesced.
    """
    coalescing_enabled = all(
        spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS
    )
    defaults = {
        _MIN_SCAN_PARTITIONS_KEY: spark.conf.get(
            "spark.sql.leafNodeDefaultParallelism", None
        )
        or spark.sparkContext.defaultParallelism,
        (
            _INITIAL_PARTITIONS_KEY if coalescing_enabled else _SHUFFLE_PARTITIONS_KEY
        ): spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
    }
    with _PARTITION_CONFIG_LOCK:
        for key, default in defaults.items():
            if min_partitions > int(spark.conf.get(key, None) or default):
                spark.conf.set(key, min_partitions)


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    applied_keys = _set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
