"""Helpers for creating Spark sessions with isolated configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Make Spark plan queries on small tables as it would on large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext so ``conf`` does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
