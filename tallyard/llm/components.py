"""Distributed connected components for graphs too large for a single machine.

Small-star and large-star steps (Kiveris et al., 2014) alternate until every component is a star.
Each step is an aggregation and a join, so a high-degree node's adjacency list is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyard.llm.frames import Materializer
from tallyard.plans.joins import lookup_join


def find_connected_components(
    edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two columns of the same orderable type. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. ``materialize`` truncates lineage after each iteration.
    """
    oriented_df = edges_df.toDF("a", "b").select(greatest("a", "b"), least("a", "b"))
    current_df = oriented_df.toDF("node", "root").filter("node != root")
    while True:
        current_df = materialize(_large_star(_small_star(current_df)).distinct())
        if _has_converged(current_df):
            return current_df


def _min_root_per_node(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        edges_df, _min_root_per_node(edges_df, "root"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _min_root_per_node(edges_df, "node"), ["node"])
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(src, "lowest").toDF("node", "root")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").count() == 0
