"""Grouping set labels for cube aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, grouping, when


def grouping_label(dimensions: Sequence[str]) -> Column:
    """Build ``grouped_by``: a cube row's comma-separated grouping dimensions, or ``total``."""
    label = concat_ws(",", *[when(grouping(name) == 0, name) for name in dimensions])
    return when(label == "", "total").otherwise(label).alias("grouped_by")
