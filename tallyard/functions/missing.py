"""Missing-value helpers. Exports use both null and NaN, which Spark treats differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnan, lit, when


def is_missing(value: Column) -> Column:
    """Check whether a double is null or NaN."""
    return value.isNull() | isnan(value)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null in a double column."""
    return when(~isnan(value), value)


def missing_as_zero(value: Column) -> Column:
    """Replace null and NaN with 0 in a double column."""
    return when(is_missing(value), 0.0).otherwise(value)


def clip_to_non_negative(value: Column) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))
