"""Time series with one row per key and month (or day), so the date range bounds window sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, lit, sequence, when


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    *,
    last: Column,
    first: Column | None = None,
    zero: Sequence[str] = (),
    step: str = "month_no",
) -> DataFrame:
    """Fill gaps so that each key has a row for every ``step`` from ``first`` through ``last``.

    ``first`` defaults to each key's earliest step. ``series`` must have at most one row per key and
    step, all within those bounds. In added rows the ``zero`` columns are 0 and all other values are
    null. Each row is exploded over the gap after it, which avoids a cross join of keys and steps.
    """
    window = Window.partitionBy(*keys).orderBy(step)
    start = col(step)
    if first is not None:
        start = when(lag(step).over(window).isNull(), first).otherwise(start)
    end = coalesce(lead(step).over(window) - 1, last)
    spans = series.withColumns({"_start": start, "_end": end})
    filled = spans.withColumn("_step", explode(sequence("_start", "_end")))

    is_original_row = col("_step") == col(step)
    value_columns = [
        when(is_original_row, col(name))
        .otherwise(0 if name in zero else None)
        .alias(name)
        for name in series.columns
        if name not in (*keys, step)
    ]
    return filled.select(*keys, col("_step").alias(step), *value_columns)


def explode_horizon(horizon: int) -> Column:
    """Return a generator expression that explodes each row into steps 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError(f"Need at least one step, got {horizon}")
    return explode(sequence(lit(1), lit(horizon)))
