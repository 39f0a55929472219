"""Parallel record splitting for CSV files that may contain multiline quoted fields.

An LF or CRLF outside quotes terminates a record. A quote opens a quoted field only at the start of
the field, so an inch mark elsewhere is literal text. Blank lines are skipped.

A task that starts mid-file cannot know whether it is inside quotes. Each split is therefore
evaluated for both initial states, and one summary row per split resolves the actual state.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from tallyard.plans.reuse import checkpointed

_SPLIT_KEYS = ["file", "split"]
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the raw text of each ``record`` from CSV files whose headers must match ``columns``.

    One scan validates the headers. If it also shows that every other line is a complete record,
    record positions are not computed and the records are not shuffled.
    """
    lines = _read_lines(spark, paths)
    line = col("line")
    is_header = _is_header(line, columns)
    lines_by_split = lines.filter(~_is_blank(line)).groupBy(*_SPLIT_KEYS)
    split_stats = lines_by_split.agg(
        min_by(is_header, "number").alias("header_first"),
        count_if(is_header | _ends_inside_quotes(line)).alias("special"),
    )
    file_stats = split_stats.groupBy("file").agg(
        min_by("header_first", "split").alias("fits"), F.sum("special").alias("special")
    )
    invalid_file, max_special_lines = file_stats.selectExpr(
        "min(file) FILTER (WHERE NOT fits)", "max(special)"
    ).first()
    if invalid_file:
        raise ValueError(
            f"{invalid_file} does not begin with the header {','.join(columns)}"
        )
    if max_special_lines in (None, 1):
        return lines.filter(~is_header & ~_is_blank(line)).select(_extract_record(line))
    return read_records_with_position(spark, paths).drop("place")


def read_records_with_position(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every ``record`` after each file's header, with a file-order sort key in ``place``."""
    line = col("line")
    position = struct(*_SPLIT_KEYS, "number")
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("number")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)

    # In each array, index 0 assumes the split starts outside quotes and index 1 assumes inside.
    transition = array(
        _ends_inside_quotes(line), _ends_inside_quotes(concat(lit('"'), line))
    )
    lines = _with_quote_states(
        _read_lines(spark, paths).withColumn("effect", transition), split_window
    )
    record_starts = [
        last(when(~col("before")[state], position), True).over(running_window)
        for state in (0, 1)
    ]
    # Line numbers depend on how Spark assigns files to tasks, so later steps must reuse one scan.
    lines = checkpointed(
        lines.withColumn("start", array(*record_starts)).drop("effect", "before")
    )

    state = col("starts_inside").cast("int")
    lines = (
        lines.join(broadcast(_quote_states_by_split(lines)), _SPLIT_KEYS)
        .withColumn("place", coalesce(col("start")[state], "open_record"))
        .filter("place != header")
    )
    is_single_line = (col("place") == position) & ~col("after")[state]
    ordered_lines = sort_array(collect_list(struct("split", "number", line)))["line"]
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("place")
        .agg(array_join(ordered_lines, "\n"))
    )
    records = (
        lines.filter(is_single_line & ~_is_blank(line))
        .select("place", line)
        .union(multiline_records)
    )
    return records.select("place", _extract_record(line))


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
    )


def _quote_states_by_split(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state, the record it continues, and the header position."""
    file_window = Window.partitionBy("file").orderBy("split")
    non_blank_position = when(~_is_blank(col("line")), struct(*_SPLIT_KEYS, "number"))
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        max_by("after", "number").alias("effect"),
        max_by("start", "number").alias("start"),
        F.min(non_blank_position).alias("header"),
    )
    starts_inside = col("before")[0]
    last_record_start = col("start")[starts_inside.cast("int")]
    has_unclosed_quote = lead("split").over(file_window).isNull() & col("after")[0]
    unclosed_quote_error = raise_error(
        concat("file", lit(" ends inside a quoted field"))
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return _with_quote_states(splits, file_window).select(
        *_SPLIT_KEYS,
        when(has_unclosed_quote, unclosed_quote_error)
        .otherwise(starts_inside)
        .alias("starts_inside"),
        last(last_record_start, True).over(preceding_window).alias("open_record"),
        F.min("header").over(file_window).alias("header"),
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each row by composing ``effect`` transitions.

    A row preserves, toggles or resets the state. The current state is therefore the last reset
    value, or the initial state if there was no reset, with all subsequent toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("effect")[0]
    if_inside = col("effect")[1]
    flipped = col("flipped")
    last_reset = last(when(if_outside == if_inside, if_outside != flipped), True).over(
        running_window
    )
    end_states = [
        coalesce(last_reset, lit(initial_state)) != flipped
        for initial_state in (False, True)
    ]
    return (
        df.withColumn(
            "flipped", count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
        )
        .withColumn("after", array(*end_states))
        .withColumn("before", coalesce(lag("after").over(window), lit([False, True])))
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _is_blank(line: Column) -> Column:
    return (line < "!") & line.rlike(r"\A[ \t\r]*\z")


def _is_header(line: Column, columns: Sequence[str]) -> Column:
    header_pattern = ",".join(
        f'(?:{name}|"{name}")' for name in map(re.escape, columns)
    )
    return line.contains(columns[0]) & line.rlike(rf"\A(?i){header_pattern}\r?\z")


def _extract_record(line: Column) -> Column:
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1))
    return coalesce(without_cr, line).alias("record")
