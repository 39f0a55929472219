"""Validation of the CSV lines that depots export.

Spark's CSV reader is lenient: it accepts stray quotes, exponents and padded numbers, and it does
not report why a line failed to parse. Depot exports are validated strictly instead, line by line,
so a malformed line is quarantined with a reason and never parsed into a valid-looking sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tallyard.sources.schemas import BIGINT, DOUBLE, SALE_COLUMNS, SALE_TYPES

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"

_HEADER = ",".join(SALE_COLUMNS)
_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_NUMBER_PATTERNS = {BIGINT: r"-?[0-9]++", DOUBLE: r"-?[0-9]++(?:\.[0-9]++)?"}
_NUMBER_FIELD_PATTERNS = {
    data_type: f'"(?:{pattern})?"|(?:{pattern})?'
    for data_type, pattern in _NUMBER_PATTERNS.items()
}


def parse_depot_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``status`` and the ten typed sale columns.

    A leading byte-order mark and a trailing carriage return are ignored. Empty lines and headers
    are dropped wherever they occur. A line is ``bad_shape`` unless it has ten fields, each unquoted
    or fully double-quoted, and ``bad_number`` if a numeric field is not a plain number of its
    type. The sale columns are null unless the line is ``ok``. No shuffle is needed.
    """
    text, fields = col("_text"), col("_fields")
    matches_schema = _matches_field_patterns(
        text,
        [_NUMBER_FIELD_PATTERNS.get(t, _FIELD_PATTERN) for t in SALE_TYPES.values()],
    )
    raw_values = {name: get(fields, index) for index, name in enumerate(SALE_COLUMNS)}
    overflow_checks = [
        col(name).isNull() & raw_values[name].isNotNull()
        for name, data_type in SALE_TYPES.items()
        if data_type == BIGINT
    ]
    status = (
        when(fields.isNotNull() & ~greatest(*overflow_checks), OK)
        .when(
            _matches_field_patterns(text, [_FIELD_PATTERN] * len(SALE_COLUMNS)),
            BAD_NUMBER,
        )
        .otherwise(BAD_SHAPE)
    )
    validated_columns = [
        when(col("status") == OK, col(name)).alias(name) for name in SALE_COLUMNS
    ]
    return (
        lines.withColumn("_text", _strip_bom_and_cr(col("line_text")))
        .filter(~text.isin("", _HEADER))
        .withColumn(
            "_fields", when(matches_schema, transform(_split_fields(text), _unquote))
        )
        .withColumns(
            {
                name: raw_values[name].try_cast(data_type)
                for name, data_type in SALE_TYPES.items()
            }
        )
        .withColumn("status", status)
        .select(*lines.columns, "status", *validated_columns)
    )


def _strip_bom_and_cr(line: Column) -> Column:
    bom_length = line.startswith(_BYTE_ORDER_MARK).cast("int")
    return line.substr(
        1 + bom_length, length(line) - bom_length - line.endswith("\r").cast("int")
    )


def _matches_field_patterns(text: Column, field_patterns: list[str]) -> Column:
    return text.rlike(
        r"\A" + ",".join(f"(?:{field})" for field in field_patterns) + r"\z"
    )


def _split_fields(text: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(text.contains('"'), quoted_fields).otherwise(split(text, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
