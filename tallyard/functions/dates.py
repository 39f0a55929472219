"""Column expressions for dates, months and trading seasons.

Months are represented internally as a *month number*, ``12 * year + month - 1``. It is a cheap
grouping key, and month differences are plain subtraction. ``yyyy-MM`` labels are formatted last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_date,
    month,
    substring_index,
    when,
    year,
)

# Trading seasons by calendar month; all other months are the base season.
SEASON_MONTHS = {
    "pre_monsoon": (3, 4, 5),
    "monsoon": (7, 8),
    "festive": (10, 11),
}
BASE_SEASON = "base"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_iso_date(text: Column) -> Column:
    """Check for a valid date in strict ``yyyy-MM-dd`` format; a cast alone is too lenient."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def parse_iso_date(text: Column) -> Column:
    """Parse a date string, returning null if it fails :func:`is_iso_date`."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_number(day: Column) -> Column:
    """Return the month number of a date or timestamp."""
    return year(day) * 12 + month(day) - 1


def parse_month(label: Column) -> Column:
    """Parse a valid ``yyyy-MM`` label into a month number."""
    return label.substr(1, 4).cast("int") * 12 + label.substr(6, 2).cast("int") - 1


def month_of_year(month_no: Column) -> Column:
    """Return the calendar month (1 to 12) for a month number."""
    return month_no % 12 + 1


def month_start(month_no: Column) -> Column:
    """Return the first day of the month for a month number."""
    return make_date(floor(month_no / 12).cast("int"), month_of_year(month_no), lit(1))


def month_label(month_no: Column) -> Column:
    """Format a month number as ``yyyy-MM``, preserving nulls."""
    return substring_index(month_start(month_no).cast("string"), "-", 2)


def month_label_from_string(text: Column) -> Column:
    """Return the ``yyyy-MM`` label of a date string, or null if it fails :func:`is_iso_date`."""
    return when(is_iso_date(text), text.substr(1, 7))


def season(month_no: Column) -> Column:
    """Return the trading season name for a month number."""
    season_expr = lit(BASE_SEASON)
    for season_name, months in SEASON_MONTHS.items():
        season_expr = when(
            month_of_year(month_no).isin(*months), season_name
        ).otherwise(season_expr)
    return season_expr
