"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles, and a floating-point sum depends on the order in which Spark adds
the values. The library therefore computes in integer cents and converts back to double last, so
results are deterministic regardless of cluster or partitioning.

Cents are bigints, which Spark sums much faster than decimals. This supports up to 9e16 currency
units per product or customer. Totals across many products or customers use :func:`wide_sum`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

# Number of low-order bits that wide_sum aggregates separately from the high-order bits.
_LOW_BITS = 16
# Amounts at or above this threshold lack cent precision and could overflow an exact sum.
_OVERSIZED_THRESHOLD = 1e15
HIGH_PRECISION_DECIMAL = DecimalType(38, 12)


def to_cents(amount: Column) -> Column:
    """Convert a double with at most two decimal places to integer cents."""
    return _scale_to_bigint(amount, 100)


def to_currency_units(cents: Column | str) -> Column:
    """Convert cents to currency units as a double."""
    return _to_column(cents).cast("double") / 100


def round_to_units(cents: Column | str) -> Column:
    """Round cents to whole currency units as a bigint, with ties rounded away from zero."""
    rounding_offset = when(_to_column(cents) < 0, -50).otherwise(50)
    return integer_divide(_to_column(cents) + rounding_offset, lit(100))


def round_to_units_as_double(cents: Column | str) -> Column:
    """Apply :func:`round_to_units` and cast to double for reporting."""
    return round_to_units(cents).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def wide_sum(value: Column | str) -> Column:
    """Sum bigints into a decimal, for totals that may overflow a bigint.

    High and low bits are summed as two bigints and combined once per group, which is nearly
    as fast as a plain sum.
    """
    high_sum = F.sum(shiftright(value, _LOW_BITS))
    low_sum = F.sum(_to_column(value).bitwiseAND(2**_LOW_BITS - 1))
    return high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum


def wide_sum_or_zero(value: Column | str) -> Column:
    """Apply :func:`wide_sum`, returning 0 for empty or all-null input."""
    return coalesce(wide_sum(value), lit(0))


def sum_unbounded_amounts(
    amount: Column, deduction: Column | int = 0
) -> tuple[Column, Column]:
    """Sum ``amount - deduction`` for amounts of any magnitude and precision, as in depot exports.

    Returns two partial sums: a decimal sum exact to twelve places, and a double sum of the
    oversized amounts.
    """
    is_oversized = F.abs(amount) >= _OVERSIZED_THRESHOLD
    exact_amount = when(~is_oversized, amount).cast("decimal(28,12)") - deduction
    return sum_or_zero(exact_amount).cast(HIGH_PRECISION_DECIMAL), sum_or_zero(
        when(is_oversized, amount - deduction)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals, truncating the quotient to a bigint."""
    return call_function("div", numerator, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, places: int = 0, half_even: bool = False
) -> Column:
    """Round the exact quotient to ``places`` decimals; return null when the denominator is 0.

    Ties round away from zero, or to even with ``half_even``. Rounding is based on the remainder,
    because decimal division itself rounds at the sixth place and could turn a near-tie into
    a tie.
    """
    dividend = F.abs(numerator) * 10**places
    divisor = when(denominator != 0, F.abs(denominator))
    quotient = integer_divide(dividend, divisor)
    twice_remainder = dividend % divisor * 2
    round_up_on_tie = quotient % 2 == 1 if half_even else lit(True)
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & round_up_on_tie
    )
    sign = when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return sign * (quotient + round_up.cast("bigint")) / float(10**places)


def extended_amount(unit_amount: Column, quantity: Column) -> Column:
    """Multiply a unit price or cost by quantity, using decimals to avoid overflow."""
    return unit_amount.cast("decimal(19,0)") * quantity.cast("decimal(19,0)")


def apply_discount(gross: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount (at most one decimal place) to a decimal, without rounding."""
    return gross * (1000 - _scale_to_bigint(discount_pct, 10)) * lit(Decimal("0.001"))


def _scale_to_bigint(value: Column, factor: int) -> Column:
    # Scale only the fractional part as a double, so large values do not lose cent precision.
    integer_part = value.cast("bigint")
    return integer_part * factor + rint((value - integer_part) * factor).cast("bigint")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
