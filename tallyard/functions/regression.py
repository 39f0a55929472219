"""Least-squares linear regression on evenly spaced values, computed from three aggregates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from tallyard.functions.money import safe_divide, rounded_ratio


@dataclass(frozen=True)
class LinearFit:
    """Least-squares linear fit of ``length`` integers y at positions x = 0, 1, 2, ...

    Zeros contribute nothing to either sum, so a series with missing months can be fitted without
    zero-filling. The only division is the final step, so a perfectly linear series is
    extrapolated exactly. The fit is undefined for a single value and evaluates to null.
    """

    length: Column
    sum_y: Column
    sum_xy: Column

    def at(self, position: Column) -> Column:
        """Return the unrounded fitted value at ``position``."""
        return safe_divide(*self._fraction_at(position, "double"))

    def rounded_at(self, position: Column) -> Column:
        """Return the fitted value at ``position``, rounded to a whole number with ties to even."""
        return rounded_ratio(
            *self._fraction_at(position, "decimal(38,0)"), half_even=True
        )

    def _fraction_at(self, position: Column, data_type: str) -> tuple[Column, Column]:
        # mean(y) + slope * (position - mean(x)), over the common denominator n * (n^2 - 1).
        n = self.length.cast(data_type)
        sum_y = self.sum_y.cast(data_type)
        scaled_slope = 2 * self.sum_xy.cast(data_type) - (n - 1) * sum_y
        return sum_y * (n * n - 1) + 3 * (2 * position - (n - 1)) * scaled_slope, n * (
            n * n - 1
        )
