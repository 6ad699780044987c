"""Numeric expressions that handle missing values, zero divisors and rounding ties consistently."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinities. Uses plain comparisons for predicate pushdown."""
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since aggregates skip nulls but not NaN."""
    return F.when(~F.isnan(number), number)


def safe_pct(value: Column, base: Column) -> Column:
    """Return the percentage change relative to signed ``base``; null if it is zero or null."""
    return F.try_divide(value - base, base) * 100


def relative_gap(value: Column, base: Column) -> Column:
    """Return the symmetric relative difference in [-2, 2], or 0 if both inputs are zero."""
    mean_magnitude = (F.abs(value) + F.abs(base)) / 2
    return F.when(mean_magnitude == 0, 0.0).otherwise((value - base) / mean_magnitude)


def round_half_away(number: Column, digits: int = 2) -> Column:
    """Round the scaled floating-point value, with ties away from zero.

    ``F.round`` converts each double via a decimal string, which is much slower and rounds
    near-ties such as 1.005 differently from other SQL engines.
    """
    factor = 10.0**digits
    scaled = number * factor
    nearest = F.rint(scaled)
    is_tie = F.abs(scaled - nearest) == 0.5
    rounded = F.when(is_tie, scaled + F.signum(scaled) * 0.5).otherwise(nearest)
    return _normalise_negative_zero(rounded / factor)


def round_half_even(number: Column, digits: int = 0) -> Column:
    """Round the scaled floating-point value, with ties to even (banker's rounding)."""
    factor = 10.0**digits
    return _normalise_negative_zero(F.rint(number * factor) / factor)


def floor_at(number: Column, lower: float = 0.0) -> Column:
    """Clamp values to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return F.when(number < lower, lower).otherwise(number)


def integer_array(numbers: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of length."""
    return F.expr(f"array({','.join(f'{number:d}L' for number in numbers)})").cast(
        "array<bigint>"
    )


def _normalise_negative_zero(number: Column) -> Column:
    return number + 0.0
