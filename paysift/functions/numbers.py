"""Numeric expressions that safely handle nulls, non-finite values and empty groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators so that 0 / 0 returns 0 instead of raising a division-by-zero error.
EPSILON = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so a pushdown-friendly range check works."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return numerator / (denominator + EPSILON). The denominator must be non-negative."""
    return numerator / (denominator + EPSILON)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half-even to two decimal places, or null if the total is 0."""
    return F.bround(F.try_divide(part * 100.0, total), 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def hash_to_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
