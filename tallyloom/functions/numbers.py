"""Numeric expressions that return null instead of raising, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts padding, "Infinity", "1d" and hexadecimal floats.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, using double division; null if ``denominator`` is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN and both infinities, null for null."""
    return F.abs(value.cast("double")) < float("inf")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; return null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent; return null otherwise."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def widen_for_sum(value: Column) -> Column:
    """Cast an integer to a wide decimal so that sums are exact and cannot overflow, regardless of summation order."""
    return value.cast("decimal(28,0)")


def to_bigint(total: Column) -> Column:
    """Cast a sum of :func:`widen_for_sum` values to a 64-bit integer; return null on overflow."""
    return total.try_cast("bigint")
