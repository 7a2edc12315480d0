"""Numeric column expressions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, shiftrightunsigned, try_divide, xxhash64

COMPARISON_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def share(condition: Column) -> Column:
    """Aggregate to the fraction of a group's rows that satisfy ``condition``."""
    return avg(condition.cast("int"))


def round_for_comparison(value: Column) -> Column:
    """Round away floating-point error before a comparison, so that 3.3 / 3.0 equals 1.1."""
    return F.round(value, COMPARISON_DECIMALS)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1). Deterministic, so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
