"""Numeric expressions that safely handle null, non-finite and constant values."""

import sys

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a deterministic uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    bits = shiftrightunsigned(xxhash64(*key_cols), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def share_of_group_total(value_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated rows."""
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*group_cols)))


def true_rate(flag: Column | str) -> Column:
    """Aggregate: return the fraction of rows where ``flag`` is true."""
    return try_divide(count_if(flag), count("*"))


def varies(value: Column | str) -> Column:
    """Aggregate: check whether values differ. Avoids variance, which rounding can make nonzero."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns, null if either is constant."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = greatest(lit(-1.0), least(lit(1.0), corr))
    return when(varies(x) & varies(y) & is_finite(corr), clamped)
