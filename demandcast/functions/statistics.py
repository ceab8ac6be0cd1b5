"""Aggregates that handle constant columns and exact ties, where Spark's built-ins fail or lose precision."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    rint,
    sin,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from demandcast.functions.columns import ColumnOrName, sum_columns, as_column
from demandcast.functions.numeric import round_ratio

# Relative tolerance for floating-point error in a deviation. Smaller differences are treated as ties.
_TIE_TOLERANCE = 1e-11

# Beyond this z-score, the normal tail probability is smaller than the rounding error of a double.
_NORMAL_CDF_Z_LIMIT = 8.5


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate: true if there are at least two distinct values.

    Compares min and max because a constant column's variance can be slightly non-zero after merging partial aggregates.
    """
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: Pearson correlation over non-null pairs, or null if either column is constant over those pairs."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Aggregate: exactly rounded mean of an integer column."""
    return round_ratio(F.sum(_to_decimal(value)), count(value), places)


def rounded_std(value: ColumnOrName, places: int) -> Column:
    """Aggregate: rounded sample standard deviation of integers, using exact sums to preserve rounding ties."""
    value, n = _to_decimal(value), _to_decimal(count(value))
    numerator = n * F.sum(value * value) - F.sum(value) * F.sum(value)
    scaled_variance = try_divide(
        numerator.cast("double") * 100**places, (n * (n - 1)).cast("double")
    )
    return rint(sqrt(scaled_variance)) / 10**places


def is_outlier(deviation: Column, scale: Column, threshold: float) -> Column:
    """Return true where the absolute deviation is strictly greater than ``threshold * scale``."""
    return F.abs(deviation) > scale * (threshold * (1 + _TIE_TOLERANCE))


def normal_cdf(z: ColumnOrName) -> Column:
    """Return the standard normal CDF at ``z``, accurate to 1e-15.

    Spark has no error function, so this uses the Fourier series of a square wave convolved with the normal density
    (Moran, 1980). The result is a short sum of sines that supports Spark code generation.
    """
    z, step = as_column(z), math.pi / _NORMAL_CDF_Z_LIMIT
    harmonics = [k + 0.5 for k in range(math.ceil(_NORMAL_CDF_Z_LIMIT / step))]
    fourier_sum = sum_columns(
        sin(z * (k * step)) * (math.exp(-((k * step) ** 2) / 2) / (math.pi * k))
        for k in harmonics
    )
    return (
        when(z < -_NORMAL_CDF_Z_LIMIT, 0.0)
        .when(z > _NORMAL_CDF_Z_LIMIT, 1.0)
        .otherwise(0.5 + fourier_sum)
    )


def _to_decimal(value: ColumnOrName) -> Column:
    return as_column(value).cast("decimal(19,0)")
