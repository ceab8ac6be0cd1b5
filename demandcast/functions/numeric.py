"""Rounding, clipping and monetary arithmetic. All rounding is half-to-even."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide, when

from demandcast.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, as_column(value))


def clip_lower(value: ColumnOrName, lower_bound: float = 0) -> Column:
    """Clip the value to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value <= lower_bound, lower_bound).otherwise(value)


def round_even(value: ColumnOrName, places: int = 0) -> Column:
    """Round a double as NumPy does: scale it, round to the nearest integer, then scale back."""
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return rint(as_column(value) * scale) / scale + 0.0


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the rounded quotient of two integers, or null if the denominator is zero.

    Uses decimal division because binary floating point cannot exactly represent a rounding tie such as 0.15.
    """
    quotient = try_divide(
        numerator.cast("decimal(22,0)"), denominator.cast("decimal(19,0)")
    )
    return bround(quotient, places).cast("double")


def score_to_demand(score: ColumnOrName) -> Column:
    """Convert a raw model score to demand by clipping at zero. Non-finite scores become null."""
    return clip_lower(finite_or_null(score))


def round_units(demand: ColumnOrName) -> Column:
    """Round fractional demand to whole units."""
    return rint(demand).cast("long")


def round_money(amount: ColumnOrName) -> Column:
    """Round a decimal amount to whole currency units."""
    return bround(amount, 0).cast("long")


def scale_money(amount: ColumnOrName, power: int, places: int) -> Column:
    """Convert a decimal amount to units of ``10 ** power`` (3 for thousands), rounded exactly to ``places``."""
    return bround(amount, places - power).cast("double") / 10**power


def derive_revenue(units: ColumnOrName, price: ColumnOrName) -> Column:
    """Return units times price rounded to cents, as a decimal so that sums do not depend on row order."""
    return bround(as_column(units) * as_column(price), 2).cast("decimal(28,2)")


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
