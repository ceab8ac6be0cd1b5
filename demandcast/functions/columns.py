"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and commas are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, however often it is referenced downstream.

    Spark inlines a column's expression into every filter and lambda that references it. It does not inline through
    generators, so a single-row explode acts as an optimization barrier.
    """
    return explode(array(expr))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one of the conditions is true."""
    return reduce(operator.or_, conditions, lit(False))
