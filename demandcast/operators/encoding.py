"""One-hot encoding of a low-cardinality column into a single array column.

Categories are stored as values rather than column names, so dots, commas and differences in case are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, substr, transform

from demandcast.functions.columns import ColumnOrName, as_column

PREFIX = "cat_"
MAX_CATEGORIES = 10_000


def build_vocabulary(
    df: DataFrame, column: str, max_size: int = MAX_CATEGORIES
) -> list[str]:
    """Return the column's distinct non-null values in code-point order.

    Raises ``ValueError`` if there are more than ``max_size``, since every encoded row stores one element per value.
    """
    rows = (
        df.filter(col(column).isNotNull())
        .select(column)
        .distinct()
        .orderBy(column)
        .take(max_size + 1)
    )
    if len(rows) > max_size:
        raise ValueError(
            f"{column} has more than {max_size} values; encode a coarser attribute instead"
        )
    return [row[0] for row in rows]


def indicator_names(vocabulary: Sequence[str], prefix: str = PREFIX) -> list[str]:
    """Return the prefixed indicator name for each vocabulary value."""
    return [prefix + value for value in vocabulary]


def one_hot(category: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Return an array with 1 at the category's index in ``vocabulary`` and 0 elsewhere, or all zeros if not found."""
    category = as_column(category)
    return transform(
        _names_array(vocabulary), lambda value: value.eqNullSafe(category).cast("int")
    )


def active_indicator_name(indicators: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the name of the first indicator set to 1, or null if there is none."""
    return get(_names_array(names), (array_position(indicators, 1) - 1).cast("int"))


def decode_one_hot(
    indicators: ColumnOrName, names: Sequence[str], prefix: str = PREFIX
) -> Column:
    """Decode the category from the indicators and their names. Only the leading prefix is stripped."""
    return substr(active_indicator_name(indicators, names), lit(len(prefix) + 1))


def _names_array(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")
