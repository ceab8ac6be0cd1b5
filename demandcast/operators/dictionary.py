"""Sparse one-hot encoding for high-cardinality columns, backed by a dictionary table.

A *dictionary* maps each distinct value of a column to a contiguous, zero-based ``position``. It is applied through
joins, so unlike with ``StringIndexer`` and ``OneHotEncoder``, the vocabulary is never collected or stored in column
metadata. Spark broadcasts small dictionaries; for larger ones, adaptive query execution splits skewed join keys
across tasks.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    unwrap_udt,
    when,
)

from demandcast.functions.columns import ColumnOrName, as_column
from demandcast.operators.ordering import number_rows
from demandcast.sources.schemas import make_schema

POSITION = "position"

# MLlib indexes its vectors with 32-bit integers.
MAX_INDICATORS = (1 << 31) - 1


def build_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Assign zero-based positions to the column's distinct non-null values, in ascending order."""
    distinct_df = df.select(column).filter(col(column).isNotNull()).distinct()
    return number_rows(distinct_df, [column], POSITION).withColumn(
        POSITION, col(POSITION) - 1
    )


def extend_dictionary(dictionary: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Append unseen values to the dictionary. Existing positions are preserved, so fitted models stay valid."""
    new_entries = build_dictionary(
        df.select(column).distinct().join(dictionary, column, "left_anti"), column
    )
    return dictionary.unionByName(
        new_entries.withColumn(POSITION, col(POSITION) + dictionary.count())
    )


def sparse_one_hot(
    df: DataFrame, dictionary: DataFrame, column: str, vector_col: str = "indicators"
) -> DataFrame:
    """Add a sparse ML vector with 1 at the value's position. Null and unseen values are encoded as all zeros."""
    size = dictionary.count()
    if size > MAX_INDICATORS:
        raise ValueError(
            f"{column} has {size} values, but an ML vector holds at most {MAX_INDICATORS}"
        )
    indexed_df = df.join(
        dictionary.select(column, col(POSITION).alias("_position")), column, "left"
    )
    return indexed_df.select(
        *df.drop(vector_col).columns,
        _sparse_vector(size, col("_position")).alias(vector_col),
    )


def decode_sparse(
    df: DataFrame, dictionary: DataFrame, column: str, vector_col: str = "indicators"
) -> DataFrame:
    """Add a ``decoded`` column by looking up the vector's first active index in the dictionary."""
    lookup_df = dictionary.select(
        col(POSITION).alias("_position"), col(column).alias("decoded")
    )
    indexed_df = df.drop("decoded").withColumn(
        "_position", get(active_indices(vector_col), 0)
    )
    return indexed_df.join(lookup_df, "_position", "left").drop("_position")


def active_indices(vector: ColumnOrName) -> Column:
    """Return the indices stored in a sparse vector."""
    return unwrap_udt(as_column(vector))["indices"].cast("array<bigint>")


def vector_size(vector: ColumnOrName) -> Column:
    """Return the dimension of a sparse vector."""
    return unwrap_udt(as_column(vector))["size"].cast("long")


def _sparse_vector(size: int, position: Column) -> Column:
    """Build a sparse one-hot vector. Spark has no built-in for this, but parsing JSON keeps the work in the JVM."""
    active_fields = format_string('"indices":[%d],"values":[1.0]', position)
    json_fields = when(position.isNull(), '"indices":[],"values":[]').otherwise(
        active_fields
    )
    vector_json = concat(
        lit(f'{{"vector":{{"type":0,"size":{size},'), json_fields, lit("}}")
    )
    return from_json(
        vector_json, make_schema(vector=VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]
