"""DataFrame helpers for preserving input columns, broadcasting small tables and sizing Arrow batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline

from demandcast.functions.columns import evaluate_once, quote_identifier
from demandcast.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 512 << 10


def stash_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus all columns under numbered aliases that cannot collide with working columns."""
    stashed_cols = [
        col(quote_identifier(name)).alias(f"_input_{index}")
        for index, name in enumerate(df.columns)
    ]
    return df.select(*required_cols, *stashed_cols)


def restore_columns(
    df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Restore the columns stashed from ``original_df`` and append ``result_cols``, replacing any of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        (index, name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in result_names
    ]
    return df.select(
        *[col(f"_input_{index}").alias(name) for index, name in passthrough_cols],
        *result_cols,
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns in order. Later ones may use earlier ones inside a lambda without recomputing them."""
    for name, value in columns.items():
        df = df.withColumn(name, evaluate_once(value))
    return df


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once, even if a later filter reads a field."""
    return df.select("*", inline(array(struct_col)))


def materialize_lookup_table(df: DataFrame, row_bytes: int) -> DataFrame:
    """Materialize and count the rows, adding a broadcast hint if the table is small. Larger tables are shuffled."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count() * row_bytes)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is at most ``MAX_BROADCAST_BYTES``."""
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    By default a batch of texts takes tens of megabytes. It is copied off-heap in the JVM and again in the Python
    worker, and both retain that memory after the task. A text larger than the limit is still sent whole. Spark reads
    the setting when a query runs, not when it is built, so the previous value is not restored.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
