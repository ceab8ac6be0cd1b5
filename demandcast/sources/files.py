"""Read and write Parquet, CSV and JSON files with schema enforcement."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, nullif, raise_error, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from demandcast.functions.columns import quote_identifier
from demandcast.functions.dates import parse_date
from demandcast.sources import schemas
from demandcast.sources.layout import PARTITION_SCHEMA, Layout

# RFC 4180 CSV. Spark's defaults would trim spaces and treat backslashes as escapes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FULL_TIME = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, **_FULL_TIME},
    "json": {"ignoreNullFields": False, **_FULL_TIME},
}
# Partitioned tables are long-lived, so better compression is worth slightly slower writes.
_LAYOUT_OPTIONS = {"parquet": {"compression": "zstd"}}
_READ_OPTIONS = {
    "parquet": {},
    # An unquoted empty field is always null. Overriding nullValue preserves a quoted "" as an empty string.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    },
    # Without a schema, read numbers as strings: inferring doubles would lose decimal precision.
    "json": {"mode": "FAILFAST", "primitivesAsString": True},
}
FORMATS = tuple(_READ_OPTIONS)

# Multiline CSV files cannot be split across tasks. Set this to true if no input field contains a line break.
SPLIT_CSV_SETTING = "spark.demandcast.csv.splittable"

# Relative tolerance for floating-point error when rounding an amount to cents.
_FLOAT_NOISE = 1e-15


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def infer_format(path: str) -> str:
    """Infer the format from the file or directory suffix, defaulting to Parquet."""
    name = path.rstrip("/").removesuffix(".gz")
    return next((fmt for fmt in FORMATS if name.endswith(f".{fmt}")), "parquet")


def read_options(fmt: str) -> dict:
    """Return reader options for a lossless round trip in the given format."""
    return dict(_READ_OPTIONS[fmt])


def source_read_options(spark: SparkSession, fmt: str) -> dict:
    """Return reader options for source files, making CSV splittable if ``SPLIT_CSV_SETTING`` is enabled."""
    is_splittable = spark.conf.get(SPLIT_CSV_SETTING, "false").lower() == "true"
    return read_options(fmt) | ({"multiLine": False} if is_splittable else {})


def require_columns(df: DataFrame, names: list[str], source: str) -> None:
    """Raise ``SchemaError`` listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise SchemaError(f"missing column(s) in {source}: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Select the schema's columns by name and cast them. An invalid or lossy cast fails the query."""
    require_columns(df, schema.names, source)
    source_types = {field.name: field.dataType for field in df.schema}
    return df.select(
        *[_checked_cast(field, source_types[field.name]) for field in schema]
    )


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read all source columns without applying a schema. CSV and JSON values are read as strings."""
    fmt = fmt or infer_format(path)
    return spark.read.format(fmt).options(**source_read_options(spark, fmt)).load(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str | None = None
) -> DataFrame:
    """Read a source table and validate it against its declared schema.

    Passing the schema directly to Spark's reader would silently fill missing columns with nulls.
    """
    return conform_to_schema(read_raw(spark, path, fmt), schema, path)


def read_sales(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read daily sales from a table or from CSV files with a header and ISO dates."""
    return read_table(spark, path, schemas.SALES, fmt)


def read_predictions(
    spark: SparkSession, path: str, fmt: str | None = None
) -> DataFrame:
    """Read actual units and the integer predictions of both models and their ensemble mean."""
    return read_table(spark, path, schemas.PREDICTIONS, fmt)


def table_writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """Return a writer configured for a lossless round trip with ``read_options``."""
    return df.write.format(fmt).options(**_WRITE_OPTIONS[fmt])


def write_table(
    df: DataFrame,
    path: str,
    fmt: str | None = None,
    max_rows_per_file: int | None = None,
    layout: Layout | None = None,
) -> None:
    """Write ``df`` to a new directory, optionally partitioned by ``layout``. Use ``publish_table`` to overwrite."""
    fmt = fmt or infer_format(path)
    writer = table_writer(layout.arrange(df) if layout else df, fmt)
    if layout:
        writer = writer.partitionBy(*PARTITION_SCHEMA.names).options(
            **_LAYOUT_OPTIONS.get(fmt, {})
        )
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.save(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow so that reading it does not start a Python worker."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _checked_cast(field: StructField, source_type: DataType) -> Column | str:
    if source_type.simpleString() == field.dataType.simpleString():
        return quote_identifier(field.name)
    value = col(quote_identifier(field.name))
    if source_type == schemas.STRING:
        value = nullif(value, lit(""))
        if field.dataType == schemas.DATE:
            return parse_date(value).alias(field.name)
    error_message = format_string(
        "unreadable value '%s' in column %s", value.cast("string"), lit(field.name)
    )
    converted = value.try_cast(field.dataType)
    validated = when(
        _is_lossless_cast(value, source_type, converted, field.dataType), converted
    )
    return when(
        value.isNotNull(), validated.otherwise(raise_error(error_message))
    ).alias(field.name)


def _is_lossless_cast(
    value: Column, source_type: DataType, converted: Column, target_type: DataType
) -> Column:
    """Check that a cast preserved the value. Spark silently drops fractions, extra decimal places and times of day."""
    if isinstance(target_type, DecimalType) and source_type in (
        schemas.STRING,
        schemas.DOUBLE,
    ):
        double_value = value.try_cast("double")
        return F.abs(converted.cast("double") - double_value) <= _FLOAT_NOISE * F.abs(
            double_value
        )
    if isinstance(source_type, NumericType | TimestampType | TimestampNTZType):
        return converted.try_cast(source_type) == value
    return converted.isNotNull()
