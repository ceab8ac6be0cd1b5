"""Load input tables from a data directory, where each is a file or subdirectory named ``<table>.<format>``."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.files import FORMATS, read_table
from demandcast.sources.location import Location
from demandcast.sources.schemas import INPUT_TABLES


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table's path in the data directory, preferring Parquet, then CSV, then JSON."""
    for fmt in FORMATS:
        candidate = Location(spark, data_dir) / f"{table}.{fmt}"
        if candidate.exists():
            return candidate.path
    raise FileNotFoundError(
        f"{data_dir} holds no table {table} (looked for {', '.join(FORMATS)})"
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table with its declared schema, without deduplicating rows."""
    return read_table(spark, table_path(spark, data_dir, table), INPUT_TABLES[table])
