"""Input loaders shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.jobs.features import (
    has_features,
    read_features,
    with_departments,
    write_features,
)
from demandcast.jobs.sales import read_sales_panel
from demandcast.operators.features import FeatureSpec, build_features, with_department
from demandcast.operators.panel import deduplicate
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.sources.catalog import load
from demandcast.sources.layout import Layout


def load_sales_panel(
    spark: SparkSession, data_dir: str, sales_path: str | None = None
) -> DataFrame:
    """Load deduplicated daily sales from ``sales_path`` if given, otherwise from ``data_dir``."""
    return (
        read_sales_panel(spark, sales_path)
        if sales_path
        else deduplicate(load(spark, data_dir, "daily_sales"))
    )


def compute_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpec]:
    """Return the daily sales features and their spec without materializing them, for plans that read them once."""
    series_params = load(spark, data_dir, "series_params")
    spec = with_departments(series_params)
    return (
        build_features(
            with_department(
                repartition_by_keys(load_sales_panel(spark, data_dir)), series_params
            ),
            spec,
        ),
        spec,
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    fmt: str = "parquet",
    sales_path: str | None = None,
    layout: Layout | None = None,
) -> tuple[DataFrame, FeatureSpec]:
    """Write the daily sales features to ``features`` under ``output_dir`` and read them back with their spec."""
    path = f"{output_dir}/features"
    series_params = load(spark, data_dir, "series_params")
    sales = (
        read_sales_panel(spark, sales_path)
        if sales_path
        else load(spark, data_dir, "daily_sales")
    )
    write_features(
        sales, series_params, path, fmt, layout=layout, has_resends=not sales_path
    )
    return read_features(spark, path)


def resolve_sales_layout(
    spark: SparkSession, data_dir: str, num_buckets: int | None = None
) -> Layout:
    """Return a layout with ``num_buckets`` buckets if given, otherwise one sized from the daily sales row count."""
    return (
        Layout.for_rows(load(spark, data_dir, "daily_sales").count())
        if num_buckets is None
        else Layout(num_buckets)
    )


def ensure_partitioned_features(
    spark: SparkSession, data_dir: str, output_dir: str, num_buckets: int | None = None
) -> str:
    """Return the feature table path under ``output_dir``. If missing, build it partitioned by month and bucket."""
    path = f"{output_dir}/features"
    if not has_features(spark, path):
        series_params = load(spark, data_dir, "series_params")
        layout = resolve_sales_layout(spark, data_dir, num_buckets)
        write_features(
            load(spark, data_dir, "daily_sales"),
            series_params,
            path,
            layout=layout,
            has_resends=True,
        )
    return path
