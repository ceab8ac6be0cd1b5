"""Data profiling for sales tables: size, distributions, series summaries and data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    lag,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
)

from demandcast.functions.columns import ColumnOrName, as_column
from demandcast.functions.numeric import finite_or_null, scale_money, total
from demandcast.functions.statistics import rounded_mean, rounded_std
from demandcast.operators.ordering import exact_quantiles, number_rows
from demandcast.operators.panel import SERIES_KEYS, series_window

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Revenue is rounded to cents, so it may differ from units times price by up to half a cent.
_HALF_CENT = 0.005


def dataset_profile(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return a single row with the row, column and series counts and the date range."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        count_distinct(*keys).alias("n_series"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    numeric_df = df.select(
        *[finite_or_null(col(name).cast("double")).alias(name) for name in columns]
    )
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    moments = numeric_df.agg(array(*summaries).alias("_summaries")).select(
        inline("_summaries")
    )
    long_df = numeric_df.unpivot([], list(columns), "column_name", "value")
    quartiles = exact_quantiles(long_df, "column_name", "value", QUARTILES)
    stats = moments.join(quartiles, "column_name", "left")
    return stats.select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def approx_quantiles(
    value: ColumnOrName, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build aggregates for the named quantiles from one mergeable sketch whose size is independent of group size."""
    percentiles = percentile_approx(
        as_column(value).cast("double"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [percentiles[i].alias(name) for i, name in enumerate(quantiles)]


def approx_describe_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute exact count, min and max per series and ``measure``, with approximate quartiles to avoid a sort."""
    numeric_df = df.select(*keys, *[col(name).cast("double") for name in columns])
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n"),
            F.min(name).alias("min_value"),
            *approx_quantiles(name, QUARTILES),
            F.max(name).alias("max_value"),
        )
        for name in columns
    ]
    wide_df = numeric_df.groupBy(*keys).agg(array(*summaries).alias("_summaries"))
    return wide_df.select(*keys, inline("_summaries")).filter(col("n") > 0)


def distinct_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the distinct series, numbered by name in ``sorted_no`` and by first date in ``seen_no``."""
    first_days = df.groupBy(*keys).agg(F.min("ds").alias("first_ds"))
    return number_rows(
        number_rows(first_days, keys, "sorted_no"), ["first_ds", *keys], "seen_no"
    )


def series_summary(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute each series' day count, the mean, standard deviation and max of units, and revenue in millions."""
    return panel.groupBy(*keys).agg(
        count("*").alias("n_days"),
        rounded_mean("units", 1).alias("mean_units"),
        rounded_std("units", 1).alias("std_units"),
        F.max("units").alias("max_units"),
        scale_money(bround(total("revenue"), 1), power=6, places=2).alias(
            "revenue_millions"
        ),
    )


def validate_daily_sales(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Report duplicates, date gaps, incomplete days and revenue mismatches for each series in the raw sales.

    Lags are row-based, so they only correspond to calendar days for series where ``is_dense`` is true.
    """
    units = col("units")
    price = finite_or_null("avg_price")
    revenue = col("revenue")
    daily_checks = sales.groupBy(*keys, "ds").agg(
        count("*").alias("copies"),
        bool_or(units.isNull() | price.isNull() | revenue.isNull()).alias("incomplete"),
        bool_or(units < 1).alias("below_one"),
        bool_or(F.abs(revenue - units * price) > _HALF_CENT).alias("mismatched"),
    )
    gap_before = coalesce(
        datediff("ds", lag("ds").over(series_window(keys))) - 1, lit(0)
    )
    report = (
        daily_checks.withColumn("gap", gap_before.cast("long"))
        .groupBy(*keys)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            count("*").alias("n_days"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            F.sum("gap").alias("n_missing"),
            F.max("gap").alias("longest_gap"),
            count_if("incomplete").alias("n_incomplete"),
            count_if("below_one").alias("n_below_one"),
            count_if("mismatched").alias("n_mismatched"),
        )
    )
    return report.withColumn(
        "is_dense", greatest("n_repeats", "n_missing", "n_incomplete") == 0
    )
