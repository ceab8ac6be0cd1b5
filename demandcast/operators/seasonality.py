"""Seasonality and trend of each series in a panel. Missing days are never treated as zero."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    month,
    regr_slope,
    try_divide,
    unix_date,
    weekday,
    when,
    year,
)

from demandcast.functions import dates
from demandcast.functions.statistics import is_non_constant
from demandcast.operators.panel import SERIES_KEYS, drop_null_units


def monthly_seasonality(
    panel: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute mean daily units per series and calendar month across all years."""
    means = panel.groupBy(*keys, month("ds").alias("month")).agg(
        avg("units").alias("mean_units")
    )
    return means.select(
        *keys, "month", dates.month_label("month").alias("month_label"), "mean_units"
    )


def weekday_seasonality(
    panel: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute mean daily units per series and day of week."""
    means = panel.groupBy(*keys, weekday("ds").alias("dow")).agg(
        avg("units").alias("mean_units")
    )
    return means.select(
        *keys, "dow", dates.weekday_label("dow").alias("dow_label"), "mean_units"
    )


def pivot_series(
    panel: DataFrame, columns: Mapping[str, str], by: str = "series", index: str = "ds"
) -> DataFrame:
    """Pivot mean units to one row per ``index``; ``columns`` maps each output column to its value of ``by``.

    The caller specifies the columns, so the output schema is fixed regardless of the cardinality of ``by``.
    """
    pivot_aggs = [
        avg(when(col(by) == value, col("units"))).alias(name)
        for name, value in columns.items()
    ]
    return panel.groupBy(index).agg(*pivot_aggs)


def holiday_uplift(
    panel: DataFrame,
    holidays: Sequence[dates.Holiday] = dates.HOLIDAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the ratio of each holiday's mean units to the non-holiday mean, per series and year."""
    period_means = (
        drop_null_units(panel)
        .groupBy(
            *keys,
            year("ds").alias("year"),
            dates.holiday_name("ds", holidays).alias("holiday")
        )
        .agg(count("*").alias("n_days"), avg("units").alias("holiday_mean"))
    )
    is_non_holiday = col("holiday").isNull()
    baseline_mean = F.max(when(is_non_holiday, col("holiday_mean"))).over(
        Window.partitionBy(*keys, "year")
    )
    return (
        period_means.withColumn("ordinary_mean", baseline_mean)
        .filter(~is_non_holiday)
        .withColumn("uplift", try_divide("holiday_mean", "ordinary_mean"))
    )


def series_trend(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute the daily least-squares ``slope`` and its ratio to the mean for each series with at least two days."""
    slope = when(
        is_non_constant("units"), regr_slope("units", unix_date("ds"))
    ).otherwise(0.0)
    return (
        drop_null_units(panel)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_days"),
            avg("units").alias("mean_units"),
            slope.alias("slope"),
        )
        .filter(col("n_days") >= 2)
        .withColumn("daily_growth", try_divide("slope", "mean_units"))
    )
