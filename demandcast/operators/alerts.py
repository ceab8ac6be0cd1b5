"""Anomaly detection for surges and drops in daily sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lag, when

from demandcast.functions.statistics import is_outlier
from demandcast.operators.panel import SERIES_KEYS, series_window
from demandcast.operators.windows import RollingSpec, rolling_features

BASELINE_DAYS = 28


def detect_demand_anomalies(
    panel: DataFrame, threshold: float = 3, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the days whose units are more than ``threshold`` standard deviations from the prior 28-day mean.

    A day is evaluated only if all 28 preceding calendar days have units, so a late-arriving row never invalidates
    an alert.
    """
    baseline_specs = [
        RollingSpec("mean_28d", "mean", "units", BASELINE_DAYS),
        RollingSpec("std_28d", "std", "units", BASELINE_DAYS),
    ]
    days_spanned = datediff("ds", lag("ds", BASELINE_DAYS).over(series_window(keys)))
    baseline_df = rolling_features(
        panel.withColumn("_spanned", days_spanned), baseline_specs, keys
    )
    deviation = col("units") - col("mean_28d")
    direction = when(deviation > 0, "surge").otherwise("drop")
    return baseline_df.filter(
        (col("_spanned") == BASELINE_DAYS)
        & is_outlier(deviation, col("std_28d"), threshold)
    ).select(*keys, "ds", "units", "mean_28d", "std_28d", direction.alias("direction"))
