"""Residual bias (Student's t) and normality (Kolmogorov-Smirnov) statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, sqrt, try_divide

from demandcast.functions.metrics import residual
from demandcast.functions.statistics import normal_cdf
from demandcast.operators.ordering import RangePartitionedWindows, GroupWindows
from demandcast.operators.reports import ALL_SERIES


def residual_normality(forecasts: DataFrame, pred_col: str = "pred_rf") -> DataFrame:
    """Compute ``normality`` statistics for each series' residuals, plus an overall row flagged ``is_total``."""
    residuals = forecasts.select(
        "series",
        residual(col("actual").cast("decimal(20,0)"), pred_col).alias("residual"),
    )
    # Each series has one forecast per day, so only the overall group needs to span multiple tasks.
    series_stats = normality(
        residuals.repartition("series"), ["series"], "residual", groups_are_small=True
    )
    overall_stats = normality(
        residuals.withColumn("series", lit(ALL_SERIES)), ["series"], "residual"
    )
    combined_df = series_stats.select(lit(False).alias("is_total"), "*").union(
        overall_stats.select(lit(True), "*")
    )
    return combined_df.withColumnsRenamed(
        {"mean": "mean_residual", "std": "std_residual"}
    )


def normality(
    df: DataFrame, keys: Sequence[str], column: str, groups_are_small: bool = False
) -> DataFrame:
    """Compute the count ``n``, ``mean``, sample ``std`` and two test statistics for each group with non-null values.

    ``bias_t`` is the mean divided by its standard error. ``ks`` is the maximum distance between the empirical CDF and
    a normal CDF with the same mean and standard deviation; it occurs at or just before an observed value. Both are
    null for constant groups.

    Values are pre-aggregated into counts. A group may span any number of tasks; set ``groups_are_small`` to avoid that
    overhead when each group fits in one task.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("_count"))
    )
    windows = (GroupWindows if groups_are_small else RangePartitionedWindows)(
        counts, keys, column
    )
    weight = col("_count")

    # Subtract the group minimum before casting to double, so a large common offset does not cause precision loss.
    shifted_value = (col(column) - col("_least")).cast("double")
    stats_df = windows.with_totals(windows.rows, F.min, _least=col(column)).withColumn(
        "_x", shifted_value
    )
    x, n = col("_x"), col("n")
    stats_df = windows.with_totals(
        stats_df, F.sum, n=weight, _sum=weight * x, _squares=weight * x * x
    )
    x_mean = col("_sum") / n
    variance = try_divide(
        greatest(col("_squares") - col("_sum") * x_mean, lit(0.0)), n - 1
    )
    stats_df = windows.with_running_sum(stats_df, "_count", "_so_far").withColumn(
        "std", sqrt(variance)
    )

    stats_df = stats_df.withColumn("_z", try_divide(x - x_mean, "std")).withColumn(
        "_expected", normal_cdf("_z")
    )
    cdf_distance = greatest(
        col("_so_far") / n - col("_expected"),
        col("_expected") - (col("_so_far") - weight) / n,
    )
    summary_df = stats_df.groupBy(*keys).agg(
        F.max(n).alias("n"),
        F.max(col("_least").cast("double") + x_mean).alias("mean"),
        F.max("std").alias("std"),
        F.max(cdf_distance).alias("ks"),
    )
    bias_t = try_divide(col("mean") * sqrt(n), "std")
    return summary_df.select(*keys, "n", "mean", "std", bias_t.alias("bias_t"), "ks")
