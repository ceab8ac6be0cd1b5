"""Feature drift detection using the two-sample Kolmogorov-Smirnov statistic."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnan,
    lit,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

from demandcast.operators.features import (
    FeatureSpec,
    filter_complete_rows,
    select_features,
)
from demandcast.operators.ordering import RangePartitionedWindows, top_k
from demandcast.operators.panel import CUTOFF

# Round inputs to six decimal places so that values differing only by floating-point error compare equal.
STEPS_PER_UNIT = 1e6


def feature_drift(
    features: DataFrame, spec: FeatureSpec, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Compute each model input's ``distribution_shift`` between complete rows before and on or after the cutoff.

    ``rank`` 1 is the ``feature`` with the largest drift. Ties are broken by name.
    """
    exploded_df = filter_complete_rows(features, spec).select(
        "ds", posexplode(select_features(features, spec))
    )
    rounded_df = exploded_df.withColumn(
        "value", rint(col("col") * STEPS_PER_UNIT) / STEPS_PER_UNIT
    )
    drift_df = distribution_shift(rounded_df, ["pos"], "value", col("ds") >= cutoff)
    labelled_df = drift_df.select(
        lit(spec.input_names)[col("pos")].alias("feature"), *drift_df.columns[1:]
    )
    return top_k(labelled_df, [desc("ks"), "feature"], len(spec.input_names))


def distribution_shift(
    df: DataFrame, keys: Sequence[str], column: str, is_after: Column
) -> DataFrame:
    """Compare the distribution of ``column`` between rows matching ``is_after`` and the rest, per non-empty group.

    - ``n_before`` and ``n_after`` are the sample sizes. Null or NaN values and null conditions are excluded.
    - ``ks`` is the maximum distance between the empirical CDFs, and ``at_value`` the smallest value where it occurs.
    - ``direction`` is 1 if the later CDF is below the earlier one at that value, -1 if above, and 0 if equal.
    - ``share_outside`` is the fraction of later values outside the earlier range, where trees cannot extrapolate.

    The last four are null if either sample is empty. Values are pre-aggregated into counts, and a group may span any
    number of tasks. CDF differences are compared as integers, so the result is exact.
    """
    valid_df = df.filter(
        col(column).isNotNull() & ~isnan(column) & is_after.isNotNull()
    )
    counts = valid_df.groupBy(*keys, column).agg(
        count_if(~is_after).alias("_old"), count_if(is_after).alias("_new")
    )
    windows = RangePartitionedWindows(counts, keys, column)
    stats_df = windows.with_totals(
        windows.rows, F.sum, n_before=col("_old"), n_after=col("_new")
    )
    for count_col in ("_old", "_new"):
        stats_df = windows.with_running_sum(stats_df, count_col, f"{count_col}_so_far")

    cum_before, cum_after = (
        col(name).cast("decimal(19,0)") for name in ("_old_so_far", "_new_so_far")
    )
    n_before = col("n_before")
    n_after = col("n_after")
    diff = cum_before * n_after - cum_after * n_before
    is_out_of_range = (cum_before == 0) | (cum_before - col("_old") == n_before)
    max_diff = F.min(
        struct(
            (-F.abs(diff)).alias("gap"),
            col(column).alias("value"),
            signum(diff).alias("sign"),
        )
    )
    summary_df = stats_df.groupBy(*keys, "n_before", "n_after").agg(
        max_diff.alias("_widest"),
        F.sum(when(is_out_of_range, col("_new")).otherwise(0)).alias("_outside"),
    )
    metrics = {
        "ks": F.abs("_widest.gap").cast("double") / (n_before.cast("double") * n_after),
        "at_value": col("_widest.value"),
        "direction": col("_widest.sign").cast("int"),
        "share_outside": col("_outside") / n_after,
    }
    has_both_samples = (n_before > 0) & (n_after > 0)
    metric_cols = [
        when(has_both_samples, expr).alias(name) for name, expr in metrics.items()
    ]
    return summary_df.select(*keys, "n_before", "n_after", *metric_cols)
