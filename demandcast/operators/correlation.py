"""Correlation between model inputs and units sold, pooled over all series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, regr_count

from demandcast.functions.numeric import round_even
from demandcast.functions.statistics import pearson
from demandcast.operators.features import (
    FeatureSpec,
    filter_complete_rows,
    select_features,
)
from demandcast.operators.ordering import top_k
from demandcast.operators.panel import SERIES_KEYS
from demandcast.operators.windows import lag_features


def lag_correlation(
    panel: DataFrame,
    lags: Sequence[int] = (1, 7, 14, 28),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute the signed autocorrelation of units at each lag. Null pairs are excluded separately for each lag."""
    lag_values = array(*[f"lag_{k}d" for k in lags])
    corr_df = _correlate_with_units(lag_features(panel, lags, keys), lag_values, lags)
    return corr_df.select(
        col("label").alias("lag"),
        col("n").alias("n_pairs"),
        round_even("corr", 3).alias("corr"),
    )


def feature_correlation(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute each model input's absolute correlation with units over the complete rows."""
    corr_df = _correlate_with_units(
        filter_complete_rows(features, spec),
        select_features(features, spec),
        spec.input_names,
    )
    return corr_df.select(
        col("label").alias("feature"),
        col("n").alias("n_rows"),
        F.abs("corr").alias("abs_corr"),
    )


def top_correlated_features(
    features: DataFrame, spec: FeatureSpec, k: int = 20
) -> DataFrame:
    """Return the ``k`` inputs most correlated with units.

    Correlations are rounded to nine decimal places for ranking, so floating-point noise does not affect the order.
    """
    corr_df = feature_correlation(features, spec).select("feature", "abs_corr")
    return top_k(corr_df, [round_even("abs_corr", 9).desc_nulls_last(), "feature"], k)


def _correlate_with_units(df: DataFrame, values: Column, labels: Sequence) -> DataFrame:
    """Return ``label``, pair count ``n`` and ``corr`` with units for each array element, even if ``df`` is empty.

    A single narrow aggregation over the exploded array compiles to a tight loop. One aggregate per column would
    need a buffer too wide for code generation.
    """
    pairs_df = df.select("units", posexplode(values).alias("place", "value"))
    corr_df = pairs_df.groupBy("place").agg(
        regr_count("units", "value").alias("n"), pearson("value", "units").alias("corr")
    )
    labels_df = df.sparkSession.tvf.posexplode(lit(list(labels))).toDF("place", "label")
    return labels_df.join(corr_df, "place", "left").fillna({"n": 0})
