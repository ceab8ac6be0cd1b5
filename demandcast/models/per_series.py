"""Per-series ridge regression, used as a challenger to the global models."""

import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.operators.features import FeatureSpec, filter_complete_rows
from demandcast.operators.panel import CUTOFF

MIN_TRAINING_DAYS = 100

# A linear model fitted on a year or two of one series extrapolates these poorly.
# The lag features capture seasonality and trend instead.
_SLOW_FEATURES = ("month", "iso_week", "quarter", "month_sin", "month_cos", "trend_idx")

# Candidate ridge penalties for standardised inputs. One is selected per series.
_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1_000.0, 10_000.0)


def per_series_forecasts(
    features: DataFrame,
    spec: FeatureSpec,
    cutoff: datetime.date = CUTOFF,
    min_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Fit a ridge regression per series on its complete rows before the cutoff, and score the remaining ones.

    Series with fewer than ``min_days`` training rows are skipped. A series has at most one row per day, so it fits
    easily in one task.
    """
    feature_cols = [name for name in spec.columns if name not in _SLOW_FEATURES]

    def fit_and_score(series_table: pa.Table) -> pa.Table:
        series_table = series_table.sort_by("ds")
        n_train = int(np.sum(series_table["ds"].to_numpy() < np.datetime64(cutoff)))
        test_rows = series_table.slice(
            n_train if n_train >= min_days else len(series_table)
        )
        scores = np.empty(0)
        if len(test_rows):
            inputs = np.column_stack(
                [series_table[name].to_numpy() for name in feature_cols]
            ).astype(float)
            units = series_table["units"].to_numpy().astype(float)
            scores = ridge_scores(inputs[:n_train], units[:n_train], inputs[n_train:])
        return pa.table(
            {
                "series": test_rows["series"],
                "ds": test_rows["ds"],
                "n_train": np.full(len(test_rows), n_train, dtype=np.int64),
                "actual": test_rows["units"],
                "pred": np.maximum(scores, 0),
            }
        )

    complete_df = filter_complete_rows(features, spec).select(
        "series", "ds", "units", *feature_cols
    )
    schema = "series string, ds date, n_train long, actual long, pred double"
    return complete_df.groupBy("series").applyInArrow(fit_and_score, schema)


def ridge_scores(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Score ``x_test`` using the ridge regression with the lowest leave-one-out mean absolute error."""
    x_mean = x_train.mean(axis=0)
    x_scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    u, singular_values, vt = np.linalg.svd(
        (x_train - x_mean) / x_scale, full_matrices=False
    )
    y_centred = y_train - y_train.mean()
    y_projected = u.T @ y_centred

    def leave_one_out_mae(penalty: float) -> float:
        shrinkage = singular_values**2 / (singular_values**2 + penalty)
        leverage = u**2 @ shrinkage + 1 / len(y_train)
        return np.abs(
            (y_centred - u @ (shrinkage * y_projected)) / (1 - leverage)
        ).mean()

    best_penalty = min(_PENALTIES, key=leave_one_out_mae)
    weights = vt.T @ (
        singular_values / (singular_values**2 + best_penalty) * y_projected
    )
    return y_train.mean() + (x_test - x_mean) / x_scale @ weights
