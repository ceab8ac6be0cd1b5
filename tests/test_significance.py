"""Check bootstrap intervals and bias and normality statistics against NumPy and exact-fraction references."""

import math
import re
import statistics
import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from demandcast.functions.statistics import normal_cdf
from demandcast.operators import bootstrap
from demandcast.operators.normality import normality, residual_normality
from demandcast.plans import evaluation
from demandcast.sources import schemas
from demandcast.sources.catalog import load
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    physical_plan,
    run_sql,
    collect_tuples,
)

SCORES_SCHEMA = "series string, actual long, score_gb double, score_rf double"


def compute_poisson_weights(series: str, draws: int) -> np.ndarray:
    """Reproduce the bootstrap weights for a series without Spark.

    Spark's ``xxhash64`` hashes each argument in turn, using the previous hash as the seed.
    """
    series_hash = xxh64_intdigest(
        series.encode(), xxh64_intdigest(struct.pack("<q", 42), 42)
    )
    seed = xxh64_intdigest(struct.pack("<Q", series_hash), 42)
    hashes = np.array(
        [
            xxh64_intdigest(struct.pack("<i", draw), seed)
            for draw in range(1, draws + 1)
        ],
        np.uint64,
    )
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
    return np.searchsorted(
        poisson_cdf, hashes.view(np.int64) / 2.0**64 + 0.5, side="right"
    )


def compute_reference_stats(values: list) -> tuple:
    values, n = sorted(map(Fraction, values)), len(values)
    mean = sum(values) / n
    std = (
        math.sqrt(sum((value - mean) ** 2 for value in values) / (n - 1))
        if n > 1
        else None
    )
    if not std:
        return n, float(mean), std, None, None
    cdf_distances = [
        abs(
            bisect_fn(values, value) / n
            - statistics.NormalDist().cdf((value - mean) / std)
        )
        for value in set(values)
        for bisect_fn in (bisect_left, bisect_right)
    ]
    return n, float(mean), std, mean / (std / math.sqrt(n)), max(cdf_distances)


def read_scored_rows(data_dir: str):
    return run_sql(
        """SELECT DISTINCT run_id, ds, series, units, greatest(score_gb, 0) AS gb, greatest(score_rf, 0) AS rf,
                  (gb + rf) / 2 AS ensemble
           FROM model_scores JOIN daily_sales USING (series, ds)
           WHERE isfinite(score_gb) AND isfinite(score_rf) AND units IS NOT NULL""",
        data_dir,
    ).to_pandas()


def compute_weighted_metrics(
    actual: np.ndarray, scores: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute metrics for each score column, repeating rows by their weights. Undefined metrics are omitted."""
    actual, errors = np.repeat(actual, weights), np.repeat(
        actual[:, None] - scores, weights, axis=0
    )
    metrics = (
        {"mae": np.abs(errors).mean(axis=0), "rmse": np.sqrt((errors**2).mean(axis=0))}
        if len(actual)
        else {}
    )
    if actual.any():
        metrics["mape"] = 100 * np.abs(
            errors[actual != 0] / actual[actual != 0, None]
        ).mean(axis=0)
    if len(actual) and np.ptp(actual):
        metrics["r2"] = 1 - (errors**2).mean(axis=0) / actual.var()
    return metrics


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_difference_intervals_match_numpy_bootstrap_with_same_weights(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = read_scored_rows(data_dir)
    series_weights = {
        series: compute_poisson_weights(series, bootstrap.DRAWS)
        for series in set(rows.series)
    }
    weights = np.array([series_weights[series] for series in rows.series])
    weights = weights[:, weights.any(axis=0)]
    expected = []
    for a, b in bootstrap.MODEL_PAIRS:
        error_diffs = (
            (rows.units - rows[a]).abs() - (rows.units - rows[b]).abs()
        ).to_numpy()
        lo, hi = np.quantile(
            error_diffs @ weights / weights.sum(axis=0), [0.025, 0.975]
        )
        expected.append(
            (
                a,
                b,
                len(rows),
                len(series_weights),
                error_diffs.mean(),
                lo,
                hi,
                a if hi < 0 else b if lo > 0 else None,
            )
        )
    assert weights.shape[1] >= 2000
    assert_same_rows(evaluation.model_difference_intervals(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_metric_intervals_match_explicit_resampling(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = ["gb", "rf", "ensemble"]
    rows = read_scored_rows(data_dir)
    actual = rows.units.to_numpy(float)
    scores = rows[models].to_numpy()
    series_weights = {
        series: compute_poisson_weights(series, bootstrap.DRAWS)
        for series in set(rows.series)
    }
    draws = [
        compute_weighted_metrics(actual, scores, draw)
        for draw in np.array([series_weights[name] for name in rows.series]).T
    ]
    expected = []
    for metric, observed in compute_weighted_metrics(
        actual, scores, np.ones(len(rows), int)
    ).items():
        values = np.array([draw[metric] for draw in draws if metric in draw])
        is_best = values == (values.max if metric == "r2" else values.min)(
            axis=1, keepdims=True
        )
        model_stats = zip(
            models,
            observed,
            *np.quantile(values, [0.025, 0.975], axis=0),
            is_best.mean(axis=0)
        )
        expected += [
            (model, metric, len(rows), len(series_weights), *stats)
            for model, *stats in model_stats
        ]
    assert_same_rows(evaluation.model_metric_intervals(spark, data_dir), expected)


def test_undefined_metrics_have_null_intervals(spark, empty_dir):
    zero_sales_df = make_df(
        spark,
        SCORES_SCHEMA,
        [("a", 0, 2.0, 2.0), (None, 0, 2.0, 2.0), ("b", 5, None, 1.0)],
    )
    result_df = (
        bootstrap.model_metric_intervals(zero_sales_df, ["gb", "rf"])
        .where("model = 'rf'")
        .drop("model")
    )
    defined = (2, 2, 2, 2, 2, 1)
    undefined = (2, 2, None, None, None, None)
    assert_same_rows(
        result_df,
        [
            ("mae", *defined),
            ("rmse", *defined),
            ("mape", *undefined),
            ("r2", *undefined),
        ],
    )
    empty_input_result_df = evaluation.model_metric_intervals(spark, empty_dir).drop(
        "model", "metric"
    )
    assert (
        collect_tuples(empty_input_result_df) == [(0, 0, None, None, None, None)] * 12
    )


def test_weights_are_poisson_and_independent(spark):
    weights_df = bootstrap.with_poisson_weights(
        spark.range(50), ["id"], range(4000), seed=1
    ).orderBy("id", "draw")
    weights = weights_df.toArrow()["weight"].to_numpy().reshape(50, 4000)
    frequencies = np.bincount(weights.ravel())[:6] / weights.size
    assert frequencies == pytest.approx(
        [math.exp(-1) / math.factorial(k) for k in range(6)], abs=0.004
    )
    assert np.abs(np.corrcoef(weights) - np.eye(50)).max() < 0.075


def test_difference_driven_by_one_outlier_series_is_not_significant(spark):
    def compare_models(gb_errors: list[float]) -> tuple:
        rows = [
            (str(series), 0, error, 5.0)
            for series, error in enumerate(gb_errors)
            for _ in range(100)
        ]
        return bootstrap.model_difference_intervals(
            make_df(spark, SCORES_SCHEMA, rows), [("gb", "rf")]
        ).first()[-4:]

    assert compare_models([4.0] * 10) == compare_models([4.0]) == (-1, -1, -1, "gb")
    assert compare_models([5.0] * 3) == (0, 0, 0, None)
    mae_diff, lo, hi, better_model = compare_models([4.9] * 9 + [50.0])
    assert lo < 0 < mae_diff < hi and better_model is None


def test_empty_tables_give_empty_statistics(spark, empty_dir):
    expected = [(*pair, 0, 0, None, None, None, None) for pair in bootstrap.MODEL_PAIRS]
    assert_same_rows(evaluation.model_difference_intervals(spark, empty_dir), expected)
    assert evaluation.residual_normality(spark, empty_dir).isEmpty()


def test_normal_cdf_is_accurate_to_double_precision(spark):
    points_df = spark.range(-1200, 1201).select((col("id") / 100).alias("z"))
    z, cdf_values = np.array(
        collect_tuples(points_df.select("z", normal_cdf("z").alias("p")))
    ).T
    assert cdf_values == pytest.approx(
        [math.erfc(-value / math.sqrt(2)) / 2 for value in z], abs=1e-15, rel=0
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_residual_normality_matches_reference_stats(
    spark, request, folder, as_at_scale
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in (
        load(spark, data_dir, "forecasts")
        .dropna(subset=["actual", "pred_rf"])
        .collect()
    ):
        for group in ((False, row.series), (True, "Todas")):
            groups[group].append(row.actual - row.pred_rf)
    result_df = evaluation.residual_normality(spark, data_dir)
    assert not re.search("SinglePartition|Python|Broadcast", physical_plan(result_df))
    assert_same_rows(
        result_df,
        [
            (*group, *compute_reference_stats(values))
            for group, values in groups.items()
        ],
    )


def test_normality_distinguishes_normal_from_skewed_across_partitions(
    spark, as_at_scale
):
    rng = np.random.default_rng(8)
    groups = {
        None: rng.normal(3, 2, 3000).tolist(),
        "skewed": rng.exponential(1, 500).tolist(),
    }
    df = make_df(
        spark,
        "name string, error double",
        [(name, x) for name, xs in groups.items() for x in [*xs, None]],
    )
    expected = [
        (name, *compute_reference_stats(values)) for name, values in groups.items()
    ]
    assert_same_rows(normality(df, ["name"], "error"), expected)
    assert expected[0][-1] < 0.02 and expected[1][-1] > 0.1


def test_ks_distance_is_invariant_to_shift_and_negation(spark):
    errors = [0, 0, 0, 1, 1, 2, 5, 13]
    variants = {
        "plain": errors,
        "negated": [-e for e in errors],
        "shifted": [e + 2**62 for e in errors],
    }
    variants |= {"single": [4], "constant": [2**62 + 1] * 3}
    rows = [
        (day(n), name, value, None, 0)
        for name, values in variants.items()
        for n, value in enumerate(values)
    ]
    result_df = (
        residual_normality(make_df(spark, schemas.FORECASTS, rows))
        .where("NOT is_total")
        .drop("is_total")
    )
    assert_same_rows(
        result_df,
        [(name, *compute_reference_stats(values)) for name, values in variants.items()],
        tolerance=1e-12,
    )
