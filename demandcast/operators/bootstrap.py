"""Confidence intervals for model comparison, using a series-level Poisson bootstrap (Chamandy et al., 2012).

Errors within a series are correlated, so resampling days would overstate significance. Instead, each series gets an
independent Poisson weight per draw. This needs no series count and no coordination between tasks: the weight is
derived from a hash of the series and the draw, and all draws are summed in a single aggregation.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from demandcast.functions.columns import sum_columns, all_not_null
from demandcast.functions.metrics import METRICS, residual
from demandcast.operators.panel import SERIES_KEYS
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.operators.runs import MODELS
from demandcast.sources.workspace import materialize

# (challenger, baseline) pairs to compare.
MODEL_PAIRS = (("gb", "rf"), ("ensemble", "rf"), ("ensemble", "gb"))

# Draws in which every weight is 0 are ignored. Even for a single series, about 2,500 valid draws remain.
DRAWS = 4000

# This draw gives every series a weight of 1, so the point estimates are computed in the same pass.
_OBSERVED_DRAW = 0


def model_difference_intervals(
    scored_df: DataFrame,
    pairs: Sequence[tuple[str, str]] = MODEL_PAIRS,
    keys: Sequence[str] = SERIES_KEYS,
    confidence: float = 0.95,
    n_draws: int = DRAWS,
    seed: int = 42,
) -> DataFrame:
    """Estimate each model pair's difference in pooled MAE, with a confidence interval from ``lo`` to ``hi``.

    ``mae_diff`` is the first model's MAE minus the second's. ``better`` names the winner if the interval excludes 0.
    All pairs use the same ``n`` rows from ``n_series`` series: those where ``actual`` and every ``score_<model>`` are
    non-null. If there are no such rows, the counts are 0 and the other results are null.
    """
    models = sorted({model for pair in pairs for model in pair})
    abs_errors = {
        model: F.abs(col("actual") - col(f"score_{model}")) for model in models
    }
    diffs = {
        f"gap_{i}": abs_errors[a] - abs_errors[b] for i, (a, b) in enumerate(pairs)
    }
    valid_df = scored_df.filter(
        all_not_null("actual", *[f"score_{model}" for model in models])
    )
    totals = valid_df.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(diff).alias(c) for c, diff in diffs.items()]
    )
    draws_df = _aggregate_bootstrap_draws(
        totals, keys, n_draws, seed, _weighted_sums("n", *diffs)
    )

    def build_interval(diff_col: str, a: str, b: str) -> Column:
        *observed, lo, hi = _estimate_with_interval(
            try_divide(diff_col, "n"), "mae_diff", confidence
        )
        better = when(hi < 0, a).when(lo > 0, b).alias("better")
        return struct(
            lit(a).alias("model_a"), lit(b).alias("model_b"), *observed, lo, hi, better
        )

    intervals = array(
        *[build_interval(diff_col, *pair) for diff_col, pair in zip(diffs, pairs)]
    )
    return draws_df.agg(intervals.alias("_rows")).select(inline("_rows"))


def model_metric_intervals(
    scored_df: DataFrame,
    models: Sequence[str] = MODELS,
    keys: Sequence[str] = SERIES_KEYS,
    confidence: float = 0.95,
    n_draws: int = DRAWS,
    seed: int = 42,
) -> DataFrame:
    """Return the unrounded ``value`` and confidence interval (``lo`` to ``hi``) for each ``model`` and ``metric``.

    ``share_best`` is the fraction of draws in which the model is best on that metric, including ties. Input rows are
    filtered as in ``model_difference_intervals``. A draw is ignored for any metric that is undefined in it: MAPE
    requires a non-zero actual, and R-squared requires two distinct actuals.
    """
    totals = materialize(_aggregate_errors(scored_df, models, keys))
    # Centre on the observed mean before squaring, so R-squared does not lose precision on large actuals.
    global_mean = (
        totals.agg(F.sum(col("n") * col("mean")) / F.sum("n")).first()[0] or 0.0
    )
    n = col("n")
    offset = col("mean") - global_mean
    is_sampled = col("weight") > 0
    totals = totals.withColumns(
        {"offsets": n * offset, "squares": n * (col("variance") + offset * offset)}
    )
    sums = _weighted_sums(
        *totals.drop(*keys, "mean", "variance", "least", "most").columns
    )
    has_variance = F.min(when(is_sampled, col("least"))) < F.max(
        when(is_sampled, col("most"))
    )
    draws_df = _aggregate_bootstrap_draws(
        totals, keys, n_draws, seed, [*sums, has_variance.alias("varies")]
    )

    total_sum_squares = when(
        col("varies"), col("squares") - try_divide(F.pow("offsets", 2), n)
    )
    metrics = {
        "mae": [try_divide(f"absolute_{model}", n) for model in models],
        "rmse": [sqrt(try_divide(f"squared_{model}", n)) for model in models],
        "mape": [
            100 * try_divide(f"relative_{model}", "n_nonzero") for model in models
        ],
        "r2": [
            1 - try_divide(f"squared_{model}", total_sum_squares) for model in models
        ],
    }
    metrics_df = draws_df.select(
        "draw",
        "n",
        "n_series",
        *[array(*metrics[name]).alias(name) for name in METRICS],
    )

    def build_interval(model_idx: int, metric: str) -> Column:
        value = col(metric)[model_idx]
        best = array_max(metric) if metric == "r2" else array_min(metric)
        return struct(
            lit(models[model_idx]).alias("model"),
            lit(metric).alias("metric"),
            *_estimate_with_interval(value, "value", confidence),
            avg(when(col("draw") != _OBSERVED_DRAW, (value == best).cast("int"))).alias(
                "share_best"
            ),
        )

    intervals = array(
        *[
            build_interval(model_idx, metric)
            for model_idx in range(len(models))
            for metric in METRICS
        ]
    )
    return metrics_df.agg(intervals.alias("_rows")).select(inline("_rows"))


def with_poisson_weights(
    df: DataFrame, keys: Sequence[str], draws: range, seed: int
) -> DataFrame:
    """Replicate each row once per ``draw``, with a Poisson(1) ``weight`` determined by the keys, draw and seed."""
    # Scale the Poisson CDF to the 64-bit hash range, stopping once it is indistinguishable from 1 as a double.
    cdf = takewhile(
        lambda p: p < 1 - 1e-15,
        accumulate(math.exp(-1) / math.factorial(k) for k in count()),
    )
    thresholds = [int((p - 0.5) * 2**64) for p in cdf]
    draws_df = (
        df.withColumn("_hash", xxhash64(lit(seed).cast("long"), *keys))
        .withColumn(
            "draw", explode(sequence(lit(draws[0]), lit(draws[-1]), lit(draws.step)))
        )
        .withColumn("_hash", xxhash64("_hash", "draw"))
    )
    return draws_df.withColumn(
        "weight", sum_columns((col("_hash") >= t).cast("int") for t in thresholds)
    ).drop("_hash")


def _aggregate_errors(
    scored_df: DataFrame, models: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate each series into the summary statistics needed to compute the metrics."""
    actual = col("actual").cast("double")
    agg_exprs = {
        "n": F.count("*"),
        "n_nonzero": count_if(actual != 0),
        "mean": avg(actual),
        "variance": var_pop(actual),
        "least": F.min(actual),
        "most": F.max(actual),
    }
    for model in models:
        error = residual(actual, f"score_{model}")
        agg_exprs[f"absolute_{model}"] = F.sum(F.abs(error))
        agg_exprs[f"squared_{model}"] = F.sum(error * error)
        agg_exprs[f"relative_{model}"] = F.sum(F.abs(try_divide(error, actual)))
    valid_df = scored_df.filter(
        all_not_null("actual", *[f"score_{model}" for model in models])
    )
    return valid_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def _weighted_sums(*names: str) -> list[Column]:
    return [F.sum(col("weight") * col(name)).alias(name) for name in names]


def _aggregate_bootstrap_draws(
    totals: DataFrame,
    keys: Sequence[str],
    n_draws: int,
    seed: int,
    agg_exprs: list[Column],
) -> DataFrame:
    """Compute ``n_series`` and ``agg_exprs`` over the weighted series for each ``draw``, including the observed one."""
    weighted_df = with_poisson_weights(
        repartition_by_keys(totals, keys), keys, range(n_draws + 1), seed
    )
    weighted_df = weighted_df.withColumn(
        "weight", when(col("draw") == _OBSERVED_DRAW, 1).otherwise(col("weight"))
    )
    return weighted_df.groupBy("draw").agg(F.count("*").alias("n_series"), *agg_exprs)


def _estimate_with_interval(
    value: Column, name: str, confidence: float
) -> list[Column]:
    """Build aggregates over the draws for the observed ``n``, ``n_series`` and value, and bounds ``lo`` and ``hi``."""
    is_observed = col("draw") == _OBSERVED_DRAW
    bounds = percentile(
        when(~is_observed, value), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    counts = [
        coalesce(F.max(when(is_observed, col(c))), lit(0)).alias(c)
        for c in ("n", "n_series")
    ]
    return [
        *counts,
        F.max(when(is_observed, value)).alias(name),
        bounds[0].alias("lo"),
        bounds[1].alias("hi"),
    ]
