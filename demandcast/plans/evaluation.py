"""Evaluate forecasts and training runs: predictions, residuals, accuracy and the cost of forecast errors."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.jobs import training
from demandcast.operators import accuracy, bootstrap, normality, runs
from demandcast.operators import residuals as errors
from demandcast.plans import sql
from demandcast.sources.catalog import load
from demandcast.sources.workspace import resolve_output_dir

_SCORED = f"""(
    SELECT run_id, scored_at, ds, series, units AS y, {sql.clean_score("score_gb")} AS gb,
           {sql.clean_score("score_rf")} AS rf, (gb + rf) / 2 AS ensemble
    FROM (SELECT DISTINCT * FROM model_scores) LEFT JOIN {sql.DEDUPLICATED_SALES} USING (series, ds)
)"""


def read_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training run's JSON metadata into typed columns and flag invalid documents."""
    return runs.read_run_metadata(load(spark, data_dir, "model_runs"))


READ_RUN_METADATA_SQL = f"""
SELECT run_id, doc IS NOT NULL AS is_valid, doc ->> 'target' AS target, {sql.STORED_SPLIT},
       (doc -> 'features')::VARCHAR[] AS features, (doc ->> '$.metrics_rf.mae')::DOUBLE AS rf_mae,
       len((doc -> 'top_features')::JSON[])::INT AS n_top_features,
       doc ->> '$.top_features[0].feature' AS top_feature
FROM model_runs LEFT JOIN {sql.VALID_RUNS} USING (run_id)
"""


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metrics of all three models, with one row per run and model."""
    return runs.stored_model_comparison(load(spark, data_dir, "model_runs"))


STORED_MODEL_COMPARISON_SQL = f"""
WITH stacked AS (
    SELECT run_id, model, {sql.stored_metrics("'metrics_' || model")}
    FROM (SELECT *, unnest(['gb', 'rf', 'ensemble']) AS model FROM {sql.VALID_RUNS})
)
SELECT *, if(mae IS NULL, NULL, rank() OVER (PARTITION BY run_id ORDER BY mae NULLS LAST))::INT AS mae_rank
FROM stacked
"""


def publish_prediction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round raw scores to integer predictions and publish them as CSV alongside actual sales."""
    scores = load(spark, data_dir, "model_scores")
    sales = load(spark, data_dir, "daily_sales")
    folder = resolve_output_dir(spark, output_dir, "predictions")
    return training.publish_prediction_table(scores, sales, f"{folder}/predictions")


PUBLISH_PREDICTION_TABLE_SQL = f"""
SELECT run_id, ds, series, y AS actual, {sql.rounded("gb")}::BIGINT AS pred_gb,
       {sql.rounded("rf")}::BIGINT AS pred_rf, {sql.rounded("ensemble")}::BIGINT AS pred_ensemble
FROM {_SCORED}
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared for the gradient boosting, random forest and ensemble models."""
    return accuracy.model_comparison(_load_scores_with_actuals(spark, data_dir))


MODEL_COMPARISON_SQL = "UNION ALL".join(f"""
    SELECT '{model}' AS model, count(*) AS n, {sql.rounded("avg(abs(e))", 2)} AS mae,
           {sql.rounded("sqrt(avg(e * e))", 2)} AS rmse,
           {sql.rounded("100 * avg(abs(e / nullif(y, 0)))", 2)} AS mape,
           {sql.rounded("1 - avg(e * e) / nullif(var_pop(y), 0)", 4)} AS r2
    FROM (SELECT y, y - {model} AS e FROM {_SCORED} WHERE y + ensemble IS NOT NULL)
    """ for model in ("gb", "rf", "ensemble"))


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for pairwise MAE differences between models, bootstrapping by series."""
    return bootstrap.model_difference_intervals(
        _load_scores_with_actuals(spark, data_dir)
    )


def model_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, RMSE, MAPE and R-squared with 95% intervals and win rates, bootstrapping by series."""
    return bootstrap.model_metric_intervals(_load_scores_with_actuals(spark, data_dir))


def accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest error metrics by horizon (days from the scoring date to the forecast date)."""
    return accuracy.accuracy_by_horizon(_load_scores_with_actuals(spark, data_dir))


ACCURACY_BY_HORIZON_SQL = f"""
SELECT (ds - scored_at::DATE)::INT AS horizon, count(*) AS n, avg(abs(y - rf)) AS mae,
       sqrt(avg((y - rf) ** 2)) AS rmse, 100 * avg(abs((y - rf) / nullif(y, 0))) AS mape
FROM {_SCORED} WHERE horizon >= 1 AND y - rf IS NOT NULL GROUP BY ALL
"""


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast's residual in units and as a percentage, for residual and scatter plots."""
    return errors.residuals(load(spark, data_dir, "forecasts"))


RESIDUALS_SQL = """
SELECT series, ds, actual, pred_rf AS pred, actual - pred_rf AS residual,
       100 * residual / nullif(actual, 0) AS residual_pct
FROM forecasts
"""


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overall bias and standard deviation of the residuals."""
    return errors.residual_summary(load(spark, data_dir, "forecasts"))


RESIDUAL_SUMMARY_SQL = f"""
SELECT count(residual) AS n, {sql.rounded("sum(residual)", 1, "n")} AS mean_residual,
       {sql.rounded("stddev_samp(residual)", 1)} AS std_residual, greatest(max(actual), max(pred)) AS max_value
FROM ({RESIDUALS_SQL})
"""


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals for bias and normality, per series and overall."""
    return normality.residual_normality(load(spark, data_dir, "forecasts"))


def forecast_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose residual is a z-score outlier within its series."""
    return errors.forecast_anomaly_alerts(load(spark, data_dir, "forecasts"))


FORECAST_ANOMALY_ALERTS_SQL = f"""
SELECT series, ds, actual, pred, residual,
       (residual - avg(residual) OVER w) / nullif(stddev_samp(residual) OVER w, 0) AS z,
       if(z > 0, 'surge', 'drop') AS direction
FROM ({RESIDUALS_SQL}) WINDOW w AS (PARTITION BY series) QUALIFY round(abs(z), 10) > 3
"""


def approx_residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate 90% residual interval per department, for use as forecast error margins."""
    return errors.approx_residual_intervals(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "series_params")
    )


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest MAE for each series: gradient boosting, random forest or ensemble."""
    return accuracy.best_model_per_series(load(spark, data_dir, "forecasts"))


BEST_MODEL_PER_SERIES_SQL = """
SELECT series, count(*) AS n_days, sum(abs(actual - pred_gb)) / n_days AS mae_gb,
       sum(abs(actual - pred_rf)) / n_days AS mae_rf,
       sum(abs(actual - (pred_gb + pred_rf) / 2)) / n_days AS mae_ensemble,
       CASE WHEN mae_rf <= least(mae_gb, mae_ensemble) THEN 'rf'
            WHEN mae_gb <= mae_ensemble THEN 'gb' ELSE 'ensemble' END AS best_model
FROM forecasts WHERE actual + pred_gb + pred_rf IS NOT NULL GROUP BY series
"""


def naive_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with the previous-day and previous-week naive baselines for each series."""
    return accuracy.naive_baseline_skill(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "daily_sales")
    )


NAIVE_BASELINE_SKILL_SQL = f"""
SELECT f.series, count(*) AS n_days, avg(abs(actual - pred_rf)) AS mae_model,
       avg(abs(actual - d.units)) AS mae_day_before, avg(abs(actual - w.units)) AS mae_week_before,
       mae_model / nullif(least(mae_day_before, mae_week_before), 0) AS relative_mae
FROM forecasts f
JOIN {sql.DEDUPLICATED_SALES} d ON d.series = f.series AND d.ds = f.ds - 1
JOIN {sql.DEDUPLICATED_SALES} w ON w.series = f.series AND w.ds = f.ds - 7
WHERE actual + pred_rf + d.units + w.units IS NOT NULL GROUP BY f.series
"""


def costliest_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per department by the value at risk from stockouts and excess stock."""
    return errors.costliest_forecast_misses(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "series_params")
    )


COSTLIEST_FORECAST_MISSES_SQL = f"""
WITH misses AS (
    SELECT department, series, sum(greatest(residual, 0))::BIGINT AS short_units,
           sum(greatest(-residual, 0))::BIGINT AS excess_units, (short_units + excess_units) * price AS miss_value
    FROM ({RESIDUALS_SQL}) JOIN series_params USING (series)
    WHERE residual IS NOT NULL AND department IS NOT NULL AND isfinite(price) GROUP BY department, series, price
)
SELECT department, (row_number() OVER (PARTITION BY department ORDER BY miss_value DESC, series))::INT AS rank,
       * EXCLUDE (department)
FROM misses QUALIFY rank <= 10
"""


def _load_scores_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = load(spark, data_dir, "model_scores")
    sales = load(spark, data_dir, "daily_sales")
    return accuracy.usable_scores(accuracy.with_actuals(scores, sales))
