"""Train, validate and run the forecasting models.

Plans that accept ``features_path`` read the feature table from that path, or build it from the data directory if
the path is omitted. ``cutoff`` is the first date excluded from training.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, map_from_arrays

from demandcast.concurrency import run_concurrently
from demandcast.functions.metrics import METRICS
from demandcast.jobs import (
    backtest,
    end_to_end,
    feeds,
    rescoring,
    retraining,
    scoring,
    training,
)
from demandcast.jobs.features import (
    read_features,
    read_split,
    refresh_features,
    with_departments,
)
from demandcast.models import (
    demand,
    forecaster,
    importance,
    lead_time,
    per_series,
    rollout,
)
from demandcast.models.journal import FitJournal
from demandcast.models.trees import (
    PRODUCTION_BOOSTING,
    PRODUCTION_FOREST,
    BoostingSettings,
    ForestSettings,
)
from demandcast.operators import autoregression
from demandcast.operators.features import (
    STANDARD_FEATURES,
    FeatureSpec,
    build_features,
    filter_complete_rows,
)
from demandcast.operators.panel import CUTOFF, temporal_split
from demandcast.operators.partitioning import repartition_by_keys
from demandcast.plans import sql
from demandcast.plans.inputs import (
    ensure_partitioned_features,
    load_sales_panel,
    materialize_features,
)
from demandcast.sources.catalog import load
from demandcast.sources.outputs import is_published, publish_table, read_published
from demandcast.sources.workspace import resolve_output_dir


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    boosting: BoostingSettings = PRODUCTION_BOOSTING,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Train both models on a temporal split, save them with the run metadata, and return their predictions."""
    folder = resolve_output_dir(spark, output_dir, "training")
    features, spec = _load_or_build_features(spark, data_dir, folder, features_path)
    return training.train_and_evaluate(
        features, spec, f"{folder}/training", cutoff, boosting, forest
    ).predictions()


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    boosting: BoostingSettings = PRODUCTION_BOOSTING,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Build features, train and publish the dashboard in one restartable run, and return the overview report."""
    folder = resolve_output_dir(spark, output_dir, "end-to-end")
    reports = end_to_end.forecast_end_to_end(
        spark, data_dir, folder, cutoff, boosting, forest
    )
    split_columns = (
        "train_start",
        "train_end",
        "n_train",
        "test_start",
        "test_end",
        "n_test",
    )
    return reports["overview"].select(
        *split_columns, "n_series", "total_actual", "total_pred", *METRICS
    )


def boosted_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    boosting: BoostingSettings = PRODUCTION_BOOSTING,
) -> DataFrame:
    """Fit and save the gradient boosting model, and rank all features by importance."""
    folder = resolve_output_dir(spark, output_dir, "importance")
    train, _, spec = _load_train_test_split(
        spark, data_dir, folder, features_path, cutoff
    )
    demand.save_model(
        spark, demand.fit_demand_model(train, spec, boosting), f"{folder}/model"
    )
    return demand.feature_importance(spark, f"{folder}/model")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    model_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Score the test set with a saved model and return the predictions in ``score_loaded``.

    If ``model_path`` is omitted, a random forest is fitted and saved first, and ``score_fitted`` holds the
    predictions of the original in-memory model.
    """
    folder = resolve_output_dir(spark, output_dir, "saved-model")
    train, test, spec = _load_train_test_split(
        spark, data_dir, folder, features_path, cutoff
    )
    scored = filter_complete_rows(test, spec)
    if model_path is None:
        model_path = f"{folder}/model"
        fitted_model = demand.fit_demand_model(train, spec, forest)
        demand.save_model(spark, fitted_model, model_path)
        scored = demand.predict(fitted_model, scored, "score_fitted")
    scored = demand.predict(
        demand.load_model(spark, model_path, spec), scored, "score_loaded"
    )
    return scored.select(
        "series", "ds", col("units").alias("actual"), scored.colRegex("`score_.*`")
    )


def rescore_revised_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    model_path: str | None = None,
    buckets: int | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Propagate sales revisions to the stored features and scores, rescoring only the affected days.

    Returns every day from the cutoff onward, with its current ``pred`` and its ``first_pred`` from before any
    revision. Artifacts missing from the output directory are created first: the features, the scores and, if
    ``model_path`` is omitted, the random forest.
    """
    folder = resolve_output_dir(spark, output_dir, "rescoring")
    features_path = ensure_partitioned_features(spark, data_dir, folder, buckets)
    scores_path = f"{folder}/current_scores"
    if not model_path and not demand.has_model(spark, f"{folder}/model"):
        train, _, spec = read_split(spark, features_path, cutoff)
        fitted_model = demand.fit_demand_model(
            train, spec, forest, FitJournal.of_output(spark, folder)
        )
        demand.save_model(spark, fitted_model, f"{folder}/model")
    paths = model_path or f"{folder}/model", features_path, scores_path
    if not is_published(spark, scores_path):
        rescoring.refresh_scores(spark, *paths, cutoff)
    refresh_features(
        load(spark, data_dir, "sales_revisions"),
        load(spark, data_dir, "series_params"),
        features_path,
    )
    rescoring.refresh_scores(spark, *paths, cutoff)
    return read_published(spark, scores_path).drop("digest")


def resumable_forest_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Fit and save the random forest one sub-forest at a time, and report the test error as each is added.

    Rerunning with the same ``output_dir``, after a failure or with more trees, fits only the missing sub-forests
    and flags the others as ``resumed``.
    """
    folder = resolve_output_dir(spark, output_dir, "forest")
    train, test, spec = _load_train_test_split(
        spark, data_dir, folder, features_path, cutoff
    )
    journal = FitJournal.of_output(spark, folder)
    model = demand.fit_demand_model(train, spec, forest, journal)
    demand.save_model(spark, model, f"{folder}/model")
    resumed_flags = lit(
        [subforest.uid in journal.resumed for subforest in model.trees.members]
    )
    return demand.error_by_size(model, test).withColumn(
        "resumed", element_at(resumed_flags, col("grove"))
    )


def forest_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    model_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Rank all features by permutation importance on the test set.

    ``model_path`` may also point to a gradient boosting model. If it is omitted, a random forest is fitted first.
    """
    folder = resolve_output_dir(spark, output_dir, "permutation-importance")
    train, test, spec = _load_train_test_split(
        spark, data_dir, folder, features_path, cutoff
    )
    return importance.permutation_importance(
        _load_or_fit_model(train, spec, folder, model_path, forest), test
    )


def feature_family_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    model_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Rank feature families, such as lags or weekday, by grouped permutation importance.

    This shows which families are worth computing. If ``model_path`` is omitted, a random forest is fitted first.
    """
    folder = resolve_output_dir(spark, output_dir, "family-importance")
    train, test, spec = _load_train_test_split(
        spark, data_dir, folder, features_path, cutoff
    )
    model = _load_or_fit_model(train, spec, folder, model_path, forest)
    families = importance.input_families(spec)
    ranked = importance.permutation_importance(
        model, test, groups=families
    ).withColumnRenamed("feature", "family")
    features_by_family = map_from_arrays(
        lit(list(families)), lit(list(families.values()))
    )
    return ranked.withColumn("inputs", features_by_family[col("family")])


def forecast_from_delivered_sales(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    forecaster_path: str | None = None,
    model_path: str | None = None,
    sales_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Score raw sales from the cutoff onward, plus each series' next day, with a saved, self-contained forecaster.

    If ``forecaster_path`` is omitted, a forecaster is saved first, using the model at ``model_path`` or else a random
    forest fitted on the daily sales in ``data_dir``. If ``sales_path`` is omitted, the job uses the sales with
    corrections from feed files and revisions applied. ``data_dir`` is optional when both ``forecaster_path`` and
    ``sales_path`` are given.
    """
    if not data_dir and not (forecaster_path and sales_path):
        raise ValueError(
            "without a data folder, both a forecaster and sales are needed"
        )
    folder = resolve_output_dir(spark, output_dir, "forecaster")
    setup_tasks = []
    if not forecaster_path:
        forecaster_path = f"{folder}/forecaster"
        setup_tasks.append(
            partial(
                _save_forecaster, spark, data_dir, folder, model_path, forest, cutoff
            )
        )
    if not sales_path:
        sales_path = f"{folder}/reported/daily"
        setup_tasks.append(
            partial(feeds.store_reported_sales, spark, data_dir, f"{folder}/reported")
        )
    run_concurrently(spark, setup_tasks, at_once=2)
    return scoring.score_sales(
        spark, forecaster_path, sales_path, f"{folder}/scores", cutoff
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Refit the random forest at the start of each test month and return one-day-ahead forecasts for that month."""
    folder = resolve_output_dir(spark, output_dir, "backtest")
    features, spec = _load_or_build_features(spark, data_dir, folder, features_path)
    predictions, _ = backtest.walk_forward_backtest(
        features, spec, folder, cutoff, forest
    )
    return predictions


def incremental_monthly_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime.date = CUTOFF,
    features_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Update the production random forest for each completed month and return the full run history."""
    folder = resolve_output_dir(spark, output_dir, "retraining")
    features, spec = _load_or_build_features(spark, data_dir, folder, features_path)
    return retraining.retrain_monthly(features, spec, folder, cutoff, forest).read()


def quarter_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
    model_path: str | None = None,
    forest: ForestSettings = PRODUCTION_FOREST,
) -> DataFrame:
    """Recursively forecast 90 days past the end of the history, rebuilding features from earlier predictions.

    If ``model_path`` is omitted, a random forest is first fitted on the full history. Series that are discontinued
    or have insufficient history are flagged in ``status``.
    """
    folder = resolve_output_dir(spark, output_dir, "quarter-ahead")
    features, spec = _load_or_build_features(spark, data_dir, folder, features_path)
    if model_path is None:
        model_path = f"{folder}/model"
        demand.save_model(
            spark, demand.fit_demand_model(features, spec, forest), model_path
        )
    forecasts = rollout.roll_forward(
        features, demand.load_model(spark, model_path, spec)
    )
    return publish_table(forecasts, f"{folder}/forecasts")


def multi_horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origin: datetime.date = lead_time.ORIGIN,
) -> DataFrame:
    """Publish forecasts 7 to 30 days ahead for each active series, covering the replenishment lead time."""
    panel = load_sales_panel(spark, data_dir)
    series_params = load(spark, data_dir, "series_params")
    forecasts = lead_time.multi_horizon_forecast(panel, series_params, origin)
    return publish_table(
        forecasts, f"{resolve_output_dir(spark, output_dir, 'lead-time')}/forecasts"
    )


def per_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model for each series and score it on that series' test set."""
    features = build_features(
        repartition_by_keys(load_sales_panel(spark, data_dir)), STANDARD_FEATURES
    )
    return per_series.per_series_forecasts(features, STANDARD_FEATURES)


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(7) model to each series and recursively forecast 30 days ahead."""
    return autoregression.autoregressive_forecast(load_sales_panel(spark, data_dir))


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days with a recursive seven-day moving average, as a fallback when no model is available."""
    return autoregression.recursive_baseline_forecast(load_sales_panel(spark, data_dir))


RECURSIVE_BASELINE_FORECAST_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT series, 0 AS horizon, max(ds) AS ds, list(units::DOUBLE ORDER BY ds)[-7:] AS latest
    FROM {sql.DEDUPLICATED_SALES} WHERE units IS NOT NULL GROUP BY series HAVING count(*) >= 7
    UNION ALL
    SELECT series, horizon + 1, ds + 1, list_append(latest[2:], greatest(list_avg(latest), 0))
    FROM steps WHERE horizon < 30
)
SELECT series, horizon, ds, latest[7] AS forecast FROM steps WHERE horizon > 0
"""


def _load_or_fit_model(
    train: DataFrame,
    spec: FeatureSpec,
    folder: str,
    model_path: str | None,
    forest: ForestSettings,
) -> demand.DemandModel:
    if model_path:
        return demand.load_model(train.sparkSession, model_path, spec)
    return demand.fit_demand_model(
        train, spec, forest, FitJournal.of_output(train.sparkSession, folder)
    )


def _load_or_build_features(
    spark: SparkSession, data_dir: str, folder: str, path: str | None
) -> tuple[DataFrame, FeatureSpec]:
    return (
        read_features(spark, path)
        if path
        else materialize_features(spark, data_dir, folder)
    )


def _load_train_test_split(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    path: str | None,
    cutoff: datetime.date,
) -> tuple[DataFrame, DataFrame, FeatureSpec]:
    if path:
        return read_split(spark, path, cutoff)
    features, spec = materialize_features(spark, data_dir, folder)
    return *temporal_split(features, cutoff), spec


def _save_forecaster(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    model_path: str | None,
    forest: ForestSettings,
    cutoff: datetime.date,
) -> None:
    series_params = load(spark, data_dir, "series_params")
    if model_path:
        pipeline_model = forecaster.as_forecaster(
            demand.load_model(spark, model_path), series_params
        )
    else:
        spec = with_departments(series_params)
        journal = FitJournal.of_output(spark, folder)
        pipeline = forecaster.forecasting_pipeline(
            series_params, spec, forest, cutoff, journal.folder
        )
        pipeline_model = pipeline.fit(load(spark, data_dir, "daily_sales"))
    forecaster.save_forecaster(spark, pipeline_model, f"{folder}/forecaster")
