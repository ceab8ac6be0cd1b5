"""Dashboard reports for the random forest, which is the production model."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.jobs import dashboard as jobs
from demandcast.jobs.training import TrainingOutputs
from demandcast.operators import reports, residuals, runs
from demandcast.operators.panel import CUTOFF, money_as_double
from demandcast.plans import sql
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources.catalog import load
from demandcast.sources.workspace import resolve_output_dir

_BOTH_TOTALS = f"{sql.total('actual')} AS actual, {sql.total('pred_rf')} AS pred"
_WEEK_KEYS = """grouping(name) = 1 AS is_total, coalesce(name, 'Todas') AS series, week_start,
       strftime(week_start, '%d/%m/%Y') AS week_label"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's metrics and train/test split, plus total actual and forecast units.

    Series are only counted here. Their names grow with the catalogue, so ``series_selector`` returns them as rows.
    """
    return reports.overview(
        load(spark, data_dir, "forecasts"), load(spark, data_dir, "model_runs")
    )


OVERVIEW_SQL = f"""
WITH newest AS (SELECT * FROM {sql.VALID_RUNS} ORDER BY finished_at DESC, run_id DESC LIMIT 1),
totals AS (
    SELECT {sql.total("actual")} AS total_actual, {sql.total("pred_rf")} AS total_pred,
           count(DISTINCT series) AS n_series
    FROM forecasts
)
SELECT run_id, {sql.stored_metrics("'metrics_rf'")}, {sql.STORED_SPLIT}, totals.*
FROM totals POSITIONAL JOIN newest
"""


def series_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of series for the dashboard selector."""
    return reports.series_selector(load(spark, data_dir, "forecasts"))


SERIES_SELECTOR_SQL = """
SELECT series, row_number() OVER (ORDER BY series) AS position FROM (SELECT DISTINCT series FROM forecasts)
"""


def daily_actual_vs_forecast(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    """Return daily actual vs. forecast units, summed across all series unless ``series`` is given."""
    return reports.daily_actual_vs_forecast(load(spark, data_dir, "forecasts"), series)


DAILY_ACTUAL_VS_FORECAST_SQL = f"SELECT ds, {_BOTH_TOTALS} FROM forecasts GROUP BY ds"


def weekly_actual_vs_forecast(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    """Return weekly actual vs. forecast units, per series and across all series."""
    return reports.weekly_actual_vs_forecast(load(spark, data_dir, "forecasts"), series)


WEEKLY_ACTUAL_VS_FORECAST_SQL = f"""
SELECT {_WEEK_KEYS}, {_BOTH_TOTALS}
FROM (SELECT series AS name, {sql.WEEK_START} AS week_start, actual, pred_rf FROM forecasts)
GROUP BY week_start, ROLLUP (name)
"""


def series_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total actual and forecast units per series."""
    return reports.series_actual_vs_forecast(load(spark, data_dir, "forecasts"))


SERIES_ACTUAL_VS_FORECAST_SQL = (
    f"SELECT series, {_BOTH_TOTALS} FROM forecasts GROUP BY series"
)


def weekly_sales_history(
    spark: SparkSession, data_dir: str, series: str | None = None
) -> DataFrame:
    """Return weekly units and revenue over the full history, per series and across all series."""
    return reports.weekly_sales_history(load_sales_panel(spark, data_dir), series)


WEEKLY_SALES_HISTORY_SQL = f"""
SELECT {_WEEK_KEYS}, {sql.total("units")} AS units,
       {sql.rounded("coalesce(sum(revenue), 0)", 1, "1000")} AS revenue_thousands
FROM (SELECT series AS name, {sql.WEEK_START} AS week_start, units, revenue FROM {sql.DEDUPLICATED_SALES})
GROUP BY week_start, ROLLUP (name)
"""


def top_feature_report(
    spark: SparkSession, data_dir: str, *, top: int = 12
) -> DataFrame:
    """Return each run's ``top`` features by importance, with display labels and percentages."""
    return runs.top_feature_report(
        load(spark, data_dir, "model_runs"),
        load(spark, data_dir, "feature_labels"),
        top,
    )


TOP_FEATURE_REPORT_SQL = f"""
WITH lists AS (SELECT run_id, json_extract(doc, '$.top_features[*]')[:12] AS entries FROM {sql.VALID_RUNS}),
ranked AS (
    SELECT run_id, rank, entry ->> 'feature' AS feature, (entry ->> 'importance')::DOUBLE AS importance
    FROM (SELECT run_id, generate_subscripts(entries, 1)::INT AS rank, unnest(entries) AS entry FROM lists)
)
SELECT run_id, rank, feature, coalesce(label_text, feature) AS label_text,
       {sql.rounded("importance * 100", 2)} AS importance_pct
FROM ranked LEFT JOIN feature_labels USING (feature)
"""


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a histogram of forecast residuals with equal-width bins."""
    return residuals.residual_histogram(load(spark, data_dir, "forecasts"), bins)


RESIDUAL_HISTOGRAM_SQL = f"""
WITH errors AS (
    SELECT actual - pred_rf AS r, min(r) OVER () AS least, max(r) OVER () AS most,
           2 * least - (least = most)::INT AS low, 2 * most + (least = most)::INT - low AS span
    FROM forecasts WHERE actual - pred_rf IS NOT NULL
),
counts AS (SELECT least((2 * r - low) * 30 // span, 29) AS bin, count(*) AS n FROM errors GROUP BY ALL),
bins AS (SELECT *, unnest(range(30)) AS bin FROM (SELECT DISTINCT low, span FROM errors))
SELECT bin::INT AS bin, {sql.rounded("60 * low + (2 * bin + 1) * span", 1, "120")} AS center, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (bin)
"""


def attach_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its daily revenue, producing the detail rows for the scorecard."""
    return money_as_double(
        reports.attach_revenue(
            load(spark, data_dir, "forecasts"), load_sales_panel(spark, data_dir)
        )
    )


ATTACH_REVENUE_SQL = f"""
SELECT series, ds, actual, pred_gb, pred_rf, revenue::DOUBLE AS revenue
FROM forecasts LEFT JOIN (FROM {sql.DEDUPLICATED_SALES} WHERE ds >= DATE '2024-01-01') USING (series, ds)
"""


def series_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' forecast error, revenue and error band (whether the error is within 5%)."""
    return reports.series_scorecard(
        load(spark, data_dir, "forecasts"), load_sales_panel(spark, data_dir)
    )


SERIES_SCORECARD_SQL = f"""
SELECT series, {sql.total("actual")} AS actual_total, {sql.total("pred_rf")} AS pred_total,
       {sql.rounded("coalesce(sum(revenue) FILTER (ds >= DATE '2024-01-01'), 0)")}::BIGINT AS revenue,
       {sql.error_pct("actual_total", "pred_total")} AS error_pct, {sql.ERROR_BAND} AS band
FROM forecasts LEFT JOIN {sql.DEDUPLICATED_SALES} USING (series, ds) GROUP BY series
"""


def weekly_chart_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload of the weekly actual vs. forecast chart for each selector option."""
    return reports.weekly_chart_payloads(load(spark, data_dir, "forecasts"))


WEEKLY_CHART_PAYLOADS_SQL = f"""
SELECT is_total, series, json_object(
    'labels', list(week_label ORDER BY week_start),
    'real', list(actual ORDER BY week_start),
    'pred', list(pred ORDER BY week_start)
)::VARCHAR AS payload
FROM ({WEEKLY_ACTUAL_VS_FORECAST_SQL}) GROUP BY is_total, series
"""


def sales_history_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload of the weekly units and revenue chart for each selector option."""
    return reports.sales_history_payloads(load_sales_panel(spark, data_dir))


SALES_HISTORY_PAYLOADS_SQL = f"""
SELECT is_total, series, json_object(
    'labels', list(week_label ORDER BY week_start),
    'units', list(units ORDER BY week_start),
    'revenue_thousands', list(revenue_thousands + 0.0 ORDER BY week_start)
)::VARCHAR AS payload
FROM ({WEEKLY_SALES_HISTORY_SQL}) GROUP BY is_total, series
"""


def diagnostic_chart_payloads(
    spark: SparkSession, data_dir: str, *, top: int = 12, bins: int = 30
) -> DataFrame:
    """Build the JSON payloads for each run's feature importance chart and the residual histogram."""
    importances = top_feature_report(spark, data_dir, top=top)
    return reports.diagnostic_chart_payloads(
        importances, residual_histogram(spark, data_dir, bins=bins)
    )


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_path: str | None = None,
) -> DataFrame:
    """Publish the seven reports as JSON and return the row count and control total of each written report.

    If ``training_path`` is given, use that saved run instead of the forecasts and runs in ``data_dir``.
    """
    if training_path:
        outputs = TrainingOutputs(spark, training_path)
        forecasts = outputs.predictions()
        model_runs = outputs.as_model_runs()
        since = outputs.cutoff()
    else:
        forecasts = load(spark, data_dir, "forecasts")
        model_runs = load(spark, data_dir, "model_runs")
        since = CUTOFF
    panel = load_sales_panel(spark, data_dir)
    labels = load(spark, data_dir, "feature_labels")
    path = f"{resolve_output_dir(spark, output_dir, 'dashboard')}/dashboard"
    jobs.publish_reports(
        spark, jobs.dashboard_reports(panel, forecasts, model_runs, labels, since), path
    )
    return jobs.control_totals(jobs.read_reports(spark, path))


PUBLISH_DASHBOARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, count(*) AS n_rows, {sql.total(column)} AS control_total FROM ({statement})"
    for report, column, statement in (
        ("overview", "total_actual", OVERVIEW_SQL),
        ("weekly_actual_vs_forecast", "actual", WEEKLY_ACTUAL_VS_FORECAST_SQL),
        ("series_actual_vs_forecast", "pred", SERIES_ACTUAL_VS_FORECAST_SQL),
        ("weekly_sales_history", "units", WEEKLY_SALES_HISTORY_SQL),
        ("top_feature_report", "rank", TOP_FEATURE_REPORT_SQL),
        ("residual_histogram", "n", RESIDUAL_HISTOGRAM_SQL),
        ("series_scorecard", "actual_total", SERIES_SCORECARD_SQL),
    )
)
