"""Demand correlation analysis: between series, with lagged demand, and with model features."""

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import autoregression, correlation, pairs, peers
from demandcast.operators.panel import filter_series
from demandcast.plans import sql
from demandcast.plans.inputs import compute_features, load_sales_panel
from demandcast.sources.catalog import load


def department_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily demand between departments."""
    return pairs.department_correlation(
        load_sales_panel(spark, data_dir), load(spark, data_dir, "series_params")
    )


DEPARTMENT_CORRELATION_SQL = f"""
WITH totals AS (
    SELECT department, ds, sum(units) AS units FROM {sql.DEDUPLICATED_SALES} JOIN series_params USING (series)
    WHERE units IS NOT NULL GROUP BY ALL
)
SELECT a.department AS department_a, b.department AS department_b, count(*) AS n_days,
       {sql.correlation("a.units", "b.units")} AS corr
FROM totals a JOIN totals b ON a.ds = b.ds AND a.department > b.department GROUP BY ALL
"""


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily demand between series in the same product family."""
    return pairs.family_correlation(
        load_sales_panel(spark, data_dir), load(spark, data_dir, "series_params")
    )


SERIES_CORRELATION_SQL = f"""
WITH sold AS (SELECT * FROM {sql.DEDUPLICATED_SALES} JOIN series_params USING (series) WHERE units IS NOT NULL)
SELECT a.family_id, a.series AS series_a, b.series AS series_b, count(*) AS n_days,
       {sql.correlation("a.units", "b.units")} AS corr
FROM sold a JOIN sold b ON a.family_id = b.family_id AND a.ds = b.ds AND a.series > b.series GROUP BY ALL
"""


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' approximate top five peers by demand correlation across the whole catalogue."""
    return peers.find_correlated_peers(load_sales_panel(spark, data_dir))


def lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of units at lags of 1, 7, 14 and 28 rows, pooled across all series."""
    return correlation.lag_correlation(load_sales_panel(spark, data_dir))


LAG_CORRELATION_SQL = "UNION ALL".join(f"""
    SELECT {lag} AS lag, count(*) AS n_pairs, {sql.rounded(sql.correlation("units", "earlier"), 3)} AS corr
    FROM (SELECT units, lag(units, {lag}) OVER (PARTITION BY series ORDER BY ds) AS earlier FROM {sql.DEDUPLICATED_SALES})
    WHERE units IS NOT NULL AND earlier IS NOT NULL
    """ for lag in (1, 7, 14, 28))


def pacf(spark: SparkSession, data_dir: str, series: str | None = None) -> DataFrame:
    """Compute the partial autocorrelation up to lag 35 for one or all series, to guide lag selection."""
    return autoregression.pacf(filter_series(load_sales_panel(spark, data_dir), series))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's absolute correlation with units sold."""
    return correlation.feature_correlation(*compute_features(spark, data_dir))


FEATURE_CORRELATION_SQL = f"""
WITH complete AS {sql.COMPLETE_FEATURES},
cells AS (
    UNPIVOT (SELECT units, {sql.FEATURE_COLUMNS}::DOUBLE FROM complete)
    ON COLUMNS(* EXCLUDE (units)) INTO NAME feature VALUE x
),
indicators AS (SELECT units, 'cat_' || unnest({sql.DEPARTMENTS}) AS feature, unnest(cat) AS x FROM complete),
inputs AS (
    SELECT column_name AS feature FROM (DESCRIBE SELECT {sql.FEATURE_COLUMNS} FROM {sql.COMPLETE_FEATURES})
    UNION ALL SELECT 'cat_' || unnest({sql.DEPARTMENTS})
)
SELECT feature, count(x) AS n_rows, abs({sql.correlation("x", "units")}) AS abs_corr
FROM inputs LEFT JOIN (FROM cells UNION ALL FROM indicators) USING (feature) GROUP BY feature
"""


def top_correlated_features(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the ``top`` features by absolute correlation with units sold."""
    return correlation.top_correlated_features(*compute_features(spark, data_dir), top)


TOP_CORRELATED_FEATURES_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(abs_corr, 9) DESC NULLS LAST, feature))::INT AS rank, feature, abs_corr
FROM ({FEATURE_CORRELATION_SQL}) QUALIFY rank <= 20
"""
