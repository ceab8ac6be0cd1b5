"""Exploratory analysis of the sales history: size, distributions, seasonality and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, to_date

from demandcast.jobs.sales import read_sales_panel
from demandcast.operators import ordering, panel, profile, seasonality, windows
from demandcast.operators.features import with_department
from demandcast.plans import sql
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources.catalog import load, table_path
from demandcast.sources.files import read_raw
from demandcast.sources.layout import PanelFilter

# Series shown when the caller does not specify one.
DEFAULT_SERIES = "Fones & Acessórios 0"

# Maps pivoted column names to department names.
DEPARTMENT_COLUMNS = {
    "audio_video": "Áudio & Vídeo",
    "bebes": "Bebês",
    "ferramentas": "Ferramentas",
    "livros_jogos": "Livros, Jogos",
    "mercearia": "Mercearia",
    "papelaria": "Papelaria",
    "pet_shop": "Pet.Shop",
    "cat_avulsos": "cat_avulsos",
}

_DEPARTMENT_MEANS = ", ".join(
    f"avg(units) FILTER (department = '{department}') AS {column}"
    for column, department in DEPARTMENT_COLUMNS.items()
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the raw sales table."""
    raw_sales = read_raw(spark, table_path(spark, data_dir, "daily_sales"))
    return profile.dataset_profile(raw_sales.withColumn("ds", to_date("ds")))


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE daily_sales))::INT AS n_columns,
       count(DISTINCT series) AS n_series, min(ds) AS first_ds, max(ds) AS last_ds
FROM daily_sales
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric raw sales column."""
    return profile.describe_columns(
        load(spark, data_dir, "daily_sales"), ["units", "avg_price", "revenue"]
    )


DESCRIBE_COLUMNS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM daily_sales) WHERE isfinite(x)
    """ for name in ("units", "avg_price", "revenue"))


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct series, numbered by sort order and by first appearance."""
    return profile.distinct_series(load(spark, data_dir, "daily_sales"))


DISTINCT_SERIES_SQL = """
SELECT series, min(ds) AS first_ds, row_number() OVER (ORDER BY series) AS sorted_no,
       row_number() OVER (ORDER BY min(ds), series) AS seen_no
FROM daily_sales GROUP BY series
"""


def preview_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten sales rows, ordered by date and series."""
    return panel.money_as_double(
        ordering.preview(load(spark, data_dir, "daily_sales"), 10)
    )


PREVIEW_SALES_SQL = f"""
SELECT (row_number() OVER (ORDER BY ds, series))::INT AS row_no, * REPLACE (revenue::DOUBLE AS revenue)
FROM {sql.DEDUPLICATED_SALES} QUALIFY row_no <= 10
"""


def filter_series(
    spark: SparkSession,
    data_dir: str,
    series: str | None = DEFAULT_SERIES,
    *,
    sales_path: str | None = None,
) -> DataFrame:
    """Return the full daily history of one series, or of all series if ``series`` is None.

    When ``sales_path`` points to bucketed sales, only the bucket containing the series is read.
    """
    series_filter = PanelFilter(series=None if series is None else [series])
    history = (
        read_sales_panel(spark, sales_path, series_filter)
        if sales_path
        else load_sales_panel(spark, data_dir)
    )
    return panel.money_as_double(panel.filter_series(history, series))


FILTER_SERIES_SQL = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM {sql.DEDUPLICATED_SALES} WHERE series = '{DEFAULT_SERIES}'
"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series: day count, mean, standard deviation and max of units, and revenue in millions."""
    return profile.series_summary(load_sales_panel(spark, data_dir))


SERIES_SUMMARY_SQL = f"""
SELECT series, count(*) AS n_days, {sql.rounded("sum(units)", 1, "count(units)")} AS mean_units,
       {sql.rounded("stddev_samp(units)", 1)} AS std_units, max(units) AS max_units,
       {sql.rounded(sql.rounded("coalesce(sum(revenue), 0)", 1), 2, "1000000")} AS revenue_millions
FROM {sql.DEDUPLICATED_SALES} GROUP BY series
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seven-day moving average of each series for trend charts."""
    return windows.moving_average(
        load_sales_panel(spark, data_dir).select("series", "ds", "units")
    )


MOVING_AVERAGE_SQL = f"""
SELECT series, ds, units, CASE WHEN count(units) OVER w = 7 THEN avg(units) OVER w END AS ma_7d
FROM {sql.DEDUPLICATED_SALES} WINDOW w AS (PARTITION BY series ORDER BY ds ROWS 6 PRECEDING)
"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily units by series and month of the year."""
    return seasonality.monthly_seasonality(load_sales_panel(spark, data_dir))


MONTHLY_SEASONALITY_SQL = f"""
SELECT series, month(ds)::INT AS month,
       string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month(ds)] AS month_label,
       avg(units) AS mean_units
FROM {sql.DEDUPLICATED_SALES} GROUP BY ALL
"""


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily units by series and day of the week."""
    return seasonality.weekday_seasonality(load_sales_panel(spark, data_dir))


WEEKDAY_SEASONALITY_SQL = f"""
SELECT series, (isodow(ds) - 1)::INT AS dow,
       string_split('Seg Ter Qua Qui Sex Sáb Dom', ' ')[isodow(ds)] AS dow_label, avg(units) AS mean_units
FROM {sql.DEDUPLICATED_SALES} GROUP BY ALL
"""


def event_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily November sales for all years, with Black Friday weekends flagged."""
    return panel.event_slice(load_sales_panel(spark, data_dir)).select(
        "series", "ds", "year", "units", "in_event"
    )


EVENT_SLICE_SQL = f"""
SELECT series, ds, year(ds)::INT AS year, units,
       ds BETWEEN '2022-11-25' AND '2022-11-27' OR ds BETWEEN '2023-11-24' AND '2023-11-26' AS in_event
FROM {sql.DEDUPLICATED_SALES} WHERE month(ds) = 11
"""


def pivot_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean units per series into one row per date and one column per department."""
    sales = with_department(
        load_sales_panel(spark, data_dir), load(spark, data_dir, "series_params")
    )
    return seasonality.pivot_series(sales, DEPARTMENT_COLUMNS, by="department")


PIVOT_DEPARTMENTS_SQL = f"""
SELECT ds, {_DEPARTMENT_MEANS} FROM {sql.DEDUPLICATED_SALES} LEFT JOIN series_params USING (series) GROUP BY ds
"""


def department_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily units per series by month and department to compare seasonality across departments."""
    sales = with_department(
        load_sales_panel(spark, data_dir), load(spark, data_dir, "series_params")
    )
    sales_with_month = sales.withColumn("month", month("ds"))
    return seasonality.pivot_series(
        sales_with_month, DEPARTMENT_COLUMNS, by="department", index="month"
    )


DEPARTMENT_SEASONALITY_SQL = f"""
SELECT month(ds)::INT AS month, {_DEPARTMENT_MEANS}
FROM {sql.DEDUPLICATED_SALES} LEFT JOIN series_params USING (series) GROUP BY ALL
"""


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retail holiday's uplift over the non-holiday baseline, by series and year."""
    return seasonality.holiday_uplift(load_sales_panel(spark, data_dir))


HOLIDAY_UPLIFT_SQL = f"""
WITH days AS (
    SELECT series, year(ds)::INT AS year, {sql.HOLIDAY} AS holiday, units FROM {sql.DEDUPLICATED_SALES} WHERE units IS NOT NULL
),
ordinary AS (SELECT series, year, avg(units) AS ordinary_mean FROM days WHERE holiday IS NULL GROUP BY ALL)
SELECT series, year, holiday, count(*) AS n_days, avg(units) AS holiday_mean, ordinary_mean,
       avg(units) / nullif(ordinary_mean, 0) AS uplift
FROM days LEFT JOIN ordinary USING (series, year)
WHERE holiday IS NOT NULL GROUP BY series, year, holiday, ordinary_mean
"""


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to identify the fastest growing and declining ones."""
    return seasonality.series_trend(load_sales_panel(spark, data_dir))


SERIES_TREND_SQL = f"""
SELECT series, count(*) AS n_days, avg(units) AS mean_units, regr_slope(units, ds - DATE '2022-01-01') AS slope,
       slope / nullif(mean_units, 0) AS daily_growth
FROM {sql.DEDUPLICATED_SALES} WHERE units IS NOT NULL GROUP BY series HAVING count(*) >= 2
"""
