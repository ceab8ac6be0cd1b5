"""Query plans for ingesting, validating, upserting, reshaping and exporting sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandcast.jobs import sales as jobs
from demandcast.operators import orders, panel, profile
from demandcast.operators.windows import rolling_mean
from demandcast.plans import sql
from demandcast.plans.inputs import resolve_sales_layout, load_sales_panel
from demandcast.sources.catalog import load
from demandcast.sources.outputs import publish_table
from demandcast.sources.schemas import SALES
from demandcast.sources.workspace import materialize, resolve_output_dir


def ingest_sales_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines and return each with its parsed values or reject reason."""
    output_path = resolve_output_dir(spark, output_dir, "ingest")
    accepted, rejected = jobs.ingest_sales_files(
        load(spark, data_dir, "sales_file_lines"), output_path
    )
    return panel.money_as_double(
        panel.union_panels(accepted.read(), rejected.read().drop("line_text"))
    )


INGEST_SALES_FILES_SQL = r"""
WITH pattern AS (SELECT array_to_string(['("(?:[^"]|"")*"|[^",]*)' FOR i IN range(5)], ',') AS five_fields),
split AS (
    SELECT *, regexp_full_match(line_text, five_fields) AS has_shape,
           [regexp_extract(line_text, '^' || five_fields || '$', 1),
            regexp_extract(line_text, '^' || five_fields || '$', 2),
            regexp_extract(line_text, '^' || five_fields || '$', 3),
            regexp_extract(line_text, '^' || five_fields || '$', 4),
            regexp_extract(line_text, '^' || five_fields || '$', 5)] AS raw
    FROM (SELECT *, (FROM pattern) AS five_fields FROM sales_file_lines WHERE line_no <> 1 AND line_text <> '')
),
fields AS (SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS f FROM split),
judged AS (
    SELECT *, CASE
        WHEN NOT has_shape THEN 'shape'
        WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR f[1] LIKE '0000%'
             OR try_cast(f[1] AS DATE) IS NULL THEN 'date'
        WHEN f[2] = '' THEN 'series'
        WHEN NOT (regexp_full_match(f[3], '(-?\d{1,15})?')
                  AND regexp_full_match(f[4], '(-?\d{1,15}(\.\d\d?)?)?')
                  AND regexp_full_match(f[5], '(-?\d{1,15}(\.\d\d?)?)?')) THEN 'number'
    END AS reject_reason, if(reject_reason IS NULL, f, NULL) AS v
    FROM fields
)
SELECT file_name, line_no, v[1]::DATE AS ds, v[2] AS series, try_cast(v[3] AS BIGINT) AS units,
       try_cast(v[4] AS DOUBLE) AS avg_price, try_cast(v[5] AS DOUBLE) AS revenue, reject_reason
FROM judged
"""


def validate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each series has exactly one complete row per day, as lag features require, and report any issues."""
    return profile.validate_daily_sales(load(spark, data_dir, "daily_sales"))


VALIDATE_DAILY_SALES_SQL = """
WITH days AS (
    SELECT *, coalesce(ds - lag(ds) OVER (PARTITION BY series ORDER BY ds) - 1, 0) AS gap,
           units IS NULL OR revenue IS NULL OR NOT coalesce(isfinite(avg_price), false) AS incomplete
    FROM (SELECT *, count(*) AS copies FROM daily_sales GROUP BY ALL)
)
SELECT series, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_days,
       (sum(copies) - count(*))::BIGINT AS n_repeats, max(ds) - min(ds) + 1 - count(*) AS n_missing,
       max(gap) AS longest_gap, count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (units < 1) AS n_below_one,
       count(*) FILTER (NOT incomplete AND abs(revenue - units * avg_price) > 0.005) AS n_mismatched,
       n_repeats + n_missing + n_incomplete = 0 AS is_dense
FROM days GROUP BY series
"""


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into a stored copy of daily sales and return each row with its merge outcome."""
    output_path = resolve_output_dir(spark, output_dir, "revised-sales")
    sales = jobs.upsert_daily_sales(
        load_sales_panel(spark, data_dir),
        load(spark, data_dir, "sales_revisions"),
        output_path,
    )
    return panel.money_as_double(
        sales.read().select(*SALES.names, "revision_id", "outcome")
    )


UPSERT_DAILY_SALES_SQL = f"""
SELECT ds, series, r.units, r.avg_price, r.revenue::DOUBLE AS revenue, revision_id,
       if(s.ds IS NULL, 'inserted', 'updated') AS outcome
FROM {sql.LATEST_REVISIONS} r LEFT JOIN {sql.DEDUPLICATED_SALES} s USING (series, ds)
UNION ALL
SELECT ds, series, units, avg_price, revenue::DOUBLE, NULL, 'kept'
FROM {sql.DEDUPLICATED_SALES} ANTI JOIN sales_revisions USING (series, ds)
"""


def roll_up_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate order lines into daily sales per series and store them for the feature job."""
    output_path = resolve_output_dir(spark, output_dir, "order-days")
    daily_df, _ = jobs.roll_up_order_lines(
        load(spark, data_dir, "order_lines"), output_path
    )
    return panel.money_as_double(daily_df)


ROLL_UP_ORDER_LINES_SQL = f"""
SELECT ds, series, sum(units)::BIGINT AS units, sum(revenue)::DOUBLE / nullif(sum(units), 0) AS avg_price,
       sum(revenue)::DOUBLE AS revenue, count(*) AS n_lines
FROM {sql.SOLD_LINES} GROUP BY ds, series
"""


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and day over the full date range, filling missing days with zero sales."""
    start_date, end_date = panel.column_bounds(load(spark, data_dir, "daily_sales"))
    filled_df = panel.calendar_spine(
        load_sales_panel(spark, data_dir), start_date, end_date, panel.ZERO_SALES_FILL
    )
    return panel.money_as_double(filled_df)


CALENDAR_SPINE_SQL = f"""
WITH spine AS (
    SELECT series, {sql.date_spine("(SELECT min(ds) FROM daily_sales)", "(SELECT max(ds) FROM daily_sales)")} AS ds
    FROM (SELECT DISTINCT series FROM daily_sales)
)
SELECT ds, series, if(s.ds IS NULL, 0, units) AS units, avg_price,
       if(s.ds IS NULL, 0, revenue)::DOUBLE AS revenue, s.ds IS NULL AS is_filled
FROM spine LEFT JOIN {sql.DEDUPLICATED_SALES} s USING (series, ds)
"""


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union daily sales from the 'reported' and 'direct' channels without aggregating across them."""
    reported_df = load_sales_panel(spark, data_dir).select(
        lit("reported").alias("channel"), "*"
    )
    direct_df = orders.roll_up_order_lines(
        load(spark, data_dir, "order_lines")
    ).withColumn("channel", lit("direct"))
    return panel.money_as_double(panel.union_panels(reported_df, direct_df))


UNION_PANELS_SQL = f"""
SELECT 'reported' AS channel, * REPLACE (revenue::DOUBLE AS revenue) FROM {sql.DEDUPLICATED_SALES}
UNION ALL BY NAME
SELECT 'direct' AS channel, * FROM ({ROLL_UP_ORDER_LINES_SQL})
"""


def export_sorted_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales as CSV sorted by date and series, then read them back with row numbers in file order."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/export"
    jobs.export_sorted_sales(load_sales_panel(spark, data_dir), path)
    return panel.money_as_double(jobs.read_export(spark, path))


EXPORT_SORTED_SALES_SQL = f"""
SELECT row_number() OVER (ORDER BY ds, series) AS row_no, * REPLACE (revenue::DOUBLE AS revenue) FROM {sql.DEDUPLICATED_SALES}
"""


def export_partitioned_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Export sales as Parquet partitioned by month and series bucket, so any reader can prune by date or series."""
    path = f"{resolve_output_dir(spark, output_dir, 'export')}/partitioned"
    layout = resolve_sales_layout(spark, data_dir, buckets)
    return panel.money_as_double(
        publish_table(load_sales_panel(spark, data_dir), path, SALES, layout=layout)
    )


EXPORT_PARTITIONED_SALES_SQL = (
    f"SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM {sql.DEDUPLICATED_SALES}"
)


def shipment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled shipment panel per brand and product type, with a 7-day rolling mean as baseline forecast."""
    keys = ["brand", "product_type"]
    # The date range is derived from the joined rows. Materialize the daily totals to avoid running the join twice.
    shipments_df = materialize(
        orders.shipment_days(
            load(spark, data_dir, "lineitem"), load(spark, data_dir, "part")
        )
    )
    filled_df = panel.calendar_spine(
        shipments_df, *panel.column_bounds(shipments_df), panel.ZERO_SALES_FILL, keys
    )
    return rolling_mean(filled_df.select(*keys, "ds", "units", "revenue"), [7], keys)


SHIPMENT_PANEL_SQL = f"""
WITH shipped AS (
    SELECT p_brand AS brand, p_type AS product_type, l_shipdate::DATE AS ds,
           sum(l_quantity) FILTER (isfinite(l_quantity)) AS units,
           sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_shipdate IS NOT NULL AND p_brand IS NOT NULL AND p_type IS NOT NULL GROUP BY ALL
),
spine AS (
    SELECT *, {sql.date_spine("(SELECT min(ds) FROM shipped)", "(SELECT max(ds) FROM shipped)")} AS ds
    FROM (SELECT DISTINCT brand, product_type FROM shipped)
),
filled AS (
    SELECT brand, product_type, ds, coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue
    FROM spine LEFT JOIN shipped USING (brand, product_type, ds)
)
SELECT *, {sql.rolling("avg", "units", 7)} AS roll_mean_7d
FROM filled WINDOW w AS (PARTITION BY brand, product_type ORDER BY ds)
"""
