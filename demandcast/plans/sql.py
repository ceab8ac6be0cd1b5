"""DuckDB SQL fragments shared by the plans' ``*_SQL`` statements."""

DEDUPLICATED_SALES = "(SELECT DISTINCT * FROM daily_sales)"

SOLD_LINES = """(
    SELECT DISTINCT line_id, sold_at::DATE AS ds, received_at, series, units, units * unit_price AS revenue
    FROM order_lines WHERE series IS NOT NULL AND units IS NOT NULL AND unit_price IS NOT NULL
)"""

LATEST_REVISIONS = """(
    SELECT *, count(*) OVER (PARTITION BY series, ds) AS n_revisions
    FROM (SELECT DISTINCT * FROM sales_revisions WHERE series IS NOT NULL AND ds IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY series, ds ORDER BY received_at DESC, revision_id DESC) = 1
)"""

VALID_RUNS = """(
    SELECT * FROM (SELECT run_id, finished_at, try_cast(run_json AS JSON) AS doc FROM model_runs)
    WHERE json_type(doc) = 'OBJECT'
)"""

STORED_SPLIT = """
    (doc ->> 'train_start')::DATE AS train_start, (doc ->> 'train_end')::DATE AS train_end,
    (doc ->> 'test_start')::DATE AS test_start, (doc ->> 'test_end')::DATE AS test_end,
    (doc ->> 'n_train')::BIGINT AS n_train, (doc ->> 'n_test')::BIGINT AS n_test
"""

DEPARTMENTS = """(
    SELECT coalesce(list(DISTINCT department ORDER BY department), []) FROM series_params
    WHERE department IS NOT NULL
)"""

HOLIDAY = """CASE
    WHEN month(ds) = 5 AND day(ds) BETWEEN 8 AND 14 THEN 'mothers_day'
    WHEN month(ds) = 6 AND day(ds) BETWEEN 8 AND 14 THEN 'lovers_day'
    WHEN month(ds) = 8 AND day(ds) BETWEEN 8 AND 14 THEN 'fathers_day'
    WHEN month(ds) = 11 AND day(ds) >= 20 THEN 'black_friday'
    WHEN month(ds) = 12 AND day(ds) >= 15 THEN 'christmas'
END"""

WEEK_START = "date_trunc('week', ds)::DATE"
ERROR_BAND = "CASE WHEN error_pct > 5 THEN 'over' WHEN error_pct < -5 THEN 'under' WHEN error_pct <= 5 THEN 'within' END"


def total(expr: str) -> str:
    """Return SQL for an integer sum that defaults to 0 when there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def rounded(expr: str, scale: int = 0, divisor: str = "1") -> str:
    """Return SQL for ``expr / divisor`` rounded half to even. Scaling first preserves exact ties for integer inputs."""
    return f"(round_even((({expr}) * {10**scale})::DOUBLE / nullif({divisor}, 0), 0) / {10**scale})"


def error_pct(actual: str, pred: str) -> str:
    """Return SQL for the signed percentage error of ``pred`` relative to ``actual``."""
    return rounded(f"100 * ({pred} - {actual})", 1, actual)


def clean_score(score: str) -> str:
    """Return SQL that clips negative scores to 0 and maps non-finite scores to null."""
    return f"CASE WHEN isfinite({score}) THEN greatest({score}, 0) END"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two non-null columns, which is null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def rolling(agg_func: str, expr: str, window_size: int) -> str:
    """Return SQL aggregating the preceding ``window_size`` rows of window ``w``; null if any value is missing."""
    frame = f"OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {window_size} THEN {agg_func}({expr}) {frame} END"


def stored_metrics(field: str) -> str:
    """Return SQL that extracts MAE, RMSE, MAPE and R2 from ``field`` of the run document ``doc``."""
    return ", ".join(
        f"((doc -> ({field})) ->> '{name}')::DOUBLE AS {name}"
        for name in ("mae", "rmse", "mape", "r2")
    )


def date_spine(start_date: str, end_date: str) -> str:
    """Return SQL that generates one row per date in an inclusive range."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


UNIT_HISTORY = ",\n".join(
    [
        *[f"lag(units, {k}) OVER w AS lag_{k}d" for k in (1, 7, 14, 21, 28, 35)],
        *[
            f"{rolling(agg_func, 'units', size)} AS roll_{name}_{size}d"
            for size in (7, 14, 28)
            for name, agg_func in (
                ("mean", "avg"),
                ("std", "stddev_samp"),
                ("max", "max"),
                ("min", "min"),
            )
        ],
        *[
            f"lag(units) OVER w - lag(units, {k + 1}) OVER w AS diff_{k}d"
            for k in (1, 7, 28)
        ],
        "row_number() OVER w - 1 AS trend_idx",
    ]
)
REVENUE_HISTORY = ",\n".join(
    f"{rolling('avg', 'revenue', size)} AS roll_revenue_{size}d" for size in (7, 28)
)


def features(sales: str) -> str:
    """Return the query that builds the feature table from a sales panel."""
    return f"""
    SELECT ds, series, units, avg_price, revenue::DOUBLE AS revenue,
           (isodow(ds) - 1)::INT AS dow, month(ds)::INT AS month, week(ds)::INT AS iso_week,
           day(ds)::INT AS dom, quarter(ds)::INT AS quarter, (isodow(ds) > 5)::INT AS is_weekend,
           sin(2 * pi() * month(ds) / 12) AS month_sin, cos(2 * pi() * month(ds) / 12) AS month_cos,
           sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
           ({HOLIDAY} IS NOT NULL)::INT AS is_holiday,
           {UNIT_HISTORY}, {REVENUE_HISTORY},
           [(name IS NOT DISTINCT FROM department)::INT FOR name IN departments] AS cat
    FROM (SELECT *, {DEPARTMENTS} AS departments FROM {sales}) LEFT JOIN series_params USING (series)
    WINDOW w AS (PARTITION BY series ORDER BY ds)
    """


COMPLETE_FEATURES = (
    f"(SELECT * FROM ({features(DEDUPLICATED_SALES)}) WHERE COLUMNS(*) IS NOT NULL)"
)
FEATURE_COLUMNS = "COLUMNS(* EXCLUDE (ds, series, units, avg_price, revenue, cat))"
