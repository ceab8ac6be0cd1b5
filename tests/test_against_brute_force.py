"""Test iterative and approximate plans against NumPy and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from demandcast.operators import pairs, peers
from demandcast.plans import correlation, evaluation, forecasting, planning
from demandcast.plans.inputs import load_sales_panel
from demandcast.sources.catalog import load
from tests.helpers import assert_same_rows, day, run_sql, make_sales_df


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_distinct_rows(data_dir, table) -> pd.DataFrame:
    return run_sql(f"SELECT DISTINCT * FROM {table}", data_dir).to_pandas()


def iter_eligible_series(data_dir):
    """Yield the name, values and last date of each non-constant series with more than 35 observations."""
    sales = (
        read_distinct_rows(data_dir, "daily_sales")
        .dropna(subset="units")
        .sort_values("ds")
    )
    for name, rows in sales.groupby("series"):
        if len(rows) > 35 and rows["units"].nunique() > 1:
            yield name, rows["units"].to_numpy(float), rows["ds"].max()


def solve_yule_walker(values, order):
    centred = values - values.mean()
    covariances = np.array(
        [centred[k:] @ centred[: len(centred) - k] for k in range(order + 1)]
    )
    lags = np.arange(order)
    return np.linalg.solve(covariances[np.abs(lags[:, None] - lags)], covariances[1:])


def assert_near_quantiles(estimates, values, probabilities):
    values, n = np.sort(values), len(values)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank, max_rank = np.clip(
            [np.floor((p - 0.001) * n), np.ceil((p + 0.001) * n)], 1, n
        ).astype(int)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_peers_near_optimal(
    actual: pd.DataFrame, sales: pd.DataFrame, tolerance: float
):
    calendar = pd.date_range(sales["ds"].min(), sales["ds"].max()).date
    wide = (
        sales.pivot(index="ds", columns="series", values="units")
        .reindex(calendar)
        .fillna(0)
    )
    exact_corr = wide.loc[:, wide.nunique() > 1].corr()
    k = min(5, len(exact_corr) - 1)
    assert set(actual["series"]) == set(exact_corr.index)
    for name, rows in actual.sort_values("rank").groupby("series"):
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert len(set(rows["peer"]) - {name}) == k
        assert rows["corr"].is_monotonic_decreasing
        assert rows["corr"].tolist() == pytest.approx(
            exact_corr.loc[name, rows["peer"]].tolist(), abs=1e-9
        )
    optimal_mean_corr = np.mean(
        [exact_corr[name].drop(name).nlargest(k).mean() for name in exact_corr]
    )
    assert actual["corr"].mean() >= optimal_mean_corr - tolerance


def test_pacf(spark, data_dir):
    expected = []
    for name, values, _ in iter_eligible_series(data_dir):
        band = 1.96 / np.sqrt(len(values))
        pacf_values = [1.0] + [
            solve_yule_walker(values, order)[-1] for order in range(1, 36)
        ]
        expected += [
            (name, lag, p, band, bool(lag and abs(p) > band))
            for lag, p in enumerate(pacf_values)
        ]
    assert_same_rows(correlation.pacf(spark, data_dir), expected)


def test_autoregressive_forecast(spark, data_dir):
    expected = []
    for name, values, last_day in iter_eligible_series(data_dir):
        coefficients = solve_yule_walker(values, 7)
        history = list(values - values.mean())
        for horizon in range(1, 31):
            history.append(coefficients @ history[:-8:-1])
            expected.append(
                (
                    name,
                    horizon,
                    day(horizon, last_day),
                    max(history[-1] + values.mean(), 0),
                )
            )
    assert_same_rows(forecasting.autoregressive_forecast(spark, data_dir), expected)


def test_fit_calendar_factors(spark, data_dir):
    sales = read_distinct_rows(data_dir, "daily_sales").query("units >= 0")
    dates = pd.to_datetime(sales["ds"]).dt
    keys = {"series": sales["series"], "month": dates.month, "weekday": dates.weekday}
    factors = {kind: pd.Series(1.0, index=key.unique()) for kind, key in keys.items()}
    for kind in list(keys) * 10:
        factor_a, factor_b = (
            keys[other].map(factors[other]) for other in keys if other != kind
        )
        total_units, exposure = (
            amounts.groupby(keys[kind]).sum()
            for amounts in (sales["units"], factor_a * factor_b)
        )
        factors[kind] = (total_units / exposure).fillna(0)
    for kind in ("month", "weekday"):
        factors["series"] *= factors[kind].mean()
        factors[kind] /= factors[kind].mean()
    expected = [
        (kind, str(level), value)
        for kind in keys
        for level, value in factors[kind].items()
    ]
    assert_same_rows(planning.fit_calendar_factors(spark, data_dir), expected)


def test_tiling_large_family_preserves_pairwise_correlations(spark, awkward_dir):
    families = load(spark, awkward_dir, "series_params").select("family_id", "series")
    tiled = pairs.series_correlation(
        load_sales_panel(spark, awkward_dir), families, block_size=3
    )
    assert_same_rows(tiled, run_sql(correlation.SERIES_CORRELATION_SQL, awkward_dir))


def test_correlated_peers(spark, data_dir):
    actual = correlation.approx_correlated_peers(spark, data_dir).toArrow().to_pandas()
    assert_peers_near_optimal(
        actual, read_distinct_rows(data_dir, "daily_sales"), tolerance=0.02
    )


def test_peer_search_iterates_until_within_tolerance(spark):
    rng = np.random.default_rng(3)
    patterns = rng.integers(0, 100, size=(50, 60))
    units = {
        f"{n}": (patterns[n % 50] + rng.integers(0, 40, size=60)).tolist()
        for n in range(400)
    }
    units |= {f"look-alike {n}": units["0"] for n in range(200)}
    panel = make_sales_df(spark, units)
    actual = (
        peers.find_correlated_peers(panel, tolerance=0.01, block_size=8)
        .toArrow()
        .to_pandas()
    )
    assert_peers_near_optimal(actual, panel.toArrow().to_pandas(), tolerance=0.01)


def test_peer_search_meets_tolerance_on_random_noise(spark):
    noise = np.random.default_rng(4).integers(0, 100, size=(500, 60)).tolist()
    panel = make_sales_df(spark, {str(n): units for n, units in enumerate(noise)})
    actual = peers.find_correlated_peers(panel, block_size=32).toArrow().to_pandas()
    assert_peers_near_optimal(actual, panel.toArrow().to_pandas(), tolerance=0.02)


def test_peer_search_is_exact_with_zero_tolerance(spark, awkward_dir):
    actual = peers.find_correlated_peers(
        load_sales_panel(spark, awkward_dir), tolerance=0, block_size=4, n_pivots=6
    )
    assert_peers_near_optimal(
        actual.toArrow().to_pandas(),
        read_distinct_rows(awkward_dir, "daily_sales"),
        tolerance=1e-12,
    )


def test_single_non_constant_series_has_no_peers(spark):
    assert peers.find_correlated_peers(
        make_sales_df(spark, {"varies": [1, 2], "flat": [3, 3], "none": [0]})
    ).isEmpty()


def test_approx_residual_intervals(spark, data_dir):
    query = "SELECT department, actual - pred_rf AS residual FROM forecasts JOIN series_params USING (series)"
    residuals = dict(
        list(
            run_sql(query, data_dir)
            .to_pandas()
            .dropna()
            .groupby("department")["residual"]
        )
    )
    intervals = evaluation.approx_residual_intervals(spark, data_dir).collect()
    assert {row.department: row.n for row in intervals} == {
        name: len(group) for name, group in residuals.items()
    }
    for row in intervals:
        assert_near_quantiles(
            [row.q05, row.q50, row.q95], residuals[row.department], [0.05, 0.5, 0.95]
        )
