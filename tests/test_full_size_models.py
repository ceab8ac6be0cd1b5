"""Test production model settings on the holdout set. Each test takes minutes; run with ``pytest -m full_size``."""

import numpy as np
import pytest

from demandcast.operators.panel import CUTOFF
from demandcast.plans import forecasting, sql
from tests.helpers import run_sql

pytestmark = pytest.mark.full_size


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def complete(data_dir):
    return run_sql(
        f"SELECT series, ds, units, roll_mean_28d FROM {sql.COMPLETE_FEATURES}",
        data_dir,
    ).to_pandas()


@pytest.fixture(scope="module")
def held_out(complete):
    return complete[complete.ds >= CUTOFF]


@pytest.fixture
def run(spark, data_dir):
    return lambda plan: plan(spark, data_dir).toArrow().to_pandas()


def mae(actual, pred) -> float:
    return np.abs(actual - pred).mean()


def assert_beats_the_rolling_mean(predictions, pred_col, held_out):
    assert predictions.notna().all(axis=None)
    expected = sorted(zip(held_out.series, held_out.ds, held_out.units))
    assert (
        sorted(zip(predictions.series, predictions.ds, predictions.actual)) == expected
    )
    assert mae(predictions.actual, predictions[pred_col]) < 0.6 * mae(
        held_out.units, held_out.roll_mean_28d
    )


def test_train_and_evaluate(run, complete, held_out):
    result = run(forecasting.train_and_evaluate)
    assert_beats_the_rolling_mean(result, "pred_rf", held_out)
    mean_baseline_mae = mae(held_out.units, complete[complete.ds < CUTOFF].units.mean())
    assert (
        max(
            mae(result.actual, result.pred_gb), mae(result.actual, result.pred_ensemble)
        )
        < 0.5 * mean_baseline_mae
    )
    assert (
        result.pred_ensemble - (result.pred_gb + result.pred_rf) / 2
    ).abs().max() <= 1


def test_forecast_end_to_end(run, complete, held_out):
    (overview,) = run(forecasting.forecast_end_to_end).itertuples()
    assert (overview.n_train + overview.n_test, overview.n_test) == (
        len(complete),
        len(held_out),
    )
    assert (overview.total_actual, overview.n_series) == (
        held_out.units.sum(),
        held_out.series.nunique(),
    )
    assert (
        overview.mae < 0.6 * mae(held_out.units, held_out.roll_mean_28d)
        and overview.r2 > 0.8
    )


def test_boosted_feature_importance(run):
    result = run(forecasting.boosted_feature_importance)
    assert result.importance.sum() == pytest.approx(1) and result.importance.min() >= 0
    assert result[result.feature.str.match("lag|roll|diff")].importance.sum() > 0.5


def test_forest_permutation_importance(run, held_out):
    result = (
        run(forecasting.forest_permutation_importance)
        .set_index("feature")
        .sort_values("rank")
    )
    assert set(result.n_test) == {len(held_out)} and result.base_mae.max() < mae(
        held_out.units, held_out.roll_mean_28d
    )
    assert (
        result.index[0].startswith(("lag", "roll"))
        and result.importance.iloc[0] > 0.3 * result.base_mae.max()
    )
    assert result.importance[["dow", "dow_sin", "dow_cos", "is_weekend"]].sum() > 0


def test_forecast_from_delivered_sales(run):
    result = run(forecasting.forecast_from_delivered_sales)
    observed = result.dropna()
    assert (
        result.is_next.sum() == result.series.nunique()
        and result.actual[result.is_next].isna().all()
    )
    assert mae(observed.actual, observed.pred) < mae(
        observed.actual, observed.roll_mean_28d
    )


@pytest.mark.parametrize(
    ("plan", "pred"),
    [
        (forecasting.score_with_saved_model, "score_loaded"),
        (forecasting.walk_forward_backtest, "pred"),
    ],
)
def test_random_forest_outperforms_rolling_mean_baseline(run, held_out, plan, pred):
    assert_beats_the_rolling_mean(run(plan), pred, held_out)
