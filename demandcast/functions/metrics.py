"""Forecast error metrics. The aggregates work with any ``groupBy`` and skip rows with a null actual or prediction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when

from demandcast.functions.columns import ColumnOrName, sum_columns, as_column
from demandcast.functions.numeric import round_even, round_ratio
from demandcast.functions.statistics import is_non_constant

METRICS = ("mae", "rmse", "mape", "r2")
TOLERANCE_PCT = 5


def residual(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    """Return actual minus forecast, which is positive when the forecast is too low."""
    return as_column(actual) - as_column(pred)


def mae(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    """Aggregate: mean absolute error."""
    return avg(F.abs(residual(actual, pred)))


def rmse(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    """Aggregate: root mean squared error."""
    return sqrt(_mse(actual, pred))


def mape(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    """Aggregate: mean absolute percentage error, excluding rows where the actual is 0."""
    return 100 * avg(F.abs(try_divide(residual(actual, pred), actual)))


def r2(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    """Aggregate: R-squared. Negative if worse than predicting the mean, and null if the actuals are constant."""
    scored_actual = when(as_column(pred).isNotNull(), as_column(actual))
    return when(
        is_non_constant(scored_actual),
        1 - try_divide(_mse(actual, pred), var_pop(scored_actual)),
    )


def rounded_metrics(actual: ColumnOrName, pred: ColumnOrName) -> list[Column]:
    """Return the four ``METRICS`` aggregates rounded for reporting: R-squared to four decimals, the others to two."""
    return [
        round_even(mae(actual, pred), 2).alias("mae"),
        round_even(rmse(actual, pred), 2).alias("rmse"),
        round_even(mape(actual, pred), 2).alias("mape"),
        round_even(r2(actual, pred), 4).alias("r2"),
    ]


def ensemble_mean(*scores: ColumnOrName) -> Column:
    """Return the unweighted mean of the model scores, or null if any is null. Pass unrounded scores."""
    return sum_columns(as_column(score) for score in scores) / len(scores)


def error_pct(actual_total: ColumnOrName, pred_total: ColumnOrName) -> Column:
    """Return the percentage error of a forecast total to one decimal place. Positive means over-forecast."""
    error = as_column(pred_total).cast("decimal(19,0)") - as_column(actual_total)
    return round_ratio(error * 100, as_column(actual_total), 1)


def error_band(
    pct: ColumnOrName = "error_pct", tolerance: float = TOLERANCE_PCT
) -> Column:
    """Classify a percentage error as 'over', 'under' or 'within' the inclusive tolerance. Nulls are preserved."""
    pct = as_column(pct)
    return (
        when(pct > tolerance, "over")
        .when(pct < -tolerance, "under")
        .when(pct.isNotNull(), "within")
    )


def _mse(actual: ColumnOrName, pred: ColumnOrName) -> Column:
    return avg(F.pow(residual(actual, pred), 2))
