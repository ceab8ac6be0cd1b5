"""Forecast and error tables, updated incrementally as scores and sales arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandcast.functions.columns import all_not_null
from demandcast.functions.metrics import residual
from demandcast.functions.numeric import score_to_demand, round_units
from demandcast.operators.accuracy import SCORE_KEY, latest_forecasts
from demandcast.operators.panel import SERIES_DAY_KEYS, drop_null_units
from demandcast.operators.residuals import weekly_errors
from demandcast.streaming.runtime import Reader, StreamJob, deduplicate_stream


def upsert_latest_forecasts(job: StreamJob, scores: DataFrame) -> Reader:
    """Upsert the latest valid score per series and day, across overlapping runs, into ``forecasts``."""
    return job.upsert("forecasts", latest_forecasts(scores), SERIES_DAY_KEYS)


def monitor_weekly_errors(job: StreamJob, forecasts: DataFrame) -> Reader:
    """Upsert the running error and error band per series and week into ``weekly_errors``."""
    return job.upsert(
        "weekly_errors", weekly_errors(forecasts), ["series", "week_start"]
    )


def join_scores_with_sales(
    job: StreamJob, scores: DataFrame, sales: DataFrame
) -> Reader:
    """Join each random forest score to that day's sales and append it to ``matches`` once both have arrived."""
    predictions = scores.select(
        *SCORE_KEY, round_units(score_to_demand("score_rf")).alias("pred")
    ).filter(all_not_null("pred"))
    actuals = drop_null_units(sales).select(
        *SERIES_DAY_KEYS, col("units").alias("actual")
    )
    joined = deduplicate_stream(predictions, SCORE_KEY).join(
        deduplicate_stream(actuals, SERIES_DAY_KEYS), list(SERIES_DAY_KEYS)
    )
    matches = joined.select(
        *SCORE_KEY, "actual", "pred", residual("actual", "pred").alias("residual")
    )
    return job.append("matches", matches)
