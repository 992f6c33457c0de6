"""One-month-ahead usage forecasts. The latest month is held out, so results include both predictions and actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, expr, greatest, lit, log1p

from tallyhouse.functions.expressions import named_columns
from tallyhouse.models.fitting import fit_linear, fit_logistic
from tallyhouse.models.history import FEATURES, build_examples
from tallyhouse.operators.silver import (
    filter_human_users,
    filter_executed,
    filter_not_null,
)

_DECIMALS = 6


def execution_forecast(silver: DataFrame) -> DataFrame:
    """Forecast executions for each lab and report with activity in the three months before the latest month.

    A single regression is fitted across all labs and reports. The target is log-transformed so that a few
    high-volume reports don't dominate the fit.
    """
    keys = ["entity", "report_name"]
    examples = build_examples(
        filter_executed(filter_not_null(silver, *keys)), keys, active_within=3
    )
    training_df = examples.where("NOT is_latest").withColumn(
        "log_actual", log1p("actual")
    )
    log_forecast = fit_linear(
        training_df, list(FEATURES), "log_actual", fallback=col("runs_1")
    )
    return examples.where("is_latest").select(
        *keys,
        "report_month",
        *named_columns(
            previous_executions="past_1",
            actual_executions="actual",
            forecast_executions=F.round(
                expm1(greatest(log_forecast, lit(0.0))), _DECIMALS
            ),
        ),
    )


def lapse_prediction(silver: DataFrame) -> DataFrame:
    """Predict the probability of no executions in the latest month for each user active in the month before it."""
    examples = build_examples(
        filter_executed(filter_human_users(silver)),
        ["user_name_clean"],
        active_within=1,
    )
    training_df = examples.where("NOT is_latest").withColumn(
        "lapsed", expr("actual = 0")
    )
    probability = F.round(
        fit_logistic(training_df, list(FEATURES), "lapsed"), _DECIMALS
    )
    return examples.where("is_latest").select(
        "user_name_clean",
        "report_month",
        *named_columns(
            previous_executions="past_1",
            lapsed="actual = 0",
            lapse_probability=probability,
        ),
    )
