"""Forecasting features derived from monthly execution history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, log1p, struct, zeroifnull

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import format_month
from tallyhouse.sources.scratch import checkpoint_rows

_LAG_MONTHS = (1, 2, 3)

FEATURES = {
    **{f"runs_{lag}": f"log1p(past_{lag})" for lag in _LAG_MONTHS},
    **{f"active_{lag}": f"double(past_{lag} > 0)" for lag in _LAG_MONTHS},
    "level": "log_total / active_months",
    "tenure": "log(target - first_month)",
    "regularity": "(active_months + 1) / (target - first_month + 2)",
    "expected_level": "level * regularity",
}
"""Level, tenure and regularity are computed over the full history before the target month."""


def build_examples(
    executions: DataFrame, keys: Sequence[str], active_within: int
) -> DataFrame:
    """Build one row per key and target month, up to the latest month, for keys active in the prior `active_within` months.

    `report_month` is the target month, `actual` its execution count, and `past_1` the previous month's count.
    `is_latest` marks the holdout rows; the rest are training data. Features use only earlier months to avoid leakage.
    """
    monthly_df = checkpoint_rows(
        executions.groupBy(*keys, "month").agg(
            *named_columns(runs="sum(user_exec_count)")
        )
    )
    (latest_month,) = monthly_df.agg(zeroifnull(F.max("month"))).first()
    window = Window.partitionBy(*keys).orderBy("month")
    month_struct = struct("month", "runs")
    window_cols = named_columns(
        first_month=F.min("month").over(window),
        active_months=count("*").over(window),
        log_total=F.sum(log1p("runs")).over(window),
        following=lead(month_struct).over(window),
        **{
            f"last_{lag}": F.lag(month_struct, lag - 1).over(window)
            for lag in _LAG_MONTHS
        },
    )
    # Forward-fill each active month's history to later target months, up to and including the next active month.
    targets = f"explode(sequence(month + 1, least(month + {active_within}, following.month, {latest_month})))"
    df = (
        monthly_df.select("*", *window_cols)
        .where(col("month") < latest_month)
        .select("*", *named_columns(target=targets))
    )

    def build_lag_expr(lag: int) -> str:
        return f"CASE target - {lag} {' '.join(f'WHEN last_{n}.month THEN last_{n}.runs' for n in _LAG_MONTHS)} ELSE 0 END"

    example_cols = named_columns(
        report_month=format_month("target"),
        is_latest=f"target = {latest_month}",
        actual="if(following.month = target, following.runs, 0)",
        **{f"past_{lag}": build_lag_expr(lag) for lag in _LAG_MONTHS},
    )
    return checkpoint_rows(df.select(*keys, *example_cols, *named_columns(**FEATURES)))
