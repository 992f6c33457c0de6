"""Report duration prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import format_month
from tallyhouse.models.fitting import fit_linear
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.silver import filter_valid_months, filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows

PRIOR_PATHS = 3
"""Shrinkage strength for report and lab effects, as a pseudo-count of paths with zero residual."""

PRIOR_MONTHS = 1
"""Shrinkage strength for path effects, as a pseudo-count of months with zero residual."""


def expected_durations(silver: DataFrame) -> DataFrame:
    """Return the actual and predicted duration per lab and path for the latest month, training on earlier months.

    The baseline is a log-log regression on row and byte counts. Report, lab and path effects are then fitted to
    the residuals in that order, so a path with no history still gets its report and lab effects.
    """
    metrics = {
        "avg_row_count": "max(avg_row_count)",
        "avg_byte_count": "max(avg_byte_count)",
        "actual_sec": "max(avg_total_duration_sec)",
    }
    examples = checkpoint_rows(
        filter_valid_months(filter_not_null(silver, "entity", "item_path"))
        .groupBy("entity", "item_path", "month")
        .agg(*named_columns(**metrics))
        .where("actual_sec > 0 AND avg_row_count >= 0 AND avg_byte_count >= 0")
    )
    (latest_month,) = examples.agg(zeroifnull(F.max("month"))).first()
    is_training = f"month < {latest_month}"
    log_cols = named_columns(
        log_rows="log1p(avg_row_count)",
        log_bytes="log1p(avg_byte_count)",
        log_sec="ln(actual_sec)",
    )
    examples = examples.select("*", *log_cols)
    baseline = fit_linear(
        examples.where(is_training),
        ["log_rows", "log_bytes"],
        "log_sec",
        fallback=lit(0.0),
    )

    paths = checkpoint_rows(
        examples.withColumn("base", baseline)
        .groupBy("entity", "item_path")
        .agg(
            *named_columns(
                report="substring_index(item_path, '/', -1)",
                past_months=f"count_if({is_training})",
                unexplained=f"avg(log_sec - base) FILTER (WHERE {is_training})",
                **{
                    name: f"max({name}) FILTER (WHERE NOT {is_training})"
                    for name in [*metrics, "base"]
                },
            )
        )
    )
    for key in ("report", "entity"):
        group_effect = (
            f"coalesce(sum(unexplained), 0) / (count(unexplained) + {PRIOR_PATHS})"
        )
        paths = join_lookup(
            paths, paths.groupBy(key).agg(*named_columns(effect=group_effect)), key
        )
        paths = paths.withColumns(
            {"base": expr("base + effect"), "unexplained": expr("unexplained - effect")}
        )
        paths = paths.drop("effect")
    path_effect = (
        f"coalesce(unexplained, 0) * past_months / (past_months + {PRIOR_MONTHS})"
    )
    # Clamp the exponent so that predictions stay positive and finite, even for inputs far outside the training range.
    prediction = f"exp(greatest(least(base + {path_effect}, 700), -700))"
    return paths.where("actual_sec IS NOT NULL").select(
        "entity",
        "item_path",
        format_month(str(latest_month)).alias("report_month"),
        *metrics,
        *named_columns(predicted_sec=prediction),
    )
