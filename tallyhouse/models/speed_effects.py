"""Per-lab and per-report speed factors, which distinguish slow labs from labs that just run slow reports.

The model is a ridge regression: log duration = mean + lab effect + report effect. Given the lab effects, each
report effect is a shrunken mean and can be eliminated, leaving a linear system in the lab effects. It is solved by
preconditioned conjugate gradients. All vectors are DataFrames; only five aggregates per iteration reach the driver.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, col, expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.silver import filter_not_null
from tallyhouse.sources.scratch import Scratch, checkpoint_rows

MAX_ITERATIONS = 500


def speed_effects(
    df: DataFrame, penalty: float = 5.0, tolerance: float = 0.008
) -> DataFrame:
    """Return `kind` (lab or report), `name`, `pair_count` and `slow_factor`, accurate to `tolerance` on the log scale."""
    with Scratch(df.sparkSession) as scratch:
        pairs = scratch.keep(
            filter_not_null(df, "entity", "report_name")
            .where("avg_total_duration_sec > 0")
            .groupBy("entity", "report_name")
            .agg(*named_columns(log_sec="avg(ln(avg_total_duration_sec))"))
        )
        pairs = pairs.withColumn(
            "excess", col("log_sec") - pairs.agg(avg("log_sec")).scalar()
        )
        reports = pairs.groupBy("report_name").agg(
            *named_columns(weight=f"1 / (count(*) + {penalty}D)", total="sum(excess)")
        )
        edges = scratch.keep(join_lookup(pairs, reports, "report_name"))
        lab_effects = _solve_for_labs(edges, penalty, tolerance, scratch)

        report_effects = (
            join_lookup(edges, lab_effects.select("entity", "effect"), "entity")
            .groupBy("report_name")
            .agg(
                *named_columns(
                    pair_count="count(*)", effect="sum(weight * (excess - effect))"
                )
            )
        )
        metrics = ["pair_count", "exp(effect) AS slow_factor"]
        lab_rows = lab_effects.selectExpr("'lab' AS kind", "entity AS name", *metrics)
        return checkpoint_rows(
            lab_rows.union(
                report_effects.selectExpr("'report'", "report_name", *metrics)
            )
        )


def _solve_for_labs(
    edges: DataFrame, penalty: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    labs = edges.groupBy("entity").agg(
        *named_columns(
            pair_count="count(*)",
            diagonal=f"count(*) + {penalty}D - sum(weight)",
            effect="0D",
            residual="sum(excess - weight * total)",
        )
    )
    labs = scratch.keep(labs.withColumn("direction", expr("residual / diagonal")))
    metric_cols = named_columns(
        worst="coalesce(max(abs(residual)), 0)",
        norm="sum(residual * residual / diagonal)",
        curvature="sum(direction * image)",
        overlap="sum(residual * image / diagonal)",
        image_norm="sum(image * image / diagonal)",
    )
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        labs = scratch.keep(
            _with_matrix_vector_product(labs, edges, penalty).observe(
                observation, *metric_cols
            )
        )
        metrics = observation.get
        # The matrix is diagonally dominant by a margin of `penalty`, so the max residual bounds every effect's error.
        if metrics["worst"] <= penalty * tolerance:
            return labs
        step_size = metrics["norm"] / metrics["curvature"]
        next_norm = (
            metrics["norm"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["image_norm"]
        )
        residual = col("residual") - col("image") * step_size
        labs = labs.withColumns(
            {
                "effect": col("effect") + col("direction") * step_size,
                "residual": residual,
                "direction": residual / col("diagonal")
                + col("direction") * (next_norm / metrics["norm"]),
            }
        ).drop("image")
    raise RuntimeError(f"the speed effects did not converge in {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    labs: DataFrame, edges: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the product of the system matrix and `direction`, computed by joining over the lab-report edges."""
    weighted_sums = (
        join_lookup(edges, labs, "entity")
        .groupBy("report_name")
        .agg(*named_columns(pull="sum(weight * direction)"))
    )
    weighted_sums = (
        join_lookup(edges, weighted_sums, "report_name")
        .groupBy("entity")
        .agg(*named_columns(pull="sum(pull)"))
    )
    product = expr(f"(pair_count + {penalty}D) * direction - pull")
    return labs.join(weighted_sums, "entity").withColumn("image", product).drop("pull")
