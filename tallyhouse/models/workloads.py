"""Clustering of reports into workload classes with similar server load."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.silver import filter_not_null
from tallyhouse.sources.scratch import checkpoint_rows

PROFILE_COLUMNS = (
    "avg_data_retrieval_sec",
    "avg_processing_sec",
    "avg_rendering_sec",
    "avg_row_count",
    "avg_byte_count",
)

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def workload_classes(df: DataFrame, num_clusters: int = 6, seed: int = 1) -> DataFrame:
    """Assign a `cluster_id` to each lab-report pair using k-means on its log-transformed, standardized mean metrics."""
    profiles = checkpoint_rows(
        filter_not_null(df, "entity", "report_name")
        .where(" AND ".join(f"{name} >= 0" for name in PROFILE_COLUMNS))
        .groupBy("entity", "report_name")
        .agg(
            *named_columns(
                row_count="count(*)",
                **{name: f"log1p(avg({name}))" for name in PROFILE_COLUMNS},
            )
        )
    )
    stats = profiles.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in PROFILE_COLUMNS)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_COLUMNS, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if scaled_features:
        profiles = profiles.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        model = KMeans(
            k=num_clusters, seed=seed, tol=0.02, maxIter=100, predictionCol="cluster_id"
        ).fit(profiles)
        profiles = model.transform(profiles)
    else:
        profiles = profiles.withColumn("cluster_id", lit(0))
    return profiles.select("entity", "report_name", "row_count", "cluster_id")
