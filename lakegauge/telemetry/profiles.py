"""Resource profiles: stages clustered by run time, input size, shuffle and spill."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit

from lakegauge.functions.expressions import clamped_log1p, alias_columns
from lakegauge.session import run_concurrently
from lakegauge.sources.scratch import materialize
from lakegauge.sources.versioned import VersionedTable

FEATURE_COLUMNS = (
    "executor_run_time",
    "bytes_read",
    "shuffle_total_bytes_read",
    "shuffle_bytes_written",
    "disk_bytes_spilled",
)

_MAX_ATTEMPTS = 8


def cluster_stages(
    stages: DataFrame,
    profiles_table: VersionedTable,
    num_clusters: int = 5,
    num_restarts: int = 4,
) -> DataFrame:
    """Run k-means on log-scaled metrics and return each stage's ``cluster_no`` and ``distance`` to its centroid.

    Each cluster's centroid and size are written to ``profiles_table``. If there are at most ``num_clusters``
    distinct points, each one forms its own cluster.
    """
    features_sql = ", ".join(clamped_log1p(f"sum({name})") for name in FEATURE_COLUMNS)
    points = materialize(
        stages.groupBy("execution_id", "stage_id").agg(
            *alias_columns(point=f"array({features_sql})")
        )
    )
    assignments = _assign_clusters(points, num_clusters, num_restarts)

    centroid_aggs = {
        f"log_{name}": f"avg(point[{index}])"
        for index, name in enumerate(FEATURE_COLUMNS)
    }
    profiles_table.replace(
        assignments.groupBy("cluster_no").agg(
            *alias_columns(stages="count(*)", **centroid_aggs)
        )
    )
    squared_distance_expr = " + ".join(
        f"pow(point[{index}] - {centroid_col}, 2)"
        for index, centroid_col in enumerate(centroid_aggs)
    )
    # The profiles table has only one row per cluster, so it is safe to broadcast.
    return assignments.join(broadcast(profiles_table.read()), "cluster_no").select(
        "execution_id",
        "stage_id",
        "cluster_no",
        *alias_columns(distance=f"sqrt({squared_distance_expr})"),
    )


def _assign_clusters(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = lit(distinct_points).cast("array<array<double>>")
        return points.withColumn(
            "cluster_no", (array_position(centroids, col("point")) - 1).cast("int")
        )

    vectors = points.withColumn("features", array_to_vector("point"))
    for first_seed in range(0, _MAX_ATTEMPTS * num_restarts, num_restarts):
        best_model = _fit_best_kmeans(
            vectors, num_clusters, range(first_seed, first_seed + num_restarts)
        )
        if best_model is not None:
            return best_model.transform(vectors).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in all of {_MAX_ATTEMPTS * num_restarts} runs"
    )


def _fit_best_kmeans(
    vectors: DataFrame, num_clusters: int, seeds: Iterable[int]
) -> KMeansModel | None:
    """Fit one model per seed and return the lowest-cost model with no empty clusters, or None if there is none.

    Several seeds are tried because a single run can converge to a poor local optimum.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_no"
        ).fit(vectors)

    models = run_concurrently(vectors.sparkSession, fit, seeds)
    valid_models = [model for model in models if all(model.summary.clusterSizes)]
    return min(valid_models, key=lambda model: model.summary.trainingCost, default=None)
