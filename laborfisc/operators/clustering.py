"""K-means clustering on standardized features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborfisc.errors import JobError

MAX_ITERATIONS = 500

_MAX_STARTS = 10
_NEGLIGIBLE_SPREAD = 1e-9


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add a `cluster` label from 1 to `k`. Materialize `df` first, as it is scanned repeatedly.

    Features are scaled to unit variance and constant features are ignored. If a cluster is empty,
    the fit is retried with a new seed, unless there are too few distinct points for `k` clusters.
    Raises `JobError` if a fit does not converge or every attempt leaves a cluster empty.
    """
    stddevs = df.agg(*[F.stddev_pop(name) for name in features]).first()
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in zip(features, stddevs)
        if stddev and stddev > _NEGLIGIBLE_SPREAD
    ]
    if not scaled_cols or k == 1:
        return df.withColumn("cluster", F.lit(1))

    features_df = df.withColumn("_point", array_to_vector(F.array(*scaled_cols)))
    kmeans = KMeans(
        k=k, maxIter=max_iterations, featuresCol="_point", predictionCol="cluster"
    )
    for seed in range(_MAX_STARTS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(features_df)
        if model.summary.numIter >= max_iterations:
            raise JobError(
                f"The clusters did not settle in {max_iterations} iterations"
            )
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if n_nonempty == k or n_nonempty == df.select(*scaled_cols).distinct().count():
            clustered_df = model.transform(features_df).drop("_point")
            return clustered_df.withColumn("cluster", F.col("cluster") + 1)
    raise JobError(f"None of {_MAX_STARTS} starts filled {k} clusters")
