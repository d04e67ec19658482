"""K-means on standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from binderlake.session import run_concurrently

_MAX_ITERATIONS = 300
# A run converges when no center moves by more than this many standard deviations.
_CENTER_TOLERANCE = 0.002
# On heavy-tailed data, the default of two initialization steps may select only outliers.
_SEEDING_STEPS = 5
# A standard deviation up to this is treated as floating-point noise in a constant feature.
_ROUNDING_NOISE = 1e-13


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster``, from 0 to ``k - 1``, using the k-means run with the lowest training cost.

    Features are first scaled to mean 0 and variance 1, and constant features are ignored. ``df`` is
    read many times, so it should be materialized.
    """
    feature_stats = df.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > _ROUNDING_NOISE
    ]
    if not standardized:
        return df.withColumn("cluster", lit(0))
    points = df.withColumn("_point", array_to_vector(array(*standardized)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="_point",
            predictionCol="cluster",
            k=k,
            seed=seed,
            initSteps=_SEEDING_STEPS,
            maxIter=_MAX_ITERATIONS,
            tol=_CENTER_TOLERANCE,
        ).fit(points)

    models = run_concurrently(df.sparkSession, fit, range(num_runs)).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("_point")
    )
