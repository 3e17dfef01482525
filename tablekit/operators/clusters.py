"""Clustering of numeric profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from tablekit.session import checkpoint_root


def k_means(df: DataFrame, profile: str, k: int, starts: int = 8, seed: int = 1) -> DataFrame:
    """``df`` with ``cluster`` (0 to k - 1) and ``distance``, Euclidean, from its cluster's mean profile.

    ``profile`` is an array of doubles, of equal length in all rows.  k-means runs from ``starts``
    starting points, and the run with the most clusters, then the least squared distance, counts.
    """
    checkpoint_root(df.sparkSession)
    points = df.withColumn("_features", array_to_vector(profile)).checkpoint()
    if points.isEmpty():
        return df.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    runs = [KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-9, featuresCol="_features", predictionCol="cluster").fit(points) for i in range(starts)]
    best = min(runs, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    placed = best.transform(points)
    each = placed.select("cluster", F.posexplode(profile).alias("at", "x")).groupBy("cluster", "at").agg(F.avg("x").alias("x"))
    centres = each.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("_centre"))
    apart = F.aggregate(F.zip_with(profile, "_centre", lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda a, b: a + b)
    return placed.join(centres, "cluster").select(*df.columns, "cluster", F.sqrt(apart).alias("distance"))
