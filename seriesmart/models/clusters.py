"""K-means clustering of series by their shape over the reporting period."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.defaults import SEED
from seriesmart.models.histories import standard_paths
from seriesmart.sources.files import checkpointed


def cluster_series(
    panel: DataFrame, num_clusters: int = 6, seed: int = SEED
) -> DataFrame:
    """Assign every complete series to a cluster, with its squared ``distance`` to the centroid.

    Series are standardised, so they cluster by shape rather than scale. Each centroid is the mean
    of the standardised series in the final cluster assignment.
    """
    features = array_to_vector(F.col("path"))
    paths = checkpointed(standard_paths(panel)).withColumn("features", features)
    # Cap k at the number of distinct paths, as KMeans fails if it finds fewer than k centroids.
    path_hashes = paths.select(
        F.xxhash64(F.transform("path", lambda value: F.rint(value * 1e4)))
    )
    num_clusters = path_hashes.distinct().limit(num_clusters).count()
    if num_clusters < 2:
        assigned = paths.withColumn("cluster_no", F.lit(0))
    else:
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=60, tol=0.02, predictionCol="cluster_no"
        )
        assigned = estimator.fit(paths).transform(paths)
    centroids = assigned.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    diffs = F.zip_with("path", "centre", lambda value, centroid: value - centroid)
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    # Broadcast the centroids, which have only one row per cluster.
    return assigned.join(F.broadcast(centroids), "cluster_no").select(
        "series_id", "cluster_no", squared_distance.alias("distance")
    )
