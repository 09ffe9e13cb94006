"""Cluster products by price behaviour: stable, frequently discounted, repriced or marked down."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricetrail.session import run_concurrently
from pricetrail.sources.workspace import materialize

log = logging.getLogger(__name__)

NUM_CLUSTERS = 4
MIN_PRICED_DAYS = 10
# K-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
FEATURES = ("drop_share", "rise_share", "max_fall")


def build_behaviour_features(profiles: DataFrame) -> DataFrame:
    """Compute `FEATURES`, each in [0, 1], for products with at least `MIN_PRICED_DAYS` of data."""
    num_transitions = F.col("priced_days") - 1
    return profiles.filter(F.col("priced_days") >= MIN_PRICED_DAYS).select(
        "product_id",
        (F.col("drop_count") / num_transitions).alias("drop_share"),
        (F.col("rise_count") / num_transitions).alias("rise_share"),
        "max_fall",
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(F.col(feature) - value, 2)
            for feature, value in zip(FEATURES, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_points(points: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign `cluster_no` using k-means, numbering clusters by ascending price drop frequency."""
    points = materialize(points)
    centroids = [
        list(point)
        for point in points.select(*FEATURES).distinct().take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        vectors = points.select(array_to_vector(F.array(*FEATURES)).alias("features"))
        estimators = (
            KMeans(k=num_clusters, initSteps=num_clusters, maxIter=60, seed=seed)
            for seed in range(NUM_INITIALIZATIONS)
        )
        models = run_concurrently(
            points.sparkSession,
            *(partial(kmeans.fit, vectors) for kmeans in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return points.withColumn(
        "cluster_no", _nearest_centroid(sorted(centroids)) if centroids else F.lit(0)
    )


def describe_clusters(clustered: DataFrame) -> list[Row]:
    """Compute and log each cluster's size and feature means."""
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    summary = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("products"), *means
    )
    clusters = sorted(summary.collect())
    for cluster in clusters:
        log.info("Price behaviour: %s", cluster.asDict())
    return clusters
