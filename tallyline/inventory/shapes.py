"""Clustering of items by seasonal stock profile, normalized for volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import exact_mean
from tallyline.inventory.feed import filter_valid_readings
from tallyline.sources.scratch import materialize_with_metrics

QUARTERS = ("q1", "q2", "q3", "q4")

_MAX_ATTEMPTS = 10
# K-means has converged when no centroid moves by more than this fraction of the profiles' spread.
_CONVERGENCE_TOLERANCE = 5e-4


def compute_seasonal_profiles(feed: DataFrame) -> DataFrame:
    """Compute each item's mean stock per calendar quarter, divided by the average of its four quarterly means.

    Items with a missing quarter or a non-positive average are excluded.
    """
    quarterly_means = [
        exact_mean(F.when(F.col("quarter") == quarter, F.col("qty"))).alias(name)
        for quarter, name in enumerate(QUARTERS, start=1)
    ]
    overall_mean = sum(F.col(name) for name in QUARTERS) / len(QUARTERS)
    return (
        filter_valid_readings(feed)
        .withColumn("quarter", F.quarter(F.to_date("event_time")))
        .groupBy("item_id")
        .agg(*quarterly_means)
        .filter(overall_mean > 0)
        .select(
            "item_id", *((F.col(name) / overall_mean).alias(name) for name in QUARTERS)
        )
    )


def cluster_seasonal_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means ``cluster_id``. No cluster is empty given at least ``n_clusters`` distinct profiles."""
    spread = F.sqrt(sum(F.var_pop(name) for name in QUARTERS))
    profiles, metrics = materialize_with_metrics(
        profiles, items=F.count("*"), spread=spread
    )
    if metrics["items"] == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*QUARTERS)))
    # With one initialization step per cluster, even a rare profile among many duplicates gets a centroid.
    estimator = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=200, predictionCol="cluster_id"
    )
    estimator.setTol(_CONVERGENCE_TOLERANCE * min(metrics["spread"], 1))
    for attempt in range(_MAX_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(features)
        n_nonempty = sum(
            cluster_size > 0 for cluster_size in model.summary.clusterSizes
        )
        if (
            n_nonempty == n_clusters
            or n_nonempty == profiles.select(*QUARTERS).distinct().count()
        ):
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )
