"""Cluster series by daily seasonality, using k-means on their hour-of-day event distributions."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df, run_concurrently
from metricroll.functions.arrays import (
    array_sum,
    histogram,
    normalize_array,
    sum_arrays,
)
from metricroll.operators.counts import filter_countable_events
from metricroll.spec import MetricSpec

log = logging.getLogger(__name__)


def daily_profiles(
    events: DataFrame, spec: MetricSpec, min_events: int = 24
) -> DataFrame:
    """Return ``n_events`` and a normalized 24-hour ``profile`` for each series with at least ``min_events`` events."""
    return (
        filter_countable_events(events, spec)
        .groupBy(*spec.series, F.hour(spec.time_column).alias("hour_of_day"))
        .count()
        .groupBy(*spec.series)
        .agg(
            F.sum("count").alias("n_events"),
            histogram("hour_of_day", 24, "count").alias("profile"),
        )
        .filter(F.col("n_events") >= min_events)
        .withColumn("profile", normalize_array("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, starts: int = 3, max_iterations: int = 300
) -> DataFrame:
    """Replace ``profile`` with ``cluster_no`` and the Euclidean ``distance`` to that cluster's centroid.

    k-means can converge to a poor local optimum, so it is run with ``starts`` seeds and the lowest-cost model is used.
    """
    profiles = checkpoint_df(profiles)
    if profiles.isEmpty():
        assigned = profiles.withColumn("cluster_no", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        options = {
            "k": n_clusters,
            "predictionCol": "cluster_no",
            "maxIter": max_iterations,
            "tol": 1e-6,
        }
        estimators = [KMeans(seed=seed, **options) for seed in range(starts)]
        models = run_concurrently(
            profiles.sparkSession, lambda kmeans: kmeans.fit(vectors), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= max_iterations:
            log.warning(
                "k-means had not settled after %s steps; some series may be misplaced",
                max_iterations,
            )
        assigned = best_model.transform(vectors)

    # Each profile sums to one, so normalizing their sum gives their mean. There is only one row per cluster.
    centroids = assigned.groupBy("cluster_no").agg(
        normalize_array(sum_arrays("profile", 24)).alias("centre")
    )
    distance = F.sqrt(
        array_sum(
            F.zip_with("profile", "centre", lambda x, mean: (x - mean) * (x - mean))
        )
    )
    passthrough_columns = profiles.drop("profile").columns
    return assigned.join(F.broadcast(centroids), "cluster_no").select(
        *passthrough_columns, "cluster_no", distance.alias("distance")
    )
