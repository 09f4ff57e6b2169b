"""Cluster locations by daily demand profile so that similar locations can share a model."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count,
    expr,
    lit,
    transform,
    zip_with,
)

from pedalcast.errors import PedalcastError
from pedalcast.functions.clock import HOURS_PER_DAY
from pedalcast.functions.serving import DEFAULT_SEED
from pedalcast.operators.cleaning import filter_valid_trips
from pedalcast.runtime import checkpoint_reliably, create_empty_df
from pedalcast.schemas import DOUBLE, INT, LOCATION_COL, LONG, build_schema

CLUSTERS_SCHEMA = build_schema(
    pickup_location_id=LONG, rides=LONG, cluster_id=INT, distance=DOUBLE
)

_MAX_ITERATIONS = 2_000
_MAX_STARTS = 20
# Centroid movement below this is floating-point error, not a change in cluster assignments.
_CONVERGENCE_TOLERANCE = 1e-13
_PROFILES_PER_TASK = 100_000


def build_daily_profiles(trips: DataFrame, min_rides: int = HOURS_PER_DAY) -> DataFrame:
    """Return the share of pickups by hour of day for locations with at least ``min_rides`` rides."""
    hourly_counts = array(
        *[expr(f"count_if(hour = {hour})") for hour in range(HOURS_PER_DAY)]
    )
    return (
        filter_valid_trips(trips)
        .withColumn("hour", F.hour("start_time"))
        .groupBy(LOCATION_COL)
        .agg(count("*").alias("rides"), hourly_counts.alias("profile"))
        .filter(col("rides") >= min_rides)
        .withColumn("profile", transform("profile", lambda rides: rides / col("rides")))
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Form ``k`` non-empty k-means clusters, capping ``k`` at the number of distinct profiles.

    Each profile is assigned to its nearest centroid, and ``distance`` is the squared Euclidean
    distance to it. Clusters are numbered from 1, ordered by their minimum location ID.
    """
    profiles = checkpoint_reliably(profiles)
    k = profiles.select("profile").distinct().limit(k).count()
    if k == 0:
        return create_empty_df(profiles.sparkSession, CLUSTERS_SCHEMA)
    if k == 1:
        single_cluster_columns = {"cluster_id": lit(1), "distance": lit(0.0)}
        return profiles.withColumns(single_cluster_columns).select(
            *CLUSTERS_SCHEMA.names
        )

    # Initialization samples rows by position, so reproducibility needs fixed partitions and order.
    points = checkpoint_reliably(
        profiles.repartition(
            math.ceil(profiles.count() / _PROFILES_PER_TASK), LOCATION_COL
        )
        .sortWithinPartitions(LOCATION_COL)
        .withColumn("features", array_to_vector(col("profile")))
    )
    model = _fit_k_means(points, k, seed)
    assignments = model.transform(points)
    min_location_ids = dict(
        assignments.groupBy("prediction").agg(F.min(LOCATION_COL)).collect()
    )
    cluster_order = lit(sorted(min_location_ids, key=min_location_ids.get))
    centroid = lit([center.tolist() for center in model.clusterCenters()])[
        col("prediction")
    ]
    squared_diffs = zip_with(
        "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
    )
    return assignments.select(
        LOCATION_COL,
        "rides",
        array_position(cluster_order, col("prediction"))
        .cast("int")
        .alias("cluster_id"),
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )


def _fit_k_means(profiles: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed on non-convergence or, rarely, an empty cluster."""
    for attempt_seed in range(seed, seed + _MAX_STARTS):
        k_means = KMeans(
            k=k, seed=attempt_seed, tol=_CONVERGENCE_TOLERANCE, maxIter=_MAX_ITERATIONS
        )
        model = k_means.fit(profiles)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model
    raise PedalcastError(f"k-means found no {k} stable, non-empty clusters")
