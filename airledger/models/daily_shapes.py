"""Clustering of stations by their daily PM2.5 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import hour_of_day
from airledger.operators.station_rows import measured_at_ms
from airledger.session import materialize

HOURS_PER_DAY = 24


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's peak hour and its 24 hourly means, normalised by their average.

    Sensors without data for all 24 hours of the day are dropped.
    """
    hourly_means = (
        readings.filter("pm25 > 0")
        .groupBy("sensor_id", hour_of_day(measured_at_ms()).alias("hour"))
        .agg(F.expr("double(sum(pm25) * 100) / count(*) AS mean"))
        .groupBy("sensor_id")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            F.avg("mean").alias("level"),
        )
    )
    return hourly_means.filter(F.size("means") == HOURS_PER_DAY).selectExpr(
        "sensor_id",
        "int(array_position(means, array_max(means)) - 1) AS peak_hour",
        "transform(means, mean -> mean / level) AS profile",
    )


def _with_centroid_distances(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Add each profile's Euclidean distance to its centroid, and also return the ids of non-empty clusters."""
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    centroids = materialize(
        assignments.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    )
    distance = F.expr(
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b))"
    )
    with_distances = (
        assignments.join(F.broadcast(centroids), "cluster_no")
        .withColumn("distance", distance)
        .drop("centre")
    )
    return with_distances, {row.cluster_no for row in centroids.collect()}


def cluster_profiles(
    readings: DataFrame, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster the daily profiles with k-means, iterating until the assignments converge."""
    profiles = materialize(daily_profiles(readings))
    k = profiles.select("profile").distinct().limit(clusters).count()
    if k < 2:
        assignments = profiles.withColumn("cluster_no", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        k_means = KMeans(
            k=k, tol=0.0, maxIter=300, seed=seed, predictionCol="cluster_no"
        )
        assignments = k_means.fit(vectors).transform(vectors).drop("features")

    with_distances, nonempty_clusters = _with_centroid_distances(assignments)
    # K-means can leave a cluster empty. If so, reassign the profile farthest from its centroid to that cluster.
    for empty_cluster in sorted(set(range(k)) - nonempty_clusters):
        farthest_profile = F.lit(
            with_distances.orderBy(F.desc("distance")).first().profile
        )
        new_cluster_no = F.when(
            F.col("profile") == farthest_profile, empty_cluster
        ).otherwise(F.col("cluster_no"))
        with_distances, _ = _with_centroid_distances(
            with_distances.withColumn("cluster_no", new_cluster_no)
        )
    return with_distances.select("sensor_id", "cluster_no", "peak_hour", "distance")
