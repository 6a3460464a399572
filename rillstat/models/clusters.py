"""K-means clustering of sites by seasonal profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    least,
    lit,
    struct,
    when,
)

from rillstat.distributed.scratch import materialize
from rillstat.operators.cleaning import filter_positive_measurements

QUARTERS = ("q1", "q2", "q3", "q4")

_PROFILES_PER_TASK = 500_000
# Profiles that match to this many digits are treated as equal; further digits depend on summation order.
_ROUND_DIGITS = 10


def build_quarterly_profiles(
    results: DataFrame, chemical: str = "nitrate", min_values: int = 3
) -> DataFrame:
    """Return quarterly mean log values, centred on their average, for sites with ``min_values`` in every quarter."""
    quarter_values = [
        when(F.quarter("sample_date") == quarter, col("log_value"))
        for quarter in (1, 2, 3, 4)
    ]
    means = [avg(values) for values in quarter_values]
    return (
        filter_positive_measurements(results.filter(col("chemical") == chemical))
        .groupBy("site_id")
        .agg(
            *(
                (mean - sum(means) / 4).alias(name)
                for name, mean in zip(QUARTERS, means)
            ),
            least(*map(count, quarter_values)).alias("fewest"),
        )
        .filter(col("fewest") >= min_values)
        .drop("fewest")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Add a k-means ``cluster_id``, using ``k`` clusters or one per distinct profile, whichever is fewer."""
    profiles = materialize(profiles).withColumn(
        "point", array(*(F.round(name, _ROUND_DIGITS) for name in QUARTERS))
    )
    n_points = profiles.select("point").distinct().count()
    if n_points == 0:
        return profiles.withColumn("cluster_id", lit(0)).drop("point")

    # Initial centroids are sampled per partition, so partition and sort by value to keep them deterministic.
    weighted = (
        profiles.groupBy("point")
        .count()
        .repartition(1 + n_points // _PROFILES_PER_TASK, "point")
    )
    points = weighted.sortWithinPartitions("point").withColumn(
        "features", array_to_vector(col("point"))
    )
    centroids = (
        [row.point for row in points.take(k)]
        if n_points <= k
        else _fit_kmeans(points, k, seed)
    )
    return profiles.withColumn(
        "cluster_id", _nearest_centroid(sorted(centroids))["id"]
    ).drop("point")


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return ``k`` centroids, replacing each empty cluster with the point farthest from its nearest centroid."""
    model = KMeans(
        k=k, seed=seed, weightCol="count", initSteps=k + 1, maxIter=100, tol=1e-6
    ).fit(points)
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    while len(centroids) < k:
        centroids.append(
            points.orderBy(_nearest_centroid(centroids)["distance"].desc(), "point")
            .first()
            .point
        )
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to its nearest centroid and that centroid's ``id``."""
    distances = (
        sum((col("point")[i] - value) ** 2 for i, value in enumerate(centroid))
        for centroid in centroids
    )
    return array_min(
        array(
            *(
                struct(d.alias("distance"), lit(i).alias("id"))
                for i, d in enumerate(distances)
            )
        )
    )
