"""Weighted 2D k-means with explicit initial centroids, which MLlib's estimator does not support."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Centroid(NamedTuple):
    """A cluster's position and the total weight of the points last assigned to it."""

    x: float
    y: float
    weight: int = 0


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Fit centroids to (x, y, weight) points, collecting only the centroids to the driver.

    Ties go to the lowest-index centroid, and empty clusters keep their position. Every iteration
    scans `points`, so it should be materialized.
    """
    centroids = list(initial_centroids)
    for _ in range(iterations if centroids else 0):
        updated = _update_centroids(points, centroids)
        if updated == centroids:
            break
        centroids = updated
    return centroids


def weighted_means(points: DataFrame, group_key: Column) -> DataFrame:
    """Return each group's key, weighted mean `x` and `y`, and total `weight`."""
    weight = F.col("weight")
    means = [
        (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(axis) for axis in ("x", "y")
    ]
    return points.groupBy(group_key).agg(*means, F.sum(weight).alias("weight"))


def _update_centroids(
    points: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    x, y = F.col("x"), F.col("y")
    squared_distances = F.array(
        *[(x - centroid.x) ** 2 + (y - centroid.y) ** 2 for centroid in centroids]
    )
    nearest_index = F.array_position("squares", F.array_min("squares")) - 1
    means = weighted_means(
        points.withColumn("squares", squared_distances), nearest_index
    )
    updated = {index: Centroid(*mean) for index, *mean in means.collect()}
    return [
        updated.get(index, centroid._replace(weight=0))
        for index, centroid in enumerate(centroids)
    ]
