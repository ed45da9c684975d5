"""Outlier-resistant coordinates and canonical city names for zip prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.geo import distance_km, has_position
from cartlake.functions.text import normalize_name
from cartlake.operators.geometric_median import geometric_medians
from cartlake.operators.medians import exact_medians
from cartlake.plans.silver import LAT, LNG, ZIP_PREFIX
from cartlake.sources.scratch import materialize


def _valid_points(geolocation: DataFrame) -> DataFrame:
    return geolocation.filter(has_position(LAT, LNG)).select(ZIP_PREFIX, LAT, LNG)


def find_outlier_points(geolocation: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Return prefixes with points over `max_km` from their median, and the mean of the inliers."""
    points = _valid_points(geolocation)
    medians = exact_medians(points, ZIP_PREFIX, [LAT, LNG], cell_width=0.002)
    centres = materialize(medians.toDF(ZIP_PREFIX, "median_lat", "median_lng"))
    is_inlier = ~F.col("is_stray")
    coord_cols = ("median_lat", "median_lng", "clean_lat", "clean_lng")
    # Grouping by the prefix column would reuse the join's partitioning and prevent skew splitting.
    centre = F.struct(*centres.columns).alias("centre")
    return (
        points.join(centres, ZIP_PREFIX)
        .withColumn(
            "is_stray", distance_km("median_lat", "median_lng", LAT, LNG) > max_km
        )
        .groupBy(centre)
        .agg(
            F.count("*").alias("point_count"),
            F.count_if("is_stray").alias("stray_count"),
            F.avg(F.when(is_inlier, F.col(LAT))).alias("clean_lat"),
            F.avg(F.when(is_inlier, F.col(LNG))).alias("clean_lng"),
        )
        .filter(F.col("stray_count") > 0)
        .select("centre.*", "*")
        .select(ZIP_PREFIX, "point_count", "stray_count", *coord_cols)
    )


def median_points(geolocation: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the geometric median of each prefix's points, with distances measured in degrees."""
    medians = geometric_medians(
        _valid_points(geolocation).toDF("key", "x", "y"), tolerance
    )
    return medians.toDF(
        ZIP_PREFIX, "point_count", "median_lat", "median_lng", "mean_distance"
    )


def most_frequent_cities(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent city and state per prefix, after normalizing city names."""
    spellings = geolocation.groupBy(
        ZIP_PREFIX, "geolocation_city", "geolocation_state"
    ).count()
    city = normalize_name(F.col("geolocation_city"))
    state = F.col("geolocation_state")
    city_counts = (
        spellings.select(ZIP_PREFIX, city.alias("city"), state.alias("state"), "count")
        .groupBy(ZIP_PREFIX, "city", "state")
        .agg(F.sum("count").alias("votes"), F.count("*").alias("spellings"))
    )
    sort_key = F.struct(
        (-F.col("votes")).alias("fewer_votes"),
        "city",
        F.col("state").isNull().alias("no_state"),
        "state",
        "votes",
        "spellings",
    )
    # As a filter, this predicate would be pushed down and normalize every name a second time.
    has_city = F.col("city") != ""
    return (
        city_counts.groupBy(ZIP_PREFIX)
        .agg(
            F.min(F.when(has_city, sort_key)).alias("won"),
            F.sum(F.when(has_city, F.col("votes"))).alias("row_count"),
        )
        .dropna(subset=["row_count"])
        .select(
            ZIP_PREFIX,
            "won.city",
            "won.state",
            "won.votes",
            "row_count",
            "won.spellings",
        )
    )
