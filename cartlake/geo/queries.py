"""Entry points for running each geospatial analysis on a lake or snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.geo import coverage, zip_prefixes
from cartlake.plans.catalog import open_catalog
from cartlake.plans.silver import zip_positions


def stray_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zip prefixes with outlier points, and their mean position excluding the outliers."""
    return zip_prefixes.find_outlier_points(
        open_catalog(spark, data_dir).bronze("geolocation")
    )


def usual_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and state per zip prefix, after normalizing city names."""
    return zip_prefixes.most_frequent_cities(
        open_catalog(spark, data_dir).bronze("geolocation")
    )


def zip_median_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zip prefix's geometric median, which is robust to outliers."""
    return zip_prefixes.median_points(
        open_catalog(spark, data_dir).bronze("geolocation")
    )


def sellers_near_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller count within 100 km and nearest seller distance per customer zip prefix."""
    catalog = open_catalog(spark, data_dir)
    positions = zip_positions(catalog.bronze("geolocation"))
    return coverage.find_nearby_sellers(
        catalog.bronze("customers"), catalog.bronze("sellers"), positions
    )


def customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight delivery regions to find candidate depot sites."""
    catalog = open_catalog(spark, data_dir)
    positions = zip_positions(catalog.bronze("geolocation"))
    return coverage.delivery_regions(catalog.bronze("customers"), positions)
