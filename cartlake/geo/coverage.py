"""Customer coverage by sellers and depots.

All addresses in a zip prefix share the same coordinates, so both analyses use one weighted point
per prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.geo import has_position
from cartlake.functions.numbers import zero_if_null
from cartlake.operators.kmeans import Centroid, weighted_kmeans, weighted_means
from cartlake.operators.neighbours import find_nearby_sites
from cartlake.operators.stacking import literal_table
from cartlake.plans.silver import LAT, LNG, ZIP_PREFIX
from cartlake.sources.scratch import materialize

CUSTOMER_PREFIX = "customer_zip_code_prefix"
SELLER_PREFIX = "seller_zip_code_prefix"


def find_nearby_sellers(
    customers: DataFrame, sellers: DataFrame, positions: DataFrame, radius_km: int = 100
) -> DataFrame:
    """Return the seller count within the radius and nearest seller distance per customer prefix."""
    valid_positions = positions.filter(has_position(LAT, LNG)).select(
        ZIP_PREFIX, LAT, LNG
    )
    locations = materialize(
        valid_positions.toDF("key", "lat", "lng")
        .join(
            customers.groupBy(CUSTOMER_PREFIX).count().toDF("key", "customers"),
            "key",
            "left",
        )
        .join(
            sellers.groupBy(SELLER_PREFIX).count().toDF("key", "weight"), "key", "left"
        )
    )
    origins = locations.dropna(subset=["customers"])
    nearby_sellers = find_nearby_sites(
        origins, locations.dropna(subset=["weight"]), radius_km
    )
    return origins.join(nearby_sellers, "key", "left").select(
        F.col("key").alias(CUSTOMER_PREFIX),
        F.col("customers").alias("customer_count"),
        zero_if_null("weight_within").alias(f"sellers_within_{radius_km}km"),
        "nearest_km",
    )


def delivery_regions(
    customers: DataFrame,
    positions: DataFrame,
    num_regions: int = 8,
    iterations: int = 20,
) -> DataFrame:
    """Cluster customers with k-means, seeded from the states with the most customers."""
    valid_positions = positions.filter(has_position(LAT, LNG)).select(
        ZIP_PREFIX, LAT, LNG
    )
    points = materialize(
        customers.groupBy(CUSTOMER_PREFIX, "customer_state")
        .agg(F.count("*").alias("weight"))
        .join(valid_positions.toDF(CUSTOMER_PREFIX, "x", "y"), CUSTOMER_PREFIX)
    )
    states = weighted_means(
        points.dropna(subset=["customer_state"]), F.col("customer_state")
    )
    top_states = (
        states.orderBy(F.desc("weight"), "customer_state").limit(num_regions).collect()
    )
    centroids = weighted_kmeans(
        points, [Centroid(*mean) for _, *mean in top_states], iterations
    )
    return literal_table(
        customers.sparkSession,
        [
            (region_id, *centroid)
            for region_id, centroid in enumerate(centroids, start=1)
        ],
        "region int, centre_lat double, centre_lng double, customer_count bigint",
    )
