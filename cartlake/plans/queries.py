"""Query entry points for the silver and gold tables of a lake or snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import gold, silver
from cartlake.plans.catalog import open_catalog


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with missing or pre-purchase approval times imputed from the mean delay."""
    return open_catalog(spark, data_dir).silver("orders")


def approval_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old value, new value and reason for each approval time imputed in silver."""
    return silver.approval_repairs(open_catalog(spark, data_dir).bronze("orders"))


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with `order_item_id` as smallint and price and freight as decimals."""
    return open_catalog(spark, data_dir).silver("order_items")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments with the `not_defined` payment type recoded to `voucher`."""
    return open_catalog(spark, data_dir).silver("payments")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed products with their English category name."""
    return open_catalog(spark, data_dir).silver("products")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews, with or without a comment, with the score cast to smallint."""
    return open_catalog(spark, data_dir).silver("reviews")


def geo_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocation to one centroid, city and state per zip prefix."""
    return silver.zip_locations(open_catalog(spark, data_dir).bronze("geolocation"))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with the mean coordinates of their zip prefix."""
    return open_catalog(spark, data_dir).silver("customers")


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with the mean coordinates of their zip prefix."""
    return open_catalog(spark, data_dir).silver("sellers")


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments of non-canceled orders with their purchase month."""
    return open_catalog(spark, data_dir).gold("sales")


def gold_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment-item pair for each delivered order."""
    catalog = open_catalog(spark, data_dir)
    return gold.sales_items(*catalog.silver_tables("orders", "payments", "order_items"))


def gold_deliveries_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores of delivered orders with delivery time and a late-delivery flag."""
    return open_catalog(spark, data_dir).gold("deliveries_reviews")


def gold_products_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their English category name and seller location."""
    return open_catalog(spark, data_dir).gold("products_sellers")


def gold_geo_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their customer's zip prefix, city and state."""
    return open_catalog(spark, data_dir).gold("geo_customers")
