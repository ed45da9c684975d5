"""Entry points for the analytics queries, each run against a lake or snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.analytics import (
    allocation,
    baskets,
    buyers,
    logistics,
    orders,
    revenue,
    sellers,
)
from cartlake.plans import rollups
from cartlake.plans.catalog import open_catalog
from cartlake.sources.scratch import make_scratch_folder
from cartlake.sources.table import StoredTable

_SHIPMENT_INPUTS = ("orders", "order_items", "sellers", "customers")


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with item, payment, review, delivery and location facts."""
    catalog = open_catalog(spark, data_dir)
    return orders.order_facts(
        *catalog.silver_tables(
            "orders", "customers", "order_items", "payments", "reviews"
        )
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its products and sellers without double counting."""
    catalog = open_catalog(spark, data_dir)
    paid_orders = rollups.paid_orders(*catalog.silver_tables("orders", "payments"))
    return allocation.allocate_payments(paid_orders, catalog.silver("order_items"))


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per day and customer state."""
    catalog = open_catalog(spark, data_dir)
    return orders.daily_backlog(*catalog.silver_tables("orders", "customers"))


def sales_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue across the different revenue definitions."""
    catalog = open_catalog(spark, data_dir)
    return revenue.definition_gap(
        *catalog.silver_tables("orders", "payments", "order_items")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by year, customer state and payment type, with all subtotals."""
    catalog = open_catalog(spark, data_dir)
    return revenue.cube(*catalog.silver_tables("orders", "payments", "customers"))


def revenue_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a seven-day moving average and year-to-date total."""
    catalog = open_catalog(spark, data_dir)
    return revenue.daily_trend(
        rollups.paid_orders(*catalog.silver_tables("orders", "payments"))
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention and revenue for each first-order-month cohort."""
    catalog = open_catalog(spark, data_dir)
    paid_orders = rollups.paid_orders(*catalog.silver_tables("orders", "payments"))
    return buyers.compute_cohort_retention(paid_orders, catalog.silver("customers"))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    catalog = open_catalog(spark, data_dir)
    paid_orders = rollups.paid_orders(*catalog.silver_tables("orders", "payments"))
    return buyers.compute_rfm_scores(paid_orders, catalog.silver("customers"))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by state and month from sketches written to `store_dir`."""
    catalog = open_catalog(spark, data_dir)
    store_dir = store_dir or make_scratch_folder(spark, "buyers")
    sketch_table = StoredTable(spark, f"{store_dir}/buyer_sketches")
    sketch_table.write(
        buyers.buyer_sketches(*catalog.silver_tables("orders", "customers"))
    )
    return buyers.estimate_distinct_buyers(sketch_table.read())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with their lift."""
    return baskets.find_frequent_pairs(
        open_catalog(spark, data_dir).silver("order_items")
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families connected by repeated co-purchases."""
    return baskets.find_product_families(
        open_catalog(spark, data_dir).silver("order_items")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, lateness rate and average review score for each seller."""
    catalog = open_catalog(spark, data_dir)
    return sellers.scorecard(
        *catalog.silver_tables("sellers", "order_items", "orders", "reviews")
    )


def seller_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's lateness rate over the 90 days before each of their orders."""
    catalog = open_catalog(spark, data_dir)
    return sellers.compute_rolling_delivery_stats(
        *catalog.silver_tables("orders", "order_items")
    )


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time and lateness rate by route (seller state to customer state)."""
    inputs = open_catalog(spark, data_dir).silver_tables(*_SHIPMENT_INPUTS)
    return logistics.summarize_by_route(
        logistics.delivered_shipments(*inputs, how="inner")
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time, lateness rate and freight by seller-to-customer distance."""
    inputs = open_catalog(spark, data_dir).located().silver_tables(*_SHIPMENT_INPUTS)
    return logistics.summarize_by_distance(
        logistics.delivered_shipments(*inputs, how="left")
    )


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's late orders by cause: late handover, slow transport or unknown."""
    catalog = open_catalog(spark, data_dir)
    return logistics.lateness_causes(*catalog.silver_tables("orders", "order_items"))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times for each customer state."""
    catalog = open_catalog(spark, data_dir)
    return logistics.duration_percentiles(*catalog.silver_tables("orders", "customers"))
