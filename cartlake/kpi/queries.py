"""KPI queries over a lake or snapshot directory, with one function per KPI.

Functions ending in `fanout` follow the analysts' item-level sales, where each payment is counted
once per item in its order. All other functions count each payment once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.kpi import delivery, rankings, reports, sales
from cartlake.plans import rollups
from cartlake.plans.catalog import Catalog, open_catalog

_ITEM_LEVEL_INPUTS = ("orders", "payments", "order_items")


def _paid_orders(catalog: Catalog, *group_cols: str) -> DataFrame:
    if catalog.has_stored("sales"):
        return rollups.payment_totals(catalog.gold("sales"), "customer_id", *group_cols)
    return rollups.paid_orders(
        *catalog.silver_tables("orders", "payments"), *group_cols
    )


def _item_level_orders(catalog: Catalog) -> DataFrame:
    return rollups.item_level_orders(*catalog.silver_tables(*_ITEM_LEVEL_INPUTS))


def _item_level_types(catalog: Catalog) -> DataFrame:
    return rollups.item_level_payment_types(*catalog.silver_tables(*_ITEM_LEVEL_INPUTS))


def _load_product_sales(
    catalog: Catalog, rollup: Callable[..., DataFrame] = rollups.product_revenue
) -> DataFrame:
    """Read gold products_sellers if it is stored; otherwise compute a cheaper rollup from silver."""
    if catalog.has_stored("products_sellers"):
        return catalog.gold("products_sellers")
    return rollup(*catalog.silver_tables("order_items", "products", "sellers"))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average cart, delivery and review KPIs, top category and top payment type."""
    catalog = open_catalog(spark, data_dir)
    order_payment_types = _paid_orders(catalog, "payment_type")
    return reports.scorecard(
        order_payment_types,
        catalog.gold("deliveries_reviews"),
        _load_product_sales(catalog),
    )


def annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year and each year's share of the total."""
    return sales.annual_revenue(open_catalog(spark, data_dir).gold("sales"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month and each month's share of the total."""
    return sales.monthly_revenue(open_catalog(spark, data_dir).gold("sales"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of payments, excluding canceled orders."""
    return sales.payment_mix(open_catalog(spark, data_dir).gold("sales"))


def average_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, total revenue and average order value for paid orders."""
    return sales.cart_summary(_paid_orders(open_catalog(spark, data_dir)), "paid_total")


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and revenue share by customer state."""
    catalog = open_catalog(spark, data_dir)
    location_cols = ["customer_state"]
    return sales.revenue_by_location(
        _paid_orders(catalog), catalog.silver("customers"), location_cols
    )


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and share of state revenue by customer city."""
    catalog = open_catalog(spark, data_dir)
    location_cols = ["customer_state", "customer_city"]
    return sales.revenue_by_location(
        _paid_orders(catalog), catalog.silver("customers"), location_cols
    )


def distinct_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct item prices per delivered, paid order, which make up item revenue."""
    catalog = open_catalog(spark, data_dir)
    return rollups.distinct_item_prices(*catalog.silver_tables(*_ITEM_LEVEL_INPUTS))


def item_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and average cart from distinct item prices per delivered, paid order."""
    return sales.item_revenue_total(_item_level_orders(open_catalog(spark, data_dir)))


def item_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from distinct item prices per delivered, paid order."""
    return sales.item_revenue_monthly(_item_level_orders(open_catalog(spark, data_dir)))


def payment_type_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders that have items, by payment type."""
    return sales.orders_per_payment_type(
        _item_level_types(open_catalog(spark, data_dir))
    )


def annual_revenue_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by year from item-level sales."""
    return sales.annual_revenue(
        _item_level_orders(open_catalog(spark, data_dir)), "fanout_paid"
    )


def monthly_revenue_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by month from item-level sales."""
    return sales.monthly_revenue(
        _item_level_orders(open_catalog(spark, data_dir)), "fanout_paid"
    )


def payment_mix_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's share of item-level sales rows."""
    return sales.payment_mix(_item_level_types(open_catalog(spark, data_dir)), "rows")


def average_cart_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average payment total per order from item-level sales."""
    return sales.average_cart_fanout(_item_level_orders(open_catalog(spark, data_dir)))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery time, lateness rate and mean score for delivered, reviewed orders."""
    return delivery.delivery_summary(
        open_catalog(spark, data_dir).gold("deliveries_reviews")
    )


def lateness_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores and counts for on-time and late deliveries."""
    return delivery.lateness_impact(
        open_catalog(spark, data_dir).gold("deliveries_reviews")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by revenue, with their share of total revenue."""
    return rankings.top_categories(_load_product_sales(open_catalog(spark, data_dir)))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by revenue, with their location and share of total revenue."""
    return rankings.top_sellers(
        _load_product_sales(open_catalog(spark, data_dir), rollups.seller_revenue)
    )


def top_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers per category, with their share of category revenue."""
    return rankings.top_sellers_by_category(
        open_catalog(spark, data_dir).gold("products_sellers")
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative share for Pareto analysis."""
    return rankings.product_concentration(
        _load_product_sales(open_catalog(spark, data_dir))
    )
