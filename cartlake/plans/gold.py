"""Gold layer: denormalized reporting tables built by joining silver tables."""

from pyspark.sql import Column, DataFrame

from cartlake.functions.orders import (
    delivery_days,
    is_delivered,
    is_late,
    is_sale,
    purchase_month,
)
from cartlake.operators.joins import plan_strips, tiled_join
from cartlake.plans.silver import CATEGORY

MONTH = "month_year"


def orders_by_month(orders: DataFrame, condition: Column) -> DataFrame:
    """Return the order ID, customer ID and purchase month of orders matching `condition`."""
    return orders.filter(condition).select(
        "order_id", "customer_id", purchase_month().alias(MONTH)
    )


def deliveries(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return delivered orders with their delivery time in days and a late-delivery flag."""
    metrics = [delivery_days().alias("delay_days"), is_late().alias("is_late")]
    return orders.filter(is_delivered()).select("order_id", *extra_cols, *metrics)


def sales(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per payment for non-canceled orders."""
    order_payments = payments.join(orders_by_month(orders, is_sale()), "order_id")
    return order_payments.select(
        "order_id", "customer_id", "payment_value", "payment_type", MONTH
    )


def sales_items(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per payment-item pair for each delivered order.

    The join fans out, so sums count each payment once per item and each item once per payment.
    """
    payments = payments.select("order_id", "payment_type", "payment_value")
    order_payments = payments.join(orders_by_month(orders, is_delivered()), "order_id")
    tiling_plan = plan_strips(payments, items, "order_id")
    return tiled_join(
        order_payments, items.select("order_id", "price"), "order_id", tiling_plan
    ).select("order_id", "customer_id", "payment_type", "payment_value", "price", MONTH)


def deliveries_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per review of a delivered order, with the order's delivery metrics."""
    return deliveries(orders).join(
        reviews.select("order_id", "review_score"), "order_id"
    )


def products_sellers(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per item with a matching product and seller, regardless of order status."""
    seller_cols = ["seller_id", "seller_city", "seller_state"]
    return (
        items.join(sellers.select(*seller_cols), "seller_id")
        .join(products.select("product_id", CATEGORY), "product_id")
        .select("order_id", "product_id", CATEGORY, "price", *seller_cols)
    )


def geo_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order with a matching customer, including the customer's address."""
    customer_cols = [
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ]
    return orders.join(customers, "customer_id").select("order_id", *customer_cols)
