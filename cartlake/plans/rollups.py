"""Rollups that pre-aggregate silver tables by order, product or seller before joining.

Use these for reports that do not need individual payments or items. Partial aggregation reduces
even a heavily skewed order to one row per task before the shuffle, and joining payments to items
causes no fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import MONEY_TOTAL, money_sum
from cartlake.functions.orders import PURCHASED_AT, is_delivered, is_sale
from cartlake.plans.gold import MONTH, orders_by_month


def payment_totals(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `payment_count` and `paid_total`, grouped by order and any `group_cols`."""
    return payments.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("payment_count"),
        money_sum("payment_value").alias("paid_total"),
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Compute item counts and totals per order. Spark prunes any unused aggregates."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        money_sum("price").alias("item_total"),
        money_sum("freight_value").alias("freight_total"),
        F.sum_distinct("price").alias("distinct_price_total"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Compute `review_count`, `score_count` and `score_total` per order."""
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.count("review_score").alias("score_count"),
        F.sum("review_score").alias("score_total"),
    )


def shipments(items: DataFrame) -> DataFrame:
    """Compute the item count, price total and freight total per order and seller."""
    return items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("item_count"),
        money_sum("price").alias("item_total"),
        money_sum("freight_value").alias("freight_total"),
    )


def paid_orders(orders: DataFrame, payments: DataFrame, *group_cols: str) -> DataFrame:
    """Return `payment_totals` for the orders in gold sales, with customer and purchase time."""
    sales_orders = orders.filter(is_sale()).select(
        "order_id", "customer_id", PURCHASED_AT
    )
    return sales_orders.join(payment_totals(payments, *group_cols), "order_id")


def item_level_orders(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Total item-level sales by order, counting payments once per item and distinct prices once."""
    fanout_paid = (F.col("paid_total") * F.col("item_count")).cast(MONEY_TOTAL)
    return (
        orders_by_month(orders, is_delivered())
        .join(payment_totals(payments), "order_id")
        .join(item_totals(items), "order_id")
        .withColumn("fanout_paid", fanout_paid)
    )


def item_level_payment_types(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute the item-level sales row count (`rows`) per order and payment type."""
    return (
        orders.filter(is_delivered())
        .join(payment_totals(payments, "payment_type"), "order_id")
        .join(item_totals(items), "order_id")
        .select(
            "order_id",
            "payment_type",
            (F.col("payment_count") * F.col("item_count")).alias("rows"),
        )
    )


def distinct_item_prices(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the distinct prices per order in item-level sales, without building that table."""
    paid_order_ids = payments.select("order_id").distinct()
    eligible_orders = orders_by_month(orders, is_delivered()).join(
        paid_order_ids, "order_id"
    )
    prices = items.select("order_id", "price").distinct()
    return prices.join(eligible_orders, "order_id").select("order_id", MONTH, "price")


def item_level_months(sales_items: DataFrame) -> DataFrame:
    """Roll up item-level sales to monthly `item_level_orders` amounts and their order counts."""
    order_totals = sales_items.groupBy("order_id", MONTH).agg(
        money_sum("payment_value").alias("fanout_paid"),
        F.sum_distinct("price").alias("distinct_price_total"),
    )
    amount_cols = order_totals.columns[2:]
    return order_totals.groupBy(MONTH).agg(
        *(money_sum(column).alias(column) for column in amount_cols),
        *(F.count(column).alias(f"{column}_orders") for column in amount_cols),
    )


def item_level_payment_type_totals(sales_items: DataFrame) -> DataFrame:
    """Count item-level sales `rows` and distinct `orders` per payment type."""
    return sales_items.groupBy("payment_type").agg(
        F.count("*").alias("rows"), F.count_distinct("order_id").alias("orders")
    )


def seller_revenue(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Sum `price` per seller over the items included in gold products_sellers."""
    matched_items = items.join(products, "product_id", "left_semi")
    totals = matched_items.groupBy("seller_id").agg(money_sum("price").alias("price"))
    return totals.join(sellers, "seller_id")


def product_revenue(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Sum `price` per product over the items included in gold products_sellers."""
    matched_items = items.join(sellers, "seller_id", "left_semi")
    totals = matched_items.groupBy("product_id").agg(money_sum("price").alias("price"))
    return totals.join(products, "product_id")
