"""Revenue, cart and payment KPIs.

These functions accept gold sales or any rollup of it, so the same code handles both
payment-level sales (each payment counted once) and the analysts' item-level sales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import label_year
from cartlake.functions.numbers import money_sum, ratio
from cartlake.operators.shares import with_percentage
from cartlake.plans.gold import MONTH


def monthly_revenue(sales: DataFrame, amount_col: str = "payment_value") -> DataFrame:
    """Return `monthly_ca` and its `percentage` of the total, ordered by month."""
    monthly_totals = sales.groupBy(MONTH).agg(money_sum(amount_col).alias("monthly_ca"))
    return with_percentage(monthly_totals, "monthly_ca").orderBy(MONTH)


def annual_revenue(sales: DataFrame, amount_col: str = "payment_value") -> DataFrame:
    """Return `annual_ca` and its `percentage` of the total, ordered by year."""
    by_year = sales.groupBy(label_year(F.col(MONTH)).alias("year"))
    return with_percentage(
        by_year.agg(money_sum(amount_col).alias("annual_ca")), "annual_ca"
    ).orderBy("year")


def cart_summary(order_totals: DataFrame, amount_col: str) -> DataFrame:
    """Return `order_count`, `total_revenue` and `average_cart` for orders with a non-null amount.

    Each row counts as one order, unless an `<amount_col>_orders` column provides its order count.
    """
    count_col = f"{amount_col}_orders"
    order_count = (
        F.sum(count_col) if count_col in order_totals.columns else F.count(amount_col)
    )
    return order_totals.agg(
        order_count.alias("order_count"),
        money_sum(amount_col).alias("total_revenue"),
        ratio(F.sum(amount_col), order_count).alias("average_cart"),
    )


def payment_mix(sales: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return the row `count` and `percentage` per payment type, most frequent first.

    For pre-aggregated input, `weight_col` holds the number of source rows each row represents.
    """
    row_count = F.sum(weight_col) if weight_col else F.count("*")
    payment_type_counts = sales.groupBy("payment_type").agg(row_count.alias("count"))
    return with_percentage(payment_type_counts, "count").orderBy(
        F.desc("count"), F.asc_nulls_last("payment_type")
    )


def revenue_by_location(
    paid_orders: DataFrame, customers: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Return each location's `order_count`, `ca` and `percentage` of its parent's revenue.

    `location_cols` lists customer columns from coarsest to finest, such as state then city.
    """
    location_totals = (
        paid_orders.join(customers, "customer_id")
        .groupBy(*location_cols)
        .agg(F.count("*").alias("order_count"), money_sum("paid_total").alias("ca"))
    )
    return with_percentage(location_totals, "ca", within=location_cols[:-1])


def item_revenue_total(item_level_orders: DataFrame) -> DataFrame:
    """Compute `total_ca` and `average_cart` from the distinct item prices in each order."""
    summary = cart_summary(item_level_orders, "distinct_price_total")
    return summary.select(F.col("total_revenue").alias("total_ca"), "average_cart")


def item_revenue_monthly(item_level_orders: DataFrame) -> DataFrame:
    """Compute `monthly_ca` from the distinct item prices in each order."""
    return monthly_revenue(item_level_orders, "distinct_price_total").drop("percentage")


def average_cart_fanout(item_level_orders: DataFrame) -> DataFrame:
    """Compute `average_cart`, counting each payment once per item in its order."""
    return cart_summary(item_level_orders, "fanout_paid").select("average_cart")


def orders_per_payment_type(
    order_payment_types: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Return the `count` of distinct orders per payment type."""
    return payment_mix(order_payment_types, weight_col).drop("percentage")
