"""The order fact table and the daily order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import zero_if_null, ratio
from cartlake.functions.orders import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    delivery_days,
    is_late,
    is_sale,
    purchase_month,
)
from cartlake.plans import rollups
from cartlake.plans.gold import MONTH


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per order, joined to its pre-aggregated items, payments and reviews."""
    return (
        orders.join(customers, "customer_id", "left")
        .join(rollups.item_totals(items), "order_id", "left")
        .join(rollups.payment_totals(payments), "order_id", "left")
        .join(rollups.review_totals(reviews), "order_id", "left")
        .select(
            "order_id",
            "order_status",
            purchase_month().alias(MONTH),
            "customer_state",
            zero_if_null("item_count").alias("item_count"),
            zero_if_null("seller_count").alias("seller_count"),
            "item_total",
            "freight_total",
            zero_if_null("payment_count").alias("payment_count"),
            "paid_total",
            zero_if_null("review_count").alias("review_count"),
            ratio(F.col("score_total"), F.col("score_count")).alias("avg_review_score"),
            delivery_days().alias("delay_days"),
            is_late().alias("is_late"),
        )
    )


def daily_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders awaiting delivery, and how many are overdue, per day and customer state.

    To avoid exploding orders into one row per open day, each order emits at most three deltas.
    The running sum of these deltas needs only one row per state and day.
    """
    sales = orders.filter(is_sale())
    end_date_exclusive = sales.agg(F.max(F.col(PURCHASED_AT).cast("date")) + 1).scalar()
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = _backlog_deltas(
        sales.join(customers, "customer_id", "left")
    ).select(
        "day",
        F.least(F.lead("day").over(state_window), end_date_exclusive).alias("until"),
        "customer_state",
        F.sum("open").over(state_window).alias("open_orders"),
        F.sum("overdue").over(state_window).alias("overdue_orders"),
    )
    return (
        running_totals.filter(
            (F.col("open_orders") > 0) & (F.col("day") < F.col("until"))
        )
        .withColumn("day", F.explode(F.sequence("day", F.col("until") - 1)))
        .drop("until")
    )


def _backlog_deltas(orders: DataFrame) -> DataFrame:
    def make_delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("open"),
            overdue_delta.alias("overdue"),
        )

    purchased_on = F.col(PURCHASED_AT).cast("date")
    delivered_on = F.col(DELIVERED_AT).cast("date")
    overdue_from = F.greatest(purchased_on, F.col(PROMISED_AT).cast("date") + 1)
    becomes_overdue = F.col(PROMISED_AT).isNotNull() & (
        delivered_on.isNull() | (overdue_from < delivered_on)
    )
    deltas = F.array(
        make_delta(purchased_on, 1, F.lit(0)),
        make_delta(F.when(becomes_overdue, overdue_from), 0, F.lit(1)),
        make_delta(delivered_on, -1, -becomes_overdue.cast("int")),
    )
    return (
        orders.filter(delivered_on.isNull() | (delivered_on > purchased_on))
        .select("customer_state", F.inline(deltas))
        .dropna(subset=["day"])
        .groupBy("customer_state", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
