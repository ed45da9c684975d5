"""Delivery times by route, distance and destination. A shipment is a seller's part of an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import days_between
from cartlake.functions.geo import distance_km
from cartlake.functions.numbers import money_sum, percent, ratio
from cartlake.functions.orders import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
    is_late,
    purchase_month,
)
from cartlake.kpi.delivery import lateness_rate
from cartlake.operators.medians import mark_median_bins
from cartlake.operators.shares import with_percentage
from cartlake.plans import gold, rollups
from cartlake.plans.silver import LAT, LNG

PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def delivered_shipments(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    how: str,
) -> DataFrame:
    """Join delivered shipments to sellers and customers; `how="left"` keeps unmatched shipments."""
    origins = sellers.withColumnsRenamed({LAT: "seller_lat", LNG: "seller_lng"})
    deliveries = gold.deliveries(orders, "customer_id").join(
        customers, "customer_id", how
    )
    return (
        rollups.shipments(items)
        .join(origins, "seller_id", how)
        .join(deliveries, "order_id")
    )


def summarize_by_route(shipments: DataFrame) -> DataFrame:
    """Compute mean and exact median delivery days and lateness rate per seller/customer state pair.

    The median comes from a histogram of delivery days, so even high-volume routes need few rows.
    """
    route_columns = ["seller_state", "customer_state"]
    days, count = F.col("delay_days"), F.col("count")
    histogram = (
        shipments.filter(days.isNotNull())
        .groupBy(*route_columns, days)
        .agg(F.count("*").alias("count"), F.count_if("is_late").alias("late"))
    )
    return (
        mark_median_bins(histogram, route_columns, "delay_days")
        .groupBy(*route_columns)
        .agg(
            F.sum(count).alias("shipments"),
            ratio(F.sum(days * count), F.sum(count)).alias("avg_days"),
            F.avg(F.when(F.col("is_middle"), days)).alias("median_days"),
            percent(F.sum("late"), F.sum(count)).alias("lateness_rate_pct"),
        )
    )


def summarize_by_distance(shipments: DataFrame, band_km: int = 250) -> DataFrame:
    """Aggregate delivery days, lateness rate and freight by distance band (null if unknown)."""
    band = (
        F.floor(distance_km("seller_lat", "seller_lng", LAT, LNG) / band_km) * band_km
    )
    return shipments.groupBy(band.cast("int").alias("band_km")).agg(
        F.count("*").alias("shipments"),
        F.avg("delay_days").alias("avg_days"),
        lateness_rate(),
        money_sum("freight_total").alias("freight_total"),
    )


def lateness_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count late deliveries by month and `cause`, with each cause's `percentage` of the month.

    A delay is attributed to the sellers if the carrier received the order after its latest
    shipping deadline.
    """
    deadlines = items.groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("deadline")
    )
    shipped_late = F.col(SHIPPED_AT) > F.col("deadline")
    cause = (
        F.when(shipped_late, "late_handover")
        .when(~shipped_late, "slow_transport")
        .otherwise("unknown")
    )
    causes = (
        orders.filter(is_delivered() & is_late())
        .join(deadlines, "order_id", "left")
        .groupBy(purchase_month().alias(gold.MONTH), cause.alias("cause"))
        .agg(
            F.count("*").alias("late_orders"),
            F.avg(days_between(F.col(PROMISED_AT), F.col(DELIVERED_AT))).alias(
                "avg_days_late"
            ),
        )
    )
    return with_percentage(causes, "late_orders", within=[gold.MONTH])


def duration_percentiles(
    orders: DataFrame, customers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per state using mergeable quantile summaries."""
    days = days_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT))
    estimates = F.percentile_approx(
        days, list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        orders.filter(is_delivered() & F.col(DELIVERED_AT).isNotNull())
        .join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )
