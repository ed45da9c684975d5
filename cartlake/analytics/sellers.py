"""Seller delivery performance, both overall and as of each purchase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_sum, zero_if_null, percent, ratio
from cartlake.functions.orders import DELIVERED_AT, PURCHASED_AT, is_delivered, is_late
from cartlake.kpi.delivery import lateness_rate
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.plans import gold, rollups


def scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's revenue, lateness rate and average review score on delivered orders."""
    deliveries = gold.deliveries(orders).join(
        rollups.review_totals(reviews), "order_id", "left"
    )
    seller_metrics = (
        rollups.shipments(items)
        .join(deliveries, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("item_count").alias("item_count"),
            money_sum("item_total").alias("ca"),
            F.count("*").alias("order_count"),
            lateness_rate(),
            ratio(F.sum("score_total"), F.sum("score_count")).alias("avg_review_score"),
        )
    )
    totals = {name: zero_if_null(name) for name in ("item_count", "ca", "order_count")}
    all_sellers = sellers.select("seller_id", "seller_state")
    return all_sellers.join(seller_metrics, "seller_id", "left").withColumns(totals)


def compute_rolling_delivery_stats(
    orders: DataFrame, items: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Summarize each seller's other deliveries in the lookback window before each of their orders.

    To avoid a self-join on orders, each delivery emits a +1 event at delivery time and a -1 event
    `lookback_days` later. Each purchase takes the running sum of the seller's events.
    """
    purchased_at = F.col(PURCHASED_AT)
    delivered_at = F.when(is_delivered(), F.col(DELIVERED_AT))
    expires_at = delivered_at + F.make_dt_interval(F.lit(lookback_days))
    late_flag = is_late().cast("int")

    def make_event(event_time: Column, delta: int, order_id: Column) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(delta).alias("step"),
            order_id.alias("order_id"),
        )

    null_order_id = F.lit(None).cast("string")
    order_events = F.array(
        make_event(purchased_at, 0, F.col("order_id")),
        make_event(delivered_at, 1, null_order_id),
        make_event(expires_at, -1, null_order_id),
    )
    # An order whose delivery timestamp precedes its purchase would count in its own window.
    in_own_window = zero_if_null(
        ((delivered_at < purchased_at) & (purchased_at <= expires_at)).cast("int")
    )
    events = (
        rollups.shipments(items)
        .join(orders, "order_id")
        .select(
            "seller_id",
            late_flag.alias("late"),
            in_own_window.alias("own"),
            F.inline(order_events),
        )
        .dropna(subset=["at"])
    )

    # On timestamp ties, purchases (delta 0) sort first and see the counts before they change.
    delta, self_count = F.col("step"), F.col("own")
    running_totals = with_sliced_windows(
        slice_by_range(events, ["seller_id"], ["at", F.abs(delta), "order_id"]),
        ["seller_id"],
        sums={"deliveries": delta, "late_deliveries": delta * F.col("late")},
    )
    stats = running_totals.filter(delta == 0).select(
        "order_id",
        "seller_id",
        (F.col("deliveries") - self_count).alias("prior_orders"),
        (F.col("late_deliveries") - self_count * F.col("late")).alias("prior_late"),
    )
    return stats.withColumn(
        "prior_late_pct", percent(F.col("prior_late"), F.col("prior_orders"))
    )
