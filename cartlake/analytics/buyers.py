"""Buyer analytics. Buyers are keyed by `customer_unique_id`, as `customer_id` is per order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.dates import month_number, numbered_month_label
from cartlake.functions.numbers import money_sum, zero_if_null, percent
from cartlake.functions.orders import PURCHASED_AT, is_sale
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.plans.gold import MONTH, orders_by_month
from cartlake.quality.profile import SKETCH_BITS
from cartlake.sources.scratch import materialize

MAX_RFM_SCORE = 5


def compute_cohort_retention(paid_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active buyers, revenue and retention for each first-order-month cohort."""
    active_months = (
        paid_orders.join(customers, "customer_id")
        .groupBy("customer_unique_id", month_number(F.col(PURCHASED_AT)).alias("month"))
        .agg(money_sum("paid_total").alias("ca"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    # Every buyer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return (
        active_months.withColumn("cohort", first_month)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("buyers"), money_sum("ca").alias("ca"))
        .select(
            numbered_month_label(F.col("cohort")).alias("cohort_month"),
            "months_since",
            "buyers",
            "ca",
            percent(F.col("buyers"), cohort_size).alias("retention_pct"),
        )
    )


def compute_rfm_scores(paid_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) values and scores for each buyer.

    Recency and monetary scores use the exact share of buyers ranked lower, so ties score equally.
    """
    buyers = materialize(
        paid_orders.join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max(PURCHASED_AT).cast("date").alias("last_day"),
            F.count("*").alias("order_count"),
            zero_if_null(money_sum("paid_total")).alias("ca"),
        )
    )
    return buyers.select(
        "customer_unique_id",
        F.datediff(buyers.agg(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        "order_count",
        "ca",
        _quantile_score(buyers, "last_day").alias("recency_score"),
        F.least("order_count", F.lit(MAX_RFM_SCORE))
        .cast("int")
        .alias("frequency_score"),
        _quantile_score(buyers, "ca").alias("monetary_score"),
    )


def _quantile_score(buyers: DataFrame, measure: str) -> Column:
    """Score `measure` by quantile, using histogram thresholds to avoid a sort or join on buyers."""
    histogram = slice_by_range(buyers.groupBy(measure).count(), [], [measure])
    count_below = F.col("so_far") - F.col("count")
    total_buyers = histogram.agg(F.sum("count")).scalar()
    quantiles = range(1, MAX_RFM_SCORE)
    thresholds = (
        with_sliced_windows(histogram, [], sums={"so_far": F.col("count")})
        .withColumn(
            "step", F.call_function("div", count_below * MAX_RFM_SCORE, total_buyers)
        )
        .agg(
            *(
                F.min(F.when(F.col("step") >= quantile, F.col(measure)))
                for quantile in quantiles
            )
        )
        .first()
    )
    conditions = [
        F.col(measure) >= threshold for threshold in thresholds if threshold is not None
    ]
    return sum((condition.cast("int") for condition in conditions), F.lit(1))


def buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers for each state and month."""
    return (
        orders_by_month(orders, is_sale())
        .join(customers, "customer_id")
        .groupBy("customer_state", MONTH)
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(F.xxhash64("customer_unique_id"), SKETCH_BITS).alias(
                "buyers"
            ),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by state and month, by each alone, and overall."""
    levels = F.lit(["state_month", "state", "month", "all"])
    return (
        sketches.cube("customer_state", MONTH)
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("level", "customer_state", MONTH, "order_count", "approx_buyers")
    )
