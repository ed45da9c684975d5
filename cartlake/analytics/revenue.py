"""Revenue cube, daily revenue trend and comparison of revenue definitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.numbers import MONEY_TOTAL, money_sum, zero_if_null, ratio
from cartlake.functions.orders import (
    PURCHASED_AT,
    is_delivered,
    is_sale,
    purchase_month,
)
from cartlake.plans import rollups
from cartlake.plans.gold import MONTH


def cube(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of payments, orders and revenue over year, customer state and payment type.

    An order has one year and one state but may have several payment types. Flagging one type per
    order makes exact order counts additive, so only the small pre-aggregated result is expanded
    into the eight grouping sets.
    """
    dimensions = ["year", "customer_state", "payment_type"]
    type_number = F.row_number().over(
        Window.partitionBy("order_id").orderBy("payment_type")
    )
    payments_by_type = rollups.payment_totals(payments, "payment_type").withColumn(
        "type_number", type_number
    )
    base_aggregates = (
        orders.filter(is_sale())
        .select("order_id", "customer_id", F.year(PURCHASED_AT).alias("year"))
        .join(customers, "customer_id", "left")
        .join(payments_by_type, "order_id")
        .groupBy(*dimensions)
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.count("*").alias("orders_with_type"),
            F.count_if(F.col("type_number") == 1).alias("orders"),
            money_sum("paid_total").alias("ca"),
        )
    )
    is_type_rollup = F.grouping("payment_type") == 1
    order_count = F.when(is_type_rollup, F.sum("orders")).otherwise(
        F.sum("orders_with_type")
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("payment_count").alias("payment_count"),
            order_count.alias("order_count"),
            money_sum("ca").alias("ca"),
        )
        .select("level", *dimensions, "payment_count", "order_count", "ca")
    )


def daily_trend(paid_orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with a seven-day moving average and year-to-date total.

    The window functions process one row per day, regardless of order volume.
    """
    daily_totals = paid_orders.groupBy(
        F.col(PURCHASED_AT).cast("date").alias("sold_on")
    ).agg(F.count("*").alias("order_count"), F.sum("paid_total").alias("ca"))
    gap_end_date = F.coalesce(
        F.lead("sold_on").over(Window.orderBy("sold_on")) - 1, "sold_on"
    )
    has_sales = F.col("day") == F.col("sold_on")
    gap_filled = (
        daily_totals.withColumn("quiet_until", gap_end_date)
        .withColumn("day", F.explode(F.sequence("sold_on", "quiet_until")))
        .select(
            "day",
            zero_if_null(F.when(has_sales, F.col("order_count"))).alias("order_count"),
            zero_if_null(F.when(has_sales, F.col("ca"))).cast(MONEY_TOTAL).alias("ca"),
        )
    )
    rolling_window = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy(F.year("day")).orderBy("day")
    return gap_filled.select(
        "*",
        ratio(
            F.sum("ca").over(rolling_window), F.count("*").over(rolling_window)
        ).alias("ca_7d_avg"),
        F.sum("ca").over(ytd_window).cast(MONEY_TOTAL).alias("ca_year_to_date"),
    )


def definition_gap(
    orders: DataFrame, payments: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute revenue per purchase month under each definition used in the reports."""

    def sum_if(condition: Column, amount: Column) -> Column:
        return zero_if_null(money_sum(F.when(condition, amount)))

    paid = F.col("paid_total")
    is_item_sale = (
        is_delivered() & (F.col("payment_count") > 0) & (F.col("item_count") > 0)
    )
    return (
        orders.join(rollups.payment_totals(payments), "order_id", "left")
        .join(rollups.item_totals(items), "order_id", "left")
        .groupBy(purchase_month().alias(MONTH))
        .agg(
            sum_if(is_sale(), paid).alias("paid_revenue"),
            sum_if(is_item_sale, paid).alias("delivered_paid"),
            sum_if(is_item_sale, paid * F.col("item_count")).alias("fanout_paid"),
            sum_if(is_item_sale, F.col("item_total")).alias("item_revenue"),
            sum_if(is_item_sale, F.col("distinct_price_total")).alias(
                "distinct_price_revenue"
            ),
        )
    )
