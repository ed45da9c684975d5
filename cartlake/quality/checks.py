"""Data quality checks for orders, payments and geolocation, run before silver cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.dates import seconds_between
from cartlake.functions.numbers import MONEY_TOTAL, money_sum, zero_if_null
from cartlake.functions.orders import (
    APPROVED_AT,
    DELIVERED_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    is_delivered,
)
from cartlake.plans import silver

# Order lifecycle stages in chronological order, mapped to their timestamp columns.
ORDER_STAGES = {
    "purchase": PURCHASED_AT,
    "approval": APPROVED_AT,
    "carrier": SHIPPED_AT,
    "customer": DELIVERED_AT,
}


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def nulls_by_status(orders: DataFrame) -> DataFrame:
    """Count null approval, carrier and delivery timestamps per order status."""
    null_counts = [
        _count_nulls(APPROVED_AT).alias("null_approved"),
        _count_nulls(SHIPPED_AT).alias("null_carrier"),
        _count_nulls(DELIVERED_AT).alias("null_customer"),
    ]
    return orders.groupBy("order_status").agg(*null_counts).orderBy("order_status")


def delivered_gaps(orders: DataFrame) -> DataFrame:
    """Return a single row counting delivered orders and how many are missing each timestamp."""
    return orders.filter(is_delivered()).agg(
        F.count("*").alias("delivered_orders"),
        _count_nulls(APPROVED_AT).alias("without_approval"),
        _count_nulls(SHIPPED_AT).alias("without_carrier_date"),
        _count_nulls(DELIVERED_AT).alias("without_customer_date"),
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Find order stages whose timestamp is earlier than the previous non-null stage timestamp."""
    transitions = []
    previous = F.lit(None).cast("struct<stage:string,at:timestamp_ntz>")
    for stage, column in ORDER_STAGES.items():
        current = F.struct(F.lit(stage).alias("stage"), F.col(column).alias("at"))
        transitions.append(
            F.struct(current.alias("current"), previous.alias("previous"))
        )
        previous = F.when(F.col(column).isNotNull(), current).otherwise(previous)
    seconds_early = seconds_between(F.col("current.at"), F.col("previous.at"))
    return (
        orders.select("order_id", "order_status", F.inline(F.array(*transitions[1:])))
        .filter(F.col("current.at") < F.col("previous.at"))
        .select(
            "order_id",
            "order_status",
            "current.stage",
            F.col("previous.stage").alias("previous_stage"),
            F.floor(seconds_early).cast("long").alias("seconds_early"),
        )
    )


def zero_payments(bronze_payments: DataFrame) -> DataFrame:
    """Return typed payments whose value rounds to zero, without recoding the payment type."""
    # The range filter can be pushed down to the scan, so only a few values are cast to decimal.
    near_zero = bronze_payments.filter(F.col("payment_value").between(-0.01, 0.01))
    return silver.typed(near_zero).filter(F.col("payment_value") == 0)


def find_unreconciled_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose payments differ from price plus freight, or that lack items or payments."""
    charge = zero_if_null("price") + zero_if_null("freight_value")
    entries = items.select("order_id", charge.alias("billed")).unionByName(
        payments.select("order_id", zero_if_null("payment_value").alias("paid")),
        allowMissingColumns=True,
    )
    billed, paid = F.col("billed"), F.col("paid")
    finding = (
        F.when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    return (
        entries.groupBy("order_id")
        .agg(money_sum(billed).alias("billed"), money_sum(paid).alias("paid"))
        .withColumns(
            {"difference": (paid - billed).cast(MONEY_TOTAL), "finding": finding}
        )
        .dropna(subset=["finding"])
    )


def repeated_zips(geolocation: DataFrame) -> DataFrame:
    """Return duplicate zip prefixes with their row `count`."""
    return geolocation.groupBy(silver.ZIP_PREFIX).count().filter(F.col("count") > 1)


def geo_reduction(geolocation: DataFrame) -> DataFrame:
    """Return a single row of geolocation row counts before and after grouping by zip prefix."""
    prefix_counts = geolocation.groupBy(silver.ZIP_PREFIX).count()
    return prefix_counts.agg(
        zero_if_null(F.sum("count")).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )


def normalize_for_dedup(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalize source amounts and payment types as silver does, for counting duplicates."""
    rounded = {name: silver.cast_money_to_decimal(df) for name, df in tables.items()}
    return rounded | {"payments": silver.recode_payment_types(rounded["payments"])}
