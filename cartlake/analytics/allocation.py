"""Pro rata allocation of order payments to products and sellers, exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import MONEY_TOTAL, money_sum, zero_if_null
from cartlake.functions.orders import purchase_month
from cartlake.operators.joins import join_aggregate
from cartlake.operators.windows import with_sliced_windows, slice_by_range
from cartlake.plans.gold import MONTH
from cartlake.sources.scratch import materialize

_LINE_KEY_COLUMNS = ("order_id", "product_id", "seller_id")


def allocate_payments(paid_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `billed` and allocated `paid` amounts per paid order, product and seller.

    Payments are split in proportion to the billed amounts, or equally if none is positive. Shares
    are truncated to cents and leftover cents are assigned by the largest remainder method, so each
    order reconciles exactly. An order without items gets one line for its full amount, with a null
    product and seller.
    """
    allocations = materialize(_compute_base_allocations(paid_orders, items))
    remainder = F.col("lost")

    # Rank only lines with a remainder, using range slices to scale to orders of any size.
    truncated = allocations.filter(remainder > 0)
    leftover_cents = truncated.groupBy("order_id").agg(
        _integer_divide(F.sum(remainder), F.max("weights")).alias("spare")
    )
    sliced = slice_by_range(
        truncated, ["order_id"], [remainder.desc(), *_LINE_KEY_COLUMNS[1:]]
    )
    ranked = with_sliced_windows(sliced, ["order_id"], sums={"rank": F.lit(1)})
    adjusted = join_aggregate(ranked, leftover_cents, "order_id").withColumn(
        "cents", F.col("cents") + (F.col("rank") <= F.col("spare")).cast("int")
    )

    paid = (
        (F.col("cents") * F.col("sign") * Decimal("0.01"))
        .cast(MONEY_TOTAL)
        .alias("paid")
    )
    lines = allocations.filter(remainder == 0).unionByName(
        adjusted.select(allocations.columns)
    )
    return lines.select(*_LINE_KEY_COLUMNS, MONTH, "billed", paid)


def _compute_base_allocations(paid_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Split each line's share into `sign`, whole `cents` and a `lost` / `weights` cent fraction."""
    billed = money_sum(zero_if_null("price") + zero_if_null("freight_value")).alias(
        "billed"
    )
    lines = items.groupBy(*_LINE_KEY_COLUMNS).agg(billed)
    weight = _to_cents(F.greatest("billed", F.lit(0)))
    totals = lines.groupBy("order_id").agg(
        F.sum(weight).alias("total"), F.count("*").alias("lines")
    )
    orders = paid_orders.join(totals, "order_id", "left").withColumn(
        MONTH, purchase_month()
    )

    is_billed = F.col("total") > 0
    amount = zero_if_null("paid_total")
    weighted_cents = _to_cents(F.abs(amount)) * F.when(is_billed, weight).otherwise(1)
    total_weight = F.when(is_billed, F.col("total")).otherwise(
        F.coalesce("lines", F.lit(1))
    )
    orders_without_items = orders.filter(F.col("lines").isNull())
    return (
        join_aggregate(lines, orders, "order_id")
        .unionByName(orders_without_items, allowMissingColumns=True)
        .select(
            *_LINE_KEY_COLUMNS,
            MONTH,
            zero_if_null("billed").alias("billed"),
            F.signum(amount).cast("int").alias("sign"),
            _integer_divide(weighted_cents, total_weight).alias("cents"),
            (weighted_cents % total_weight).alias("lost"),
            total_weight.alias("weights"),
        )
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(18,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
