"""Silver-to-gold reconciliation of the rows dropped by filters and inner joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import money_sum
from cartlake.functions.orders import is_delivered, is_sale
from cartlake.operators.stacking import union_all
from cartlake.plans.catalog import Catalog

KEPT = "kept"


def gold_coverage(catalog: Catalog) -> DataFrame:
    """Count the rows of each gold table's base silver table by `outcome`.

    The outcome is 'kept' or the first matching drop reason, so the 'kept' count equals the gold
    row count and all outcomes sum to the silver row count. `amount` is the monetary total, where
    applicable.
    """

    def join_lookups(table_name: str, *entities: str) -> DataFrame:
        df = catalog.silver(table_name)
        for entity in entities:
            lookup = catalog.silver(f"{entity}s").withColumn(
                f"known_{entity}", F.lit(True)
            )
            df = df.join(lookup, f"{entity}_id", "left")
        return df

    has_no_status = F.col("order_status").isNull()
    sale_reason = (
        _unmatched_reason("order")
        .when(has_no_status, "no_status")
        .when(~is_sale(), "canceled")
    )
    review_reason = _unmatched_reason("order").when(
        has_no_status | ~is_delivered(), "not_delivered"
    )
    item_reason = F.coalesce(_unmatched_reason("seller"), _unmatched_reason("product"))
    items = join_lookups("order_items", "seller", "product")
    return union_all(
        [
            _count_by_outcome(
                "sales", join_lookups("payments", "order"), sale_reason, "payment_value"
            ),
            _count_by_outcome(
                "deliveries_reviews", join_lookups("reviews", "order"), review_reason
            ),
            _count_by_outcome("products_sellers", items, item_reason, "price"),
            _count_by_outcome(
                "geo_customers",
                join_lookups("orders", "customer"),
                _unmatched_reason("customer"),
            ),
        ]
    )


def _unmatched_reason(entity: str) -> Column:
    return F.when(F.col(f"known_{entity}").isNull(), f"unknown_{entity}")


def _count_by_outcome(
    gold_table: str, df: DataFrame, reason: Column, amount_col: str | None = None
) -> DataFrame:
    group_cols = [
        F.lit(gold_table).alias("gold_table"),
        F.coalesce(reason, F.lit(KEPT)).alias("outcome"),
    ]
    amount_aggs = [money_sum(amount_col).alias("amount")] if amount_col else []
    return df.groupBy(*group_cols).agg(F.count("*").alias("row_count"), *amount_aggs)
