"""Market basket analysis. A basket is the set of distinct products in an order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import count_repeated_pairs, spanning_links
from cartlake.operators.joins import join_aggregate
from cartlake.sources.scratch import materialize, materialize_result


def _get_basket_items(items: DataFrame) -> DataFrame:
    return materialize(
        items.select("order_id", "product_id").toDF("basket", "item").distinct()
    )


def find_frequent_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their `lift`."""
    basket_items = _get_basket_items(items)
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = count_repeated_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = join_aggregate(
        pairs, item_counts.toDF("product_a", "orders_a"), "product_a"
    )
    pairs = join_aggregate(
        pairs, item_counts.toDF("product_b", "orders_b"), "product_b"
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders").cast("double") * basket_count / lift_denominator
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Assign each sold product to a family: its connected component in the frequent-pair graph."""
    basket_items = _get_basket_items(items)
    components = connected_components(materialize_result(spanning_links, basket_items))
    products = basket_items.select(F.col("item").alias("node")).distinct()
    return products.join(components, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )
