"""Exact detection of items that co-occur in two or more baskets, without a full self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import join_aggregate, tiled_join
from cartlake.sources.scratch import materialize


def count_repeated_pairs(members: DataFrame) -> DataFrame:
    """Aggregate distinct (basket, item) rows to (item_a, item_b, baskets), with item_a < item_b.

    Only pairs sharing at least two baskets are returned. The smaller of two shared baskets cannot
    be either item's largest, so each item's largest basket can be excluded from the self-join
    without losing a pair. This prunes very large baskets. One lookup per candidate pair then
    restores the exact count.
    """
    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    multi_item_baskets = materialize(
        join_aggregate(members, basket_sizes.filter(F.col("size") > 1), "basket")
    )
    largest_baskets = multi_item_baskets.groupBy("item").agg(
        F.max(F.struct("size", "basket")).alias("largest")
    )
    pruned = materialize(
        join_aggregate(multi_item_baskets, largest_baskets, "item")
        .filter(F.col("basket") != F.col("largest.basket"))
        .select("basket", "item", "largest")
    )

    # Only the smaller of the two excluded baskets can contain both items. It is known to contain
    # the item it was excluded for, so look up the other item.
    a_has_smaller_basket = F.col("largest_a") <= F.col("largest_b")
    candidates = (
        tiled_join(
            pruned.toDF("basket", "item_a", "largest_a"),
            pruned.toDF("basket", "item_b", "largest_b"),
            "basket",
        )
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy(
            "item_a",
            "item_b",
            F.least("largest_a", "largest_b")["basket"].alias("basket"),
            F.when(a_has_smaller_basket, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("item"),
        )
        .count()
    )
    basket_count = F.col("count") + F.col("size").isNotNull().cast("int")
    return (
        candidates.join(multi_item_baskets, ["basket", "item"], "left")
        .select("item_a", "item_b", basket_count.alias("baskets"))
        .filter(F.col("baskets") >= 2)
    )


def spanning_links(members: DataFrame) -> DataFrame:
    """Return a sparse edge list with the same connected components as `count_repeated_pairs`.

    Two items sharing two baskets form a 4-cycle, and each cycle is found from its highest-degree
    node (Chiba and Nishizeki, 1985). If that node is an item, it links to the opposite item. If it
    is a basket, all items it shares with the opposite basket link to the smallest of them. Two
    identical orders of n products therefore produce n edges instead of n^2 / 2.
    """
    ranked = members
    for node_col in ("basket", "item"):
        degrees = (
            members.groupBy(node_col)
            .agg(F.count("*").alias("degree"))
            .filter("degree > 1")
        )
        rank = F.struct(
            "degree", F.lit(node_col).alias("kind"), F.col(node_col).alias("id")
        )
        ranked = (
            join_aggregate(ranked, degrees, node_col)
            .withColumn(node_col, rank)
            .drop("degree")
        )

    edges = materialize(ranked)
    item_pairs = (
        _ranked_two_hop_paths(edges, "item", via="basket").groupBy("top", "end").count()
    )
    shared_items = materialize(_ranked_two_hop_paths(edges, "basket", via="item"))
    hubs = shared_items.groupBy("top", "end").agg(
        F.min("via").alias("hub"), F.count("*").alias("items")
    )
    star_edges = join_aggregate(
        shared_items, hubs.filter("items > 1"), ["top", "end"]
    ).select("via", "hub")
    return item_pairs.filter("count > 1").drop("count").union(star_edges).distinct()


def _ranked_two_hop_paths(edges: DataFrame, endpoint_col: str, via: str) -> DataFrame:
    """Return the node IDs (top, via, end) of each two-hop path whose first node ranks highest."""
    second_hops = edges.select(F.col(f"{via}.id").alias("via"), endpoint_col)
    first_hops = edges.filter(F.col(endpoint_col) > F.col(via)).select(
        F.col(f"{via}.id").alias("via"), endpoint_col
    )
    paths = tiled_join(
        first_hops.toDF("via", "top"), second_hops.toDF("via", "end"), "via"
    )
    return paths.filter(F.col("end") < F.col("top")).select(
        F.col("top.id").alias("top"), "via", F.col("end.id").alias("end")
    )
