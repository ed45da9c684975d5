"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node merges into the neighbour with the smallest hash, which shrinks the graph by a constant
factor. The number of iterations is therefore logarithmic even for long chains, and each iteration
processes less data than the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import join_aggregate
from cartlake.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each non-isolated node in a two-column edge list.

    The component ID is the smallest node ID in the component.
    """
    edges = materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(materialize(_choose_leaders(edges, seed=len(leader_maps))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leader_maps[-1]))
        release(previous_edges)

    leaders = materialize(reduce(_propagate_leaders, reversed(leader_maps)))
    release(edges, *leader_maps)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(leaders, components, "leader").drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_priority = F.least(hash_priority("a"), hash_priority("b")).alias("winner")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_priority)
    return endpoints.groupBy("node").agg(F.min("winner")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_cols = ("leader_a", "leader_b")
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter(F.col("leader_a") != F.col("leader_b"))
        .select(F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b"))
        .distinct()
    )


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace an earlier iteration's leaders with the leaders they later merged into."""
    joined = earlier.join(later.toDF("leader", "final"), "leader", "left")
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))
