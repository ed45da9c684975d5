"""Tests that compare distributed operators with brute-force results on small, skewed tables."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlake.analytics.baskets import find_product_families
from cartlake.functions.geo import EARTH_RADIUS_KM
from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import count_repeated_pairs, spanning_links
from cartlake.operators.geometric_median import geometric_medians
from cartlake.operators.joins import plan_strips, tiled_join
from cartlake.operators.kmeans import Centroid, weighted_kmeans
from cartlake.operators.medians import exact_medians
from cartlake.operators.neighbours import find_nearby_sites
from cartlake.operators.shares import top_n_with_share
from cartlake.operators.windows import SLICE, with_sliced_windows, slice_by_range
from cartlake.session import temporary_settings
from tests.brute_force import min_mean_distance, mean_distance
from tests.support import assert_same_rows, make_df


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so groups span partitions as they would on a cluster."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def test_sliced_windows_match_native_windows(spark, chance):
    keys = ["hot"] * 6 + ["a", "b", "z"]
    rows = [
        (
            chance.choice(keys),
            seq,
            chance.randint(-5, 5),
            chance.choice(["x", "y", None]),
        )
        for seq in range(600)
    ]
    df = make_df(spark, "key string, turn int, amount int, tag string", rows)
    sliced = slice_by_range(df, ["key"], ["turn"])
    amount, tag = F.col("amount"), F.col("tag")
    actual = with_sliced_windows(
        sliced,
        ["key"],
        sums={"total": amount},
        lags={"before": tag},
        leads={"after": tag},
    )

    window = Window.partitionBy("key").orderBy("turn")
    window_cols = [
        expr.over(window) for expr in (F.sum(amount), F.lag(tag), F.lead(tag))
    ]
    assert sliced.filter(F.col("key") == "hot").select(SLICE).distinct().count() > 3
    assert_same_rows(
        actual.select("turn", "total", "before", "after"),
        df.select("turn", *window_cols).collect(),
    )


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left = [("hot", n) for n in range(120)] + [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    right = [("hot", n) for n in range(90)] + [("a", 4), ("c", 5), (None, 6)]
    inputs = make_df(spark, "key string, x int", left), make_df(
        spark, "key string, y int", right
    )
    joined = tiled_join(*inputs, "key", plan_strips(*inputs, "key", strip_rows=10))
    actual = joined.withColumn("task", F.spark_partition_id()).collect()

    expected = [
        (a, x, y) for (a, x), (b, y) in product(left, right) if a == b and a is not None
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


@pytest.mark.parametrize("cell_width", [0.01, 1000.0])
def test_exact_medians_are_independent_of_cell_width(spark, chance, cell_width):
    groups = {
        "hot": [(chance.gauss(0, 1), float(chance.randint(0, 3))) for _ in range(500)],
        "copies": [(2.5, -2.5)] * 40,
        "one": [(1.0, 2.0)],
        "far apart": [(-80.0, 1e-9), (80.0, -1e-9)],
    }
    points = [(key, *point) for key, group in groups.items() for point in group]
    df = make_df(spark, "key string, x double, y double", points)
    expected = [
        (key, *map(statistics.median, zip(*group))) for key, group in groups.items()
    ]
    assert_same_rows(exact_medians(df, "key", ["x", "y"], cell_width), expected)


def test_repeated_pair_counts_match_brute_force(spark, chance):
    baskets = [chance.sample(range(40), chance.randint(1, 6)) for _ in range(150)]
    baskets += [range(400), range(30, 60), range(30, 60)]
    rows = [
        (f"b{index}", f"i{item:03}") for index, b in enumerate(baskets) for item in b
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        count_repeated_pairs(make_df(spark, "basket string, item string", rows)),
        [
            (f"i{a:03}", f"i{b:03}", count)
            for (a, b), count in counts.items()
            if count >= 2
        ],
    )


def test_finds_all_repeated_pairs_in_two_large_baskets(spark):
    rows = [(basket, f"i{item:04}") for basket in "ab" for item in range(1500)]
    pairs = count_repeated_pairs(make_df(spark, "basket string, item string", rows))
    assert_same_rows(pairs.groupBy("baskets").count(), [(2, math.comb(1500, 2))])


@pytest.mark.parametrize("items", [60, 200])
def test_spanning_links_preserve_connected_components_of_repeated_pairs(
    spark, chance, items
):
    def find_components(edges):
        components = {}
        for a, b in edges:
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
        return set(components.values())

    sizes = [chance.randint(1, 4) for _ in range(120)] + [12, 12, 15, 20]
    baskets = [
        {*chance.sample(range(items), size), chance.choice([0, 1, size])}
        for size in sizes
    ]
    rows = [
        (str(index), str(item))
        for index, basket in enumerate(baskets)
        for item in basket
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    links = spanning_links(make_df(spark, "basket string, item string", rows)).collect()
    assert find_components(links) == find_components(
        map(str, pair) for pair, count in counts.items() if count >= 2
    )


def test_large_identical_orders_form_one_family_with_one_link_per_product(spark):
    rows = [
        (order_id, f"p{product:05}") for order_id in "ab" for product in range(50_000)
    ]
    items = make_df(spark, "order_id string, product_id string", rows)
    assert spanning_links(items.toDF("basket", "item")).count() == 50_000
    assert_same_rows(
        find_product_families(items).drop("product_id").distinct(), [("p00000", 50_000)]
    )


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    connected_components(make_df(spark, "a int, b int", pairwise(range(6))))
    assert len(set(checkpoint_dir.iterdir()) - before) == 1


def test_connected_components_on_chain_star_and_ring_graphs(spark, chance):
    chain = [f"c{n:03}" for n in chance.sample(range(200), 200)]
    star = [f"s{n:03}" for n in range(100)]
    ring = ["r1", "r2", "r3"]
    edges = [
        *pairwise(chain),
        *[(star[50], node) for node in star],
        *pairwise(ring + ring),
    ]
    edges.append(("alone", "alone"))
    assert_same_rows(
        connected_components(make_df(spark, "a string, b string", edges)),
        [
            (node, min(nodes), len(nodes))
            for nodes in (chain, star, ring)
            for node in nodes
        ],
    )


def test_geometric_medians_are_within_tolerance(spark, chance):
    def make_cluster(x, y, size):
        return [(chance.gauss(x, 0.01), chance.gauss(y, 0.01)) for _ in range(size)]

    groups = {
        "strays": make_cluster(-23, -46, 400) + [(0.0, 0.0), (23.0, -46.0)],
        "two towns": make_cluster(-10, -40, 50) + make_cluster(-12, -45, 50),
        "on a point": [(1.0, 1.0)] * 10 + make_cluster(2, 2, 9),
        "copies": [(0.1, 0.7)] * 30,
        "near copies": [
            (-23.5 + n % 5 * 4e-15, 46.6 + n % 3 * 8e-15) for n in range(15)
        ]
        + [(0.0, 0.0)] * 3,
        "pair": [(0.0, 0.0), (3.0, 4.0)],
        "line": [(float(n**2), 5.0) for n in range(7)],
        "one": [(8.0, 9.0)],
    }
    points = [(key, *point) for key, group in groups.items() for point in group]
    df = make_df(spark, "key string, x double, y double", points)
    actual = {row.key: row for row in geometric_medians(df, 0.001).collect()}

    assert actual.keys() == groups.keys()
    assert actual["copies"][1:] == (30, 0.1, 0.7, 0.0)
    for key, row in actual.items():
        group = np.array(groups[key])
        assert row.point_count == len(group)
        assert row.mean_distance == pytest.approx(mean_distance(group, (row.x, row.y)))
        assert row.mean_distance <= min_mean_distance(group) * 1.001


@pytest.mark.parametrize("radius_km", [100.0, 5000.0])
def test_find_nearby_sites_matches_brute_force(spark, chance, radius_km):
    def make_points(count):
        clustered = [
            (chance.gauss(-23, 0.6), chance.gauss(-46, 0.6)) for _ in range(count)
        ]
        scattered = [
            (chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(20)
        ]
        return clustered + scattered

    def haversine_km(a, b):
        lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
        lng_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
        )

    sites = {
        site: chance.randint(1, 9)
        for site in [*make_points(150), (89.9, 0.0), (10.0, 179.9)]
    }
    origins = [*make_points(80), (89.9, 180.0), (10.0, -179.9), (10.0, 179.9)]
    actual = find_nearby_sites(
        make_df(
            spark,
            "key int, lat double, lng double",
            [(n, *p) for n, p in enumerate(origins)],
        ),
        make_df(
            spark,
            "lat double, lng double, weight long",
            [(*p, w) for p, w in sites.items()],
        ),
        radius_km,
    )
    expected = [
        (
            key,
            sum(
                weight
                for site, weight in sites.items()
                if haversine_km(origin, site) <= radius_km
            ),
            min(haversine_km(origin, site) for site in sites),
        )
        for key, origin in enumerate(origins)
    ]
    assert_same_rows(actual, expected)


def test_kmeans_assigns_ties_to_first_centroid_and_keeps_empty_clusters(spark):
    points = make_df(
        spark, "x double, y double, weight long", [(0.0, 0.0, 3), (-4.0, 0.0, 1)]
    )
    centroids = weighted_kmeans(
        points, [Centroid(-1.0, 0.0), Centroid(1.0, 0.0)], iterations=5
    )
    assert centroids == [Centroid(-1.0, 0.0, 4), Centroid(1.0, 0.0, 0)]


def test_top_n_breaks_ties_by_key_and_computes_share_of_grand_total(spark):
    groups = [("b", 30), (None, 30), ("a", 30), ("c", 10), ("d", None)]
    actual = top_n_with_share(
        make_df(spark, "key string, amount long", groups), "key", "amount", limit=3
    )
    assert_same_rows(
        actual, [("a", 30, 30.0), ("b", 30, 30.0), (None, 30, 30.0)], ordered=True
    )
