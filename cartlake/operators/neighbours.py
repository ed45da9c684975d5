"""Geospatial radius and nearest-neighbour search without a cross join.

Sites are indexed in a hierarchical 3D grid, which each origin traverses from coarse to fine. A cell
entirely within the radius contributes its pre-aggregated weight. A cell is expanded only if it
intersects the radius boundary or could contain the nearest site, which keeps the search efficient
in both dense and sparse regions.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from cartlake.functions.numbers import zero_if_null
from cartlake.sources.scratch import materialize

# Cell edge lengths in earth radii: the whole globe, then about 3,200, 400, 50 and 6 km.
CELL_EDGES = (4.0, 2.0**-1, 2.0**-4, 2.0**-7, 2.0**-10)

# Pad the distance bounds so borderline cells are expanded, not misclassified by rounding errors.
_EPSILON = 1e-9
_AXES = ("x", "y", "z")


def find_nearby_sites(
    origins: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the site weight within a radius and the nearest-site distance for each origin.

    Expects `origins` with (key, lat, lng) and `sites` with (lat, lng, weight). Returns one row per
    origin with `key`, `weight_within` (total weight of sites at most `radius_km` away) and
    `nearest_km` (not limited by the radius). The result is empty if there are no sites.
    """
    chord_radius = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    sites = sites.withColumns(unit_vector("lat", "lng"))
    cells = materialize(_build_grid_cells(sites))

    candidates = origins.select("key", "lat", "lng").withColumns(
        unit_vector("lat", "lng")
    )
    candidates = candidates.withColumns(
        {
            "parent": _cell_id(CELL_EDGES[0]),
            "is_counted": F.lit(False),
            "counted": F.lit(0),
        }
    )
    for level in range(len(CELL_EDGES) - 1):
        children = cells.filter(F.col("level") == level)
        # Broadcast the first level: it has at most 5 x 5 x 5 cells and every origin joins them all.
        candidates = _expand_candidate_cells(
            candidates, F.broadcast(children) if level == 0 else children, chord_radius
        )

    leaf_sites = sites.select(
        _cell_id(CELL_EDGES[-1]).alias("parent"),
        F.col("lat").alias("site_lat"),
        F.col("lng").alias("site_lng"),
        "weight",
    )
    uncounted_weight = F.when(
        ~F.col("is_counted") & (F.col("km") <= radius_km), F.col("weight")
    )
    return (
        candidates.join(leaf_sites, "parent")
        .withColumn("km", distance_km("lat", "lng", "site_lat", "site_lng"))
        .groupBy("key")
        .agg(
            (F.max("counted") + zero_if_null(F.sum(uncounted_weight))).alias(
                "weight_within"
            ),
            F.min("km").alias("nearest_km"),
        )
    )


def _build_grid_cells(sites: DataFrame) -> DataFrame:
    """Compute the total weight and bounding box of the non-empty cells at every grid level."""
    levels = [
        F.struct(
            _cell_id(parent_edge).alias("parent"), _cell_id(child_edge).alias("cell")
        )
        for parent_edge, child_edge in pairwise(CELL_EDGES)
    ]
    return (
        sites.select(
            *_AXES, "weight", F.posexplode(F.array(*levels)).alias("level", "ids")
        )
        .groupBy("level", "ids.parent", "ids.cell")
        .agg(
            F.sum("weight").alias("weight"),
            *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
            *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
        )
    )


def _expand_candidate_cells(
    candidates: DataFrame, children: DataFrame, radius: float
) -> DataFrame:
    """Replace each origin's candidate cells with the child cells that still need searching.

    Every origin retains a cell for its nearest site, so pruning never loses its running total.
    """
    gaps = [
        (F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in _AXES
    ]
    distance_bounds = {
        "near": F.sqrt(sum(F.greatest(*gap, F.lit(0.0)) ** 2 for gap in gaps))
        - _EPSILON,
        "far": F.sqrt(sum(F.least(*gap) ** 2 for gap in gaps)) + _EPSILON,
    }
    min_dist = F.col("near")
    max_dist = F.col("far")
    is_counted = F.col("is_counted")
    origin_window = Window.partitionBy("key")
    added_weight = F.when(
        ~is_counted & (max_dist <= radius), F.col("weight")
    ).otherwise(0)
    state_updates = {
        "parent": F.col("cell"),
        "is_counted": is_counted | (max_dist <= radius),
        "counted": F.col("counted") + F.sum(added_weight).over(origin_window),
        "nearest_at_most": F.min(max_dist).over(origin_window),
    }
    return (
        candidates.join(children, "parent")
        .withColumns(distance_bounds)
        .withColumns(state_updates)
        .filter(
            (~is_counted & (min_dist <= radius))
            | (min_dist <= F.col("nearest_at_most"))
        )
        .select(*candidates.columns)
    )


def _cell_id(edge: float) -> Column:
    x, y, z = (F.floor((F.col(axis) + 1) / edge) for axis in _AXES)
    return F.shiftleft(x, 40) + F.shiftleft(y, 20) + z
