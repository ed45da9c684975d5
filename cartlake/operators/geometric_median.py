"""Geometric medians: the position that minimizes the mean distance to each group of 2D points."""

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators import weiszfeld
from cartlake.operators.stacking import union_all
from cartlake.sources.scratch import materialize, materialized

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(weiszfeld)

RINGS_PER_DOUBLING = 4
MAX_PASSES = 50


def geometric_medians(points: DataFrame, tolerance: float) -> DataFrame:
    """Aggregate (key, x, y) to (key, point_count, x, y, mean_distance). Keys must be strings.

    Each mean distance is guaranteed to be within a relative `tolerance` of the minimum. A group's
    points are never collected into one task: each pass aggregates them map-side around the current
    estimate to refine it, and only the aggregates are shuffled.
    """
    # Accuracy is limited by the floating-point precision of the coordinates.
    resolution = F.hypot("x", "y") * 4 * math.ulp(1.0)
    has_converged = (
        F.col("mean_distance") <= F.col("floor") * (1 + tolerance) + resolution
    )
    with materialized(
        points.groupBy("key").agg(_clamped_mean("x"), _clamped_mean("y"))
    ) as means:
        passes = [materialize(_refine_estimates(points, means, tolerance))]
    while not (unconverged := passes[-1].filter(~has_converged)).isEmpty():
        if len(passes) == MAX_PASSES:
            raise ArithmeticError("the geometric medians did not converge")
        estimates = unconverged.select("key", "next_x", "next_y")
        passes.append(materialize(_refine_estimates(points, estimates, tolerance)))
    return union_all(passes).filter(has_converged).drop("floor", "next_x", "next_y")


def _refine_estimates(
    points: DataFrame, estimates: DataFrame, tolerance: float
) -> DataFrame:
    """Evaluate and refine each estimate on a polar grid, and compute a lower bound (`floor`).

    Replacing a cell's points with their centroid cannot increase the mean distance, so the grid's
    lower bound also holds for the original points. The sectors are narrow enough for the bound to
    be tight at the optimum.
    """
    dx = F.col("x") - F.col("guess_x")
    dy = F.col("y") - F.col("guess_y")
    distance = F.sqrt(dx * dx + dy * dy)
    ring = F.floor(F.log2(distance) * RINGS_PER_DOUBLING)
    sector = F.floor(F.atan2(dy, dx) / math.sqrt(4 * tolerance))
    # Grouping by the bare key would reuse the join's partitioning and prevent skew splitting.
    cells = (
        points.join(estimates.toDF("key", "guess_x", "guess_y"), "key")
        .groupBy(F.struct("key", "guess_x", "guess_y").alias("guess"), ring, sector)
        .agg(F.count("*"), _clamped_mean("x"), _clamped_mean("y"), F.sum(distance))
        .toDF("guess", "ring", "sector", "weight", "x", "y", "distance")
        .select("guess.*", "weight", "x", "y", "distance")
    )

    def solve(group: pa.Table) -> pa.Table:
        key, estimate_x, estimate_y = (
            column[0].as_py() for column in group.columns[:3]
        )
        weights, x, y, distances = map(np.asarray, group.columns[3:])
        position, _, lower_bound = weiszfeld.solve(x + 1j * y, weights, tolerance / 10)
        row = {
            "key": key,
            "point_count": weights.sum(),
            "x": estimate_x,
            "y": estimate_y,
            "mean_distance": distances.sum() / weights.sum(),
            "floor": lower_bound,
            "next_x": position.real,
            "next_y": position.imag,
        }
        return pa.Table.from_pylist([row])

    result_schema = (
        "key string, point_count long, x double, y double, mean_distance double"
    )
    refinement_schema = "floor double, next_x double, next_y double"
    return cells.groupBy("key").applyInArrow(
        solve, f"{result_schema}, {refinement_schema}"
    )


def _clamped_mean(col_name: str) -> Column:
    # Clamp to [min, max] because rounding can make the mean of equal values differ from them.
    return F.least(F.greatest(F.avg(col_name), F.min(col_name)), F.max(col_name)).alias(
        col_name
    )
