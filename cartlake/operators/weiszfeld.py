"""Weighted geometric median solver for bounded point sets that fit in a single task."""

from functools import partial

import numpy as np

MAX_STEPS = 10_000


def solve(
    points: np.ndarray, weights: np.ndarray, tolerance: float
) -> tuple[complex, float, float]:
    """Return the estimated median, its weighted mean distance, and a lower bound on the optimum.

    Points are complex numbers. The relative gap between the mean distance and the lower bound is
    at most about `tolerance`.
    """
    if np.all(points == points[0]):
        return points[0], 0.0, 0.0
    shares = weights / weights.sum()
    centroid = np.sum(shares * points)
    # Snap to a fine grid to merge points too close to step between at floating-point precision.
    grid_size = _mean_distance(points, shares, centroid) * tolerance / 100
    grid_points, inverse = np.unique(
        np.round((points - centroid) / grid_size), return_inverse=True
    )

    grid_median, lower_bound = _iterate_to_convergence(
        grid_points, np.bincount(inverse, shares), tolerance
    )
    position = centroid + grid_median * grid_size
    return (
        position,
        _mean_distance(points, shares, position),
        (lower_bound - 1) * grid_size,
    )


def _mean_distance(points: np.ndarray, shares: np.ndarray, position: complex) -> float:
    return float(np.sum(shares * np.abs(points - position)))


def _iterate_to_convergence(
    points: np.ndarray, shares: np.ndarray, tolerance: float
) -> tuple[complex, float]:
    cost = partial(_mean_distance, points, shares)
    position = 0j
    for _ in range(MAX_STEPS):
        candidate, lower_bound = _weiszfeld_step(points, shares, position)
        if cost(candidate) <= lower_bound * (1 + tolerance):
            return candidate, lower_bound
        # Steps are tiny between two equally weighted clusters, so double them to converge faster.
        while cost(2 * candidate - position) < cost(candidate):
            candidate = 2 * candidate - position
        position = candidate
    raise ArithmeticError("the geometric median did not converge")


def _weiszfeld_step(
    points: np.ndarray, shares: np.ndarray, position: complex
) -> tuple[complex, float]:
    """Return the next Weiszfeld iterate and the dual lower bound at `position`.

    The nearest point's term is handled exactly, so the iterate can move onto or off a data point.
    """
    offsets = points - position
    distances = np.abs(offsets)
    nearest = distances.argmin()
    distances[nearest] = np.inf
    inv_dist_weights = shares / distances

    displacement = (
        np.sum(inv_dist_weights * points) / inv_dist_weights.sum() - points[nearest]
    )
    threshold = shares[nearest] / inv_dist_weights.sum()
    candidate = points[nearest] + displacement * (
        1 - threshold / max(abs(displacement), threshold)
    )

    directions = offsets / distances
    resultant = np.sum(shares * directions)
    directions[nearest] = -resultant / max(abs(resultant), shares[nearest])
    residual = np.sum(shares * directions)
    dual_vectors = (directions - residual) / (1 + abs(residual))
    return candidate, float(np.sum(shares * (dual_vectors.conj() * offsets).real))
