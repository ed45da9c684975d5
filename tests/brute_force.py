"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np


def cents(amount: float | Decimal) -> Decimal:
    """Round the amount's decimal string representation half up to two decimal places."""
    return Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def cents_total(amounts: Iterable[float | Decimal | None]) -> Decimal | None:
    """Round each finite amount to cents and return the sum, or None if there are none."""
    rounded = [
        cents(amount)
        for amount in amounts
        if amount is not None and math.isfinite(amount)
    ]
    return sum(rounded) if rounded else None


def column_totals(columns: Sequence[str], rows: Sequence[Sequence]) -> Iterator[tuple]:
    """Yield each column's name, row count, null count and sum (or mean, for doubles)."""

    def to_numeric(value: object) -> object:
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(seconds=1)
        return len(value) if isinstance(value, str) else value

    for index, column in enumerate(columns):
        values = [to_numeric(row[index]) for row in rows if row[index] is not None]
        total = sum(values) if values else None
        stats = (
            (None, total / len(values)) if isinstance(total, float) else (total, None)
        )
        yield column, len(rows), len(rows) - len(values), *stats


def mean_distance(points: np.ndarray, position: Sequence[float]) -> float:
    """Return the mean Euclidean distance from `position` to the (x, y) points."""
    return float(np.linalg.norm(points - position, axis=1).mean())


def min_mean_distance(points: np.ndarray) -> float:
    """Return the mean distance to the geometric median, found by coarse-to-fine grid search."""
    steps = np.linspace(-1, 1, 9)
    grid = np.array([(x, y) for x in steps for y in steps])
    best = np.median(points, axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(30):
        candidates = best + radius * grid
        costs = np.linalg.norm(points - candidates[:, None], axis=2).mean(axis=1)
        best = candidates[costs.argmin()]
        radius = radius / 2
    return mean_distance(points, best)


def area_under_roc(labels_and_scores: Iterable[tuple[bool, float]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    labels, scores = map(np.array, zip(*labels_and_scores))
    signs = np.sign(scores[labels][:, None] - scores[~labels])
    return float(signs.mean() + 1) / 2
