"""DartMinHash signatures of sparse weighted sets (Christiani, 2020).

Each element's hash seeds a Poisson process of points ("darts") in the weight-time plane. A dart
hits a set if it falls below the element's weight in that set. Each dart maps to one signature
coordinate, which stores the earliest hit. Two signatures then match at a coordinate with
probability equal to the weighted Jaccard similarity of their sets.

Only darts that could be the earliest are generated: about k log k for k coordinates, plus one per
element, instead of k per element.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartlake.llm.words import GOLDEN_GAMMA, mix, positions_within_runs

_HALF_WORD_BITS = np.uint64(32)
_LOW_BITS = np.uint64(2**32 - 1)


class _Regions(NamedTuple):
    """Intervals [0, 1), [1, 2), [2, 4), ... of the weight axis, up to each element's weight."""

    owner: np.ndarray
    seed: np.ndarray
    height: np.ndarray
    covered: np.ndarray


def dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return one row of 64-bit dart fingerprints per set, with all zeros for empty sets.

    Input is sparse: set `set_ids[i]` contains the 64-bit `elements[i]` with positive `weights[i]`.
    """
    regions = _build_regions(set_ids, elements, weights)
    total_weights = np.bincount(set_ids, weights, num_sets)
    min_times = np.full(num_sets * num_hashes, np.inf)
    signatures = np.zeros(num_sets * num_hashes, np.uint64)

    # The initial hit budget fills every coordinate for 95% of sets. Double it and retry the rest.
    hit_budget = num_hashes * (np.log(num_hashes) + 3)
    pending = np.arange(len(regions.owner))
    while len(pending):
        for set_id, dart, time in _iter_dart_hits(
            regions, pending, hit_budget / total_weights[regions.owner[pending]]
        ):
            coordinate = (
                (dart >> _HALF_WORD_BITS) * np.uint64(num_hashes)
            ) >> _HALF_WORD_BITS
            slot = set_id * num_hashes + coordinate.view(np.int64)
            np.minimum.at(min_times, slot, time)
            is_earliest = time == min_times[slot]
            signatures[slot[is_earliest]] = dart[is_earliest]
        is_incomplete = np.isinf(min_times).reshape(num_sets, num_hashes).any(axis=1)
        hit_budget = 2 * hit_budget
        pending = np.flatnonzero(is_incomplete[regions.owner])
    return signatures.reshape(num_sets, num_hashes)


def _build_regions(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Regions:
    counts = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(int)
    entry = np.repeat(np.arange(len(counts)), counts)
    interval = positions_within_runs(counts)
    lower_bound = (1 << interval) >> 1
    height = np.maximum(lower_bound, 1).astype(float)
    seed = mix(mix(elements)[entry] + interval.view(np.uint64))
    return _Regions(
        set_ids[entry], seed, height, (weights[entry] - lower_bound) / height
    )


def _iter_dart_hits(
    regions: _Regions, active: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (set id, dart, time) arrays for hits in the active regions within their time limits."""
    elapsed, num_generated = np.zeros(len(active)), 0
    while len(active):
        counters = np.arange(
            num_generated + 1, num_generated + 2 + num_generated // 4, dtype=np.uint64
        )
        draws = mix(counters[:, None] * GOLDEN_GAMMA + regions.seed[active])
        interarrival_times = -np.log(
            ((draws >> np.uint64(11)).view(np.int64) + 0.5) / 2**53
        )
        times = elapsed + np.cumsum(interarrival_times, axis=0) / regions.height[active]

        within_limit = np.flatnonzero(times < time_limits)
        region = active[within_limit % len(active)]
        dart = mix(draws.ravel()[within_limit])
        is_hit = (dart & _LOW_BITS).view(np.int64) < regions.covered[region] * 2**32
        yield regions.owner[region[is_hit]], dart[is_hit], times.ravel()[
            within_limit[is_hit]
        ]

        pending = np.flatnonzero(times[-1] < time_limits)
        active = active[pending]
        time_limits = time_limits[pending]
        elapsed = times[-1][pending]
        num_generated += len(counters)
