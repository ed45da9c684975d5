"""Tests that the in-task geometric median solver converges and returns a valid lower bound."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.operators import weiszfeld
from tests.brute_force import min_mean_distance

TOLERANCE = 1e-4
FLOAT_EPSILON = 1e-13

clusters = st.tuples(
    st.integers(-90, 90),
    st.integers(-180, 180),
    st.sampled_from([1, 2, 3, 10, 100]),
    st.sampled_from([0.0, 1e-14, 1e-12, 1e-9, 1e-6, 0.01, 1.0]),
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(clusters, min_size=1, max_size=4))
def test_converges_for_any_cluster_size_and_spread(specs):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal((x, y), stddev, (size, 2)) for x, y, size, stddev in specs]
    )
    _, distance, lower_bound = weiszfeld.solve(
        points @ [1, 1j], np.ones(len(points)), TOLERANCE
    )

    optimal_distance = min_mean_distance(points)
    assert lower_bound <= optimal_distance + FLOAT_EPSILON
    assert distance <= optimal_distance * (1 + 2 * TOLERANCE) + FLOAT_EPSILON
