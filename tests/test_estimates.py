"""Tests for approximate and iterative queries against exact results."""

from collections import defaultdict

import numpy as np
import pytest

from cartlake.analytics import queries as analytics
from cartlake.geo import queries as geo
from cartlake.plans.queries import silver_customers
from cartlake.quality.queries import approx_column_profile
from cartlake.sources.schemas import SOURCE_SCHEMAS
from cartlake.sql_specs import sql_for
from tests.brute_force import min_mean_distance, mean_distance
from tests.support import assert_same_rows, expected_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_first_column(rows):
    """Group rows by the first column, returning an array of the remaining columns per key."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return {key: np.array(values) for key, values in groups.items()}


def assert_estimates_close(actual, expected):
    """Assert the last column is within 5% or an absolute error of 2, and the rest match exactly."""
    estimates = {tuple(row[:-1]): row[-1] for row in actual.collect()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=0.05, abs=2
    )


def test_approx_distinct_counts_per_column(spark, data_dir):
    sql = " UNION ALL ".join(
        f"SELECT '{table}', '{name}', count({name}), count(DISTINCT {name}) FROM raw_{table}"
        for table, schema in SOURCE_SCHEMAS.items()
        for name in schema.names
    )
    assert_estimates_close(
        approx_column_profile(spark, data_dir), expected_rows(sql, data_dir)
    )


def test_approx_distinct_buyers_at_every_grouping_level(spark, data_dir):
    sql = """
        SELECT ['state_month', 'state', 'month', 'all'][grouping(customer_state, month) + 1],
               customer_state, month, count(*), count(DISTINCT customer_unique_id)
        FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM raw_orders)
        JOIN raw_customers USING (customer_id)
        WHERE order_status <> 'canceled'
        GROUP BY CUBE (customer_state, month)
        HAVING count(*) > 0"""
    actual = analytics.approx_distinct_buyers(spark, data_dir)
    assert_estimates_close(actual, expected_rows(sql, data_dir))


def test_delivery_percentiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT customer_state,
               date_diff('us', order_purchase_timestamp, order_delivered_customer_date)
                   / 1e6 / 86400 AS days
        FROM raw_orders JOIN raw_customers USING (customer_id)
        WHERE order_status = 'delivered' AND days IS NOT NULL"""
    durations = group_by_first_column(expected_rows(sql, data_dir))
    actual = analytics.approx_delivery_percentiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in actual], [(k, len(v)) for k, v in durations.items()]
    )
    for state, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert np.mean(durations[state] <= estimate) >= quantile - 0.005
            assert np.mean(durations[state] < estimate) <= quantile + 0.005


def test_zip_median_points_are_nearly_optimal(spark, data_dir):
    sql = """
        SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
        FROM raw_geolocation WHERE geolocation_lat + geolocation_lng IS NOT NULL"""
    points = group_by_first_column(expected_rows(sql, data_dir))
    actual = geo.zip_median_point(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in actual], [(k, len(v)) for k, v in points.items()]
    )
    for prefix, _, lat, lng, distance in actual:
        assert distance == pytest.approx(mean_distance(points[prefix], (lat, lng)))
        assert distance <= min_mean_distance(points[prefix]) * 1.001


def test_regions_match_kmeans_on_individual_customers(spark, data_dir):
    sql = f"""
        SELECT customer_state, geolocation_lat, geolocation_lng FROM ({sql_for(silver_customers)})
        WHERE geolocation_lat + geolocation_lng IS NOT NULL"""
    customers = expected_rows(sql, data_dir)
    states = group_by_first_column(row for row in customers if row[0] is not None)
    top_states = sorted(states, key=lambda state: (-len(states[state]), state))[:8]
    centroids = np.array([states[state].mean(axis=0) for state in top_states])
    points = np.array([row[1:] for row in customers])
    for _ in range(20 if top_states else 0):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)

    expected = [
        (n + 1, *centroid, np.sum(labels == n))
        for n, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(geo.customer_regions(spark, data_dir), expected)
