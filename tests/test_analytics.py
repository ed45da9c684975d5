"""Tests for analytics, KPI and quality queries against hand-computed results on synthetic data."""

from datetime import date
from decimal import Decimal

import pytest

from cartlake.analytics import queries as analytics
from cartlake.kpi import queries as kpi
from cartlake.quality import queries as quality
from tests.awkward import at, order
from tests.support import assert_same_rows, write_snapshot


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write a snapshot with a one-time buyer and a buyer who reorders after a late delivery."""
    return write_snapshot(
        tmp_path_factory.mktemp("tiny"),
        orders=[
            order(
                "late",
                "c1",
                "delivered",
                "2023-12-30",
                None,
                "2024-01-01",
                "2024-01-02",
                "2023-12-31",
            ),
            order(
                "quick",
                "c2",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-02",
                "2024-01-09",
            ),
            order("again", "c3", "shipped", "2024-01-03"),
            order("void", "nobody", "canceled", "2024-04-01 00:00:01"),
        ],
        customers=[
            ("c1", "regular", None, None, "AA"),
            ("c2", "once", None, None, "BB"),
            ("c3", "regular", None, None, "AA"),
        ],
        payments=[
            ("late", 1, "credit_card", 1, 30.0),
            ("late", 2, "voucher", 1, 10.0),
            ("quick", 1, "credit_card", 1, 1.0),
            ("again", 1, "credit_card", 1, 20.0),
            ("void", 1, "boleto", 1, 500.0),
            ("void", 1, "boleto", 1, 50.0),
        ],
        order_items=[
            ("late", 1, "mug", "s1", at("2023-12-31"), 10.0),
            ("late", 1, "mug", "s1", at("2023-12-31"), 10.0),
            ("late", 2, "dice", "s1", None, 9.0, 1.0),
            *[
                ("quick", n, product, "s1", None, 5.0)
                for n, product in enumerate("abc")
            ],
            ("again", 1, "mug", "s1", None, 20.0),
            ("void", 1, "mug", "s1", None, 7.0),
        ],
        products=[("mug",)],
        sellers=[("s1",)],
        reviews=[("r1", "late", 1), ("r2", "again", 3)],
    )


def day(offset):
    """Return the date `offset` days after 2023-12-31, so 1 is 2024-01-01."""
    return date.fromordinal(date(2023, 12, 31).toordinal() + offset)


EXPECTED_ROWS = {
    # Both deliveries fall one second outside the canceled order's lookback window.
    analytics.seller_track_record: [
        ("late", "s1", 0, 0, None),
        ("quick", "s1", 0, 0, None),
        ("again", "s1", 2, 1, 50.0),
        ("void", "s1", 0, 0, None),
    ],
    analytics.open_orders_daily: [
        (day(-1), "AA", 1, 0),
        (day(0), "AA", 1, 0),
        (day(1), "AA", 1, 1),
        (day(1), "BB", 1, 0),
        (day(3), "AA", 1, 0),
    ],
    analytics.buyer_cohorts: [
        ("2023-12", 0, 1, 40, 100.0),
        ("2023-12", 1, 1, 20, 100.0),
        ("2024-01", 0, 1, 1, 100.0),
    ],
    analytics.buyer_value_scores: [
        ("regular", 0, 2, 60, 3, 2, 3),
        ("once", 2, 1, 1, 1, 1, 1),
    ],
    analytics.payment_allocation: [
        ("late", "mug", "s1", "2023-12", 20, Decimal("26.67")),
        ("late", "dice", "s1", "2023-12", 10, Decimal("13.33")),
        ("quick", "a", "s1", "2024-01", 5, Decimal("0.34")),
        ("quick", "b", "s1", "2024-01", 5, Decimal("0.33")),
        ("quick", "c", "s1", "2024-01", 5, Decimal("0.33")),
        ("again", "mug", "s1", "2024-01", 20, 20),
    ],
    analytics.late_delivery_causes: [("2023-12", "late_handover", 1, 2.0, 100.0)],
    kpi.distinct_item_prices: [
        ("late", "2023-12", Decimal(10)),
        ("late", "2023-12", Decimal(9)),
        ("quick", "2024-01", Decimal(5)),
    ],
    quality.repeated_keys: [
        ("orders", "order_id", 4, 0, 0, 1),
        ("customers", "customer_id", 3, 0, 0, 1),
        ("order_items", "order_id, order_item_id", 7, 1, 0, 2),
        ("payments", "order_id, payment_sequential", 5, 1, 1, 2),
        ("products", "product_id", 1, 0, 0, 1),
        ("sellers", "seller_id", 1, 0, 0, 1),
        ("reviews", "review_id", 2, 0, 0, 1),
    ],
    quality.gold_coverage: [
        ("sales", "kept", 4, 61),
        ("sales", "canceled", 2, 550),
        ("deliveries_reviews", "kept", 1, None),
        ("deliveries_reviews", "not_delivered", 1, None),
        ("products_sellers", "kept", 4, 47),
        ("products_sellers", "unknown_product", 4, 24),
        ("geo_customers", "kept", 3, None),
        ("geo_customers", "unknown_customer", 1, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_matches_hand_computed_results(spark, tiny_dir, query):
    assert_same_rows(query(spark, tiny_dir), EXPECTED_ROWS[query])


def test_order_with_two_payment_types_counts_once_in_subtotals(spark, tiny_dir):
    expected = [
        (1, 2023, "AA", None, 2, 1, 40),
        (1, 2024, "AA", None, 1, 1, 20),
        (1, 2024, "BB", None, 1, 1, 1),
        (6, None, None, "credit_card", 3, 3, 51),
        (6, None, None, "voucher", 1, 1, 10),
        (7, None, None, None, 4, 3, 61),
    ]
    assert_same_rows(
        analytics.revenue_cube(spark, tiny_dir).filter("level IN (1, 6, 7)"), expected
    )
