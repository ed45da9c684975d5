"""Tests for KPI values against a hand-calculated dataset and for report sort order."""

from decimal import Decimal

import pytest

from cartlake.kpi import queries as kpi
from tests.awkward import order
from tests.support import assert_same_rows, write_snapshot


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Snapshot of four orders: late (two payments, three items), on time, shipped and canceled."""
    return write_snapshot(
        tmp_path_factory.mktemp("tiny"),
        orders=[
            order(
                "late",
                "c",
                "delivered",
                "2023-12-30",
                None,
                None,
                "2024-01-09",
                "2024-01-05",
            ),
            order(
                "quick",
                "c",
                "delivered",
                "2024-01-01",
                None,
                None,
                "2024-01-03",
                "2024-01-05",
            ),
            order("on its way", "c", "shipped", "2024-01-02"),
            order("void", "c", "canceled", "2024-01-03"),
        ],
        payments=[
            ("late", 1, "credit_card", 1, 30.0),
            ("late", 2, "not_defined", 1, 10.0),
            ("quick", 1, "credit_card", 1, 30.0),
            ("on its way", 1, "credit_card", 1, 20.0),
            ("void", 1, "boleto", 1, 500.0),
        ],
        order_items=[
            ("late", 1, "mug", "s1", None, 10.0),
            ("late", 2, "mug", "s1", None, 10.0),
            ("late", 3, "dice", "s2", None, 20.0),
            ("quick", 1, "dice", "s2", None, 30.0),
            ("void", 1, "mug", "s1", None, 130.0),
        ],
        reviews=[("r1", "late", 1), ("r2", "quick", 5), ("r3", "quick", 3)],
        products=[("mug", "casa"), ("dice", "jogos")],
        sellers=[("s1", None, "vale", "AA"), ("s2", None, "serra", "BB")],
        translation=[("casa", "home")],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (kpi.annual_revenue, [(2023, 40, 44.44), (2024, 50, 55.56)]),
        (kpi.annual_revenue_fanout, [(2023, 120, 80.0), (2024, 30, 20.0)]),
        (kpi.average_cart, [(3, 90, 30.0)]),
        (kpi.average_cart_fanout, [(75.0,)]),
        (kpi.item_revenue_total, [(60, 30.0)]),
        (kpi.payment_mix, [("credit_card", 3, 75.0), ("voucher", 1, 25.0)]),
        (kpi.payment_mix_fanout, [("credit_card", 4, 57.14), ("voucher", 3, 42.86)]),
        (kpi.payment_type_orders, [("credit_card", 2), ("voucher", 1)]),
        (kpi.lateness_impact, [(False, 2, 4.0, 66.67), (True, 1, 1.0, 33.33)]),
        (kpi.top_categories, [("home", 150, 75.0), (None, 50, 25.0)]),
        (
            kpi.top_sellers,
            [("s1", "vale", "AA", 150, 75.0), ("s2", "serra", "BB", 50, 25.0)],
        ),
        (
            kpi.scorecard,
            [(90, 30.0, 14 / 3, 100 / 3, 3.0, "home", 75.0, "credit_card", 75.0)],
        ),
    ],
)
def test_kpis_match_hand_calculated_values(spark, tiny_dir, query, expected):
    assert_same_rows(query(spark, tiny_dir), expected, ordered=True)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (kpi.monthly_revenue, "month_year", False),
        (kpi.monthly_revenue_fanout, "month_year", False),
        (kpi.item_revenue_monthly, "month_year", False),
        (kpi.payment_type_orders, "count", True),
        (kpi.top_sellers, "ca", True),
    ],
)
def test_reports_are_sorted(spark, small_dir, query, column, descending):
    values = [row[column] for row in query(spark, small_dir).collect()]
    assert len(values) > 3
    assert values == sorted(values, reverse=descending)


def test_fanout_kpis_avoid_join_explosion_on_large_order(spark, tmp_path):
    size = 100_000
    snapshot_dir = write_snapshot(
        tmp_path,
        orders=[order("huge", "c", "delivered", "2024-01-01")],
        payments=[("huge", 1, "voucher", 1, 0.07)] * size,
        order_items=[("huge", 1, "p", "s", None, 2.0)] * size,
    )
    assert_same_rows(
        kpi.payment_mix_fanout(spark, snapshot_dir), [("voucher", size**2, 100.0)]
    )
    revenue = kpi.annual_revenue_fanout(spark, snapshot_dir)
    assert_same_rows(revenue, [(2024, Decimal("0.07") * size**2, 100.0)])
