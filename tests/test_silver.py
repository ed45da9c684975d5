"""Tests for approval timestamp imputation, using hand-calculated expected values."""

import pytest

from cartlake.plans import silver
from tests.awkward import at, order
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(("waits", "mean"), [((2, 3), 2), ((3, 4), 4), ((1, 1, 2), 1)])
def test_mean_delay_rounds_half_to_even(spark, waits, mean):
    approved = [
        order("o", "c", "shipped", "2024-01-01", f"2024-01-01 00:00:0{n}")
        for n in waits
    ]
    orders = make_df(
        spark, "orders", [*approved, order("gap", "c", "delivered", "2024-05-01")]
    )
    expected = (
        "gap",
        "delivered",
        "missing",
        None,
        at(f"2024-05-01 00:00:0{mean}"),
        mean,
    )
    assert_same_rows(silver.approval_repairs(orders), [expected])


def test_mean_delay_includes_approvals_that_need_repair(spark):
    orders = [
        order("slow", "c", "delivered", "2024-01-01", "2024-01-08"),
        order("early", "c", "canceled", "2024-01-02", "2024-01-01"),
        order("at once", "c", "delivered", "2024-01-03", "2024-01-03"),
        order("waiting", "c", "Delivered", "2024-01-04"),
    ]
    expected = [
        orders[0],
        order("early", "c", "canceled", "2024-01-02", "2024-01-04"),
        *orders[2:],
    ]
    assert_same_rows(silver.orders(make_df(spark, "orders", orders)), expected)


def test_orders_are_unchanged_when_no_approvals_exist(spark):
    orders = [order("gap", "c", "delivered", "2024-05-01")]
    assert_same_rows(silver.orders(make_df(spark, "orders", orders)), orders)
    assert silver.approval_repairs(make_df(spark, "orders", orders)).isEmpty()
