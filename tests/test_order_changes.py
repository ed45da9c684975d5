"""Tests that order upserts are idempotent and independent of how updates are batched."""

import pytest

from cartlake.jobs import order_changes, queries
from cartlake.plans.catalog import open_catalog
from cartlake.plans.gold import MONTH
from cartlake.sources.lake import Lake
from cartlake.sources.table import StoredTable
from cartlake.sql_specs import sql_for
from tests import awkward
from tests.support import (
    assert_same_rows,
    data_files,
    expected_rows,
    make_df,
    write_file,
    write_snapshot,
)


def test_merge_handles_out_of_order_and_replayed_batches(spark, tmp_path, awkward_dir):
    table = StoredTable(spark, str(tmp_path / "orders"))
    order_changes.store_orders(table, make_df(spark, "orders", awkward.ORDERS))
    newer = awkward.ORDER_UPDATES[::2]
    older = awkward.ORDER_UPDATES[1::2]
    for batch in (newer, older, newer):
        order_changes.merge_updates(table, make_df(spark, "order_updates", batch))

    assert_same_rows(
        table.read().select(*order_changes.ORDER_COLUMNS, "updated_at"),
        expected_rows(sql_for(queries.orders_upsert), awkward_dir),
    )


def test_rerun_merges_only_export_dates_with_new_rows(spark, tmp_path, awkward_dir):
    table = StoredTable(spark, str(tmp_path / "orders"))
    order_changes.store_orders(table, make_df(spark, "orders", awkward.ORDERS))
    updates = make_df(spark, "order_updates", awkward.ORDER_UPDATES)
    feeds = [updates.filter("update_id <> 4")] * 2 + [updates] * 2
    assert [order_changes.merge_feed(table, feed, batch_days=4) for feed in feeds] == [
        3,
        0,
        1,
        0,
    ]
    assert_same_rows(
        table.read().select(*order_changes.ORDER_COLUMNS, "updated_at"),
        expected_rows(sql_for(queries.orders_upsert), awkward_dir),
    )


@pytest.mark.parametrize("query", [queries.orders_upsert, queries.gold_sales_refresh])
def test_existing_store_picks_up_changed_exports(spark, tmp_path, query):
    data_dir = write_snapshot(tmp_path / "data", **awkward.TABLES)
    store_dir = f"{tmp_path}/store"
    query(spark, data_dir, store_dir)

    new_rows = {
        "orders": awkward.order("o12", "c1", "shipped", "2024-12-01"),
        "payments": ("o1", 9),
    }
    for name, row in new_rows.items():
        write_file(
            tmp_path / "data" / f"raw_{name}.parquet",
            name,
            [*awkward.TABLES[name], row],
        )
    assert_same_rows(
        query(spark, data_dir, store_dir), expected_rows(sql_for(query), data_dir)
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    sales = Lake(spark, str(tmp_path)).gold.table("sales")
    catalog = open_catalog(spark, awkward_dir)
    sales.write(catalog.gold("sales"), MONTH, catalog.gold_origin("sales"))
    before = data_files(sales.path)

    expected = expected_rows(sql_for(queries.gold_sales_refresh), awkward_dir)
    for _ in range(2):
        assert_same_rows(
            queries.gold_sales_refresh(spark, awkward_dir, str(tmp_path)), expected
        )
    # The only order in December 2023 is canceled, which leaves that partition empty.
    assert {file.parent.name for file in before - data_files(sales.path)} == {
        f"{MONTH}=2023-12"
    }
