"""Tests that incremental loads match a full rebuild despite batching, reruns or interruptions."""

import shutil
from pathlib import Path

import pytest

from cartlake.jobs import deliveries, queries
from cartlake.plans import queries as plans
from cartlake.plans.catalog import GOLD_TABLES, SILVER_TABLES, open_catalog
from cartlake.sources.lake import Lake
from cartlake.sources.table import StoredTable
from cartlake.sql_specs import sql_for
from tests import awkward
from tests.brute_force import column_totals
from tests.support import (
    assert_same_rows,
    data_files,
    expected_rows,
    make_df,
    run_sql,
    write_file,
    write_snapshot,
)

# The edge-case records plus extra synthetic ones, and the rows that the valid records parse to.
RECORDS = [
    *awkward.CSV_RECORDS,
    (5, "reviews.csv", "reviews", "r9,o10,4,,,,"),
    (6, "reviews.csv", "payments", 'o1,1,"credit_card",,10.50'),
    (7, "points.csv", "geolocation", "01001,-20.5,,a,AA"),
]
EXPECTED_LOADED_ROWS = {
    "payments": [("o1", 1, "credit_card", None, 10.5)] * 2,
    "reviews": [("r9", "o10", 4)],
    "geolocation": [("01001", -20.5, None, "a", "AA")],
}
LAYERS = {"silver": SILVER_TABLES, "gold": GOLD_TABLES}


@pytest.fixture(scope="module")
def before_deliveries(spark, tmp_path_factory):
    """Build a lake from a snapshot with empty feeds, then populate both feeds."""
    base_dir = tmp_path_factory.mktemp("deliveries")
    empty_feeds = {"order_updates": [], "csv_records": []}
    data_dir = write_snapshot(base_dir / "data", **awkward.TABLES | empty_feeds)
    queries.lake_incremental_run(spark, data_dir, str(base_dir / "lake"))
    for name, rows in {
        "order_updates": awkward.ORDER_UPDATES,
        "csv_records": RECORDS,
    }.items():
        write_file(Path(data_dir, f"raw_{name}.parquet"), name, rows)
    return data_dir, base_dir / "lake"


@pytest.fixture
def folders(before_deliveries, tmp_path):
    data_dir, lake_dir = before_deliveries
    return data_dir, str(shutil.copytree(lake_dir, tmp_path / "lake"))


@pytest.fixture(scope="module")
def rebuilt(tmp_path_factory, awkward_dir):
    """Compute each table's columns and rows with SQL over sources that include all deliveries."""
    orders = expected_rows(sql_for(queries.orders_upsert), awkward_dir)
    sources = {
        name: awkward.TABLES[name] + rows for name, rows in EXPECTED_LOADED_ROWS.items()
    }
    tables = awkward.TABLES | sources | {"orders": orders}
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("rebuilt"), **tables)
    return {
        (layer, name): run_sql(sql_for(getattr(plans, f"{layer}_{name}")), snapshot_dir)
        for layer, names in LAYERS.items()
        for name in names
    }


def assert_equals_rebuild(lake, expected_tables):
    for (layer, name), (_, rows) in expected_tables.items():
        assert_same_rows(getattr(lake, layer).read(name), rows)
    assert_same_rows(
        lake.quarantine.read("records").select("record_id"), zip([2, 3, 4])
    )


def test_incremental_run_matches_full_rebuild_and_rerun_is_noop(
    spark, folders, rebuilt
):
    totals = [
        (*table, *total)
        for table in rebuilt
        for total in column_totals(*rebuilt[table])
    ]
    assert_same_rows(queries.lake_incremental_run(spark, *folders), totals)
    assert_equals_rebuild(Lake(spark, folders[1]), rebuilt)
    assert all(map(open_catalog(spark, folders[1]).has_stored, GOLD_TABLES))

    files_before = data_files(folders[1])
    queries.lake_incremental_run(spark, *folders)
    assert data_files(folders[1]) == files_before


@pytest.mark.parametrize("table", ["1_bronze/geolocation", "2_silver/payments"])
def test_interrupted_delivery_completes_on_retry(
    spark, folders, rebuilt, monkeypatch, table
):
    def append_then_fail(self, df, append=StoredTable.append):
        append(self, df)
        if self.path.endswith(table):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_then_fail)
        queries.lake_incremental_run(spark, *folders, delivery_count=1)
    queries.lake_incremental_run(spark, *folders, delivery_count=1)
    assert_equals_rebuild(Lake(spark, folders[1]), rebuilt)


def test_delivery_rewrites_only_affected_tables_and_partitions(spark, folders):
    files_before = data_files(folders[1])
    payment_and_geo_df = make_df(spark, "csv_records", RECORDS[-2:])
    empty_updates_df = make_df(spark, "order_updates", [])
    deliveries.apply_delivery(
        Lake(spark, folders[1]), empty_updates_df, payment_and_geo_df
    )
    assert {str(file.parent) for file in files_before - data_files(folders[1])} == {
        "state/zip_sums",
        "2_silver/customers",
        "2_silver/sellers",
        "3_gold/sales/month_year=2024-03",
    }
