"""Tests for the output tables and rerun behavior of the raw-to-gold pipeline."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cartlake.jobs import inventory, layer_reports, medallion
from cartlake.jobs.queries import silver_build
from cartlake.kpi import queries as kpi
from cartlake.plans import queries as plans
from cartlake.plans.catalog import GOLD_TABLES, ORDER_TABLES, SILVER_TABLES
from cartlake.quality import queries as quality
from cartlake.session import temporary_settings
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SOURCE_SCHEMAS
from cartlake.sql_specs import sql_for
from tests import awkward
from tests.brute_force import cents_total
from tests.support import (
    assert_same_rows,
    expected_rows,
    final_plan,
    make_df,
    padded,
    result_types,
    run_sql,
    write_csv,
)


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    lake_root = tmp_path_factory.mktemp("lake")
    for name in SOURCE_SCHEMAS:
        write_csv(lake_root / "0_raw" / f"{name}.csv", name, awkward.TABLES[name])
    medallion.raw_to_gold(spark, str(lake_root))
    return lake_root


@pytest.fixture
def lake_dir(first_build, tmp_path):
    """Per-test copy of the lake built from the edge-case dataset, safe to modify."""
    return str(shutil.copytree(first_build, tmp_path / "the team's lake"))


def assert_complete(lake, snapshot_dir):
    for name in SOURCE_SCHEMAS:
        assert lake.bronze.read(name).schema == SOURCE_SCHEMAS[name]
        assert_same_rows(lake.bronze.read(name), padded(name, awkward.TABLES[name]))
    for layer, names in {"silver": SILVER_TABLES, "gold": GOLD_TABLES}.items():
        for name in names:
            stored_df = getattr(lake, layer).read(name)
            columns, rows = run_sql(
                sql_for(getattr(plans, f"{layer}_{name}")), snapshot_dir
            )
            assert stored_df.columns == columns
            assert_same_rows(stored_df, rows)


def test_first_run_writes_all_layers(spark, lake_dir, awkward_dir):
    assert_complete(Lake(spark, lake_dir), awkward_dir)


def test_rerun_is_noop(spark, lake_dir):
    assert medallion.raw_to_gold(spark, lake_dir) == {
        "bronze": [],
        "silver": [],
        "gold": [],
    }


def test_rebuild_overwrites_all_tables_with_same_rows(spark, lake_dir, awkward_dir):
    written = medallion.raw_to_gold(spark, lake_dir, rebuild=True)
    assert [len(names) for names in written.values()] == [9, 7, 4]
    assert_complete(Lake(spark, lake_dir), awkward_dir)


def test_changed_export_rebuilds_only_downstream_tables(spark, lake_dir):
    write_csv(
        Path(lake_dir, "0_raw/payments.csv"), "payments", [("o1", 1, "boleto", 1, 7.0)]
    )
    written = medallion.raw_to_gold(spark, lake_dir)

    assert written == {
        "bronze": ["payments"],
        "silver": ["payments"],
        "gold": ["sales"],
    }
    sales = Lake(spark, lake_dir).gold.read("sales")
    assert_same_rows(sales, [("o1", "c1", 7, "boleto", "2024-03")])


def test_reordered_and_extra_columns_produce_same_tables(spark, lake_dir, awkward_dir):
    export_path = Path(lake_dir, "0_raw/payments.csv")
    lines = [
        ["extra", *line.split(",")[::-1]]
        for line in export_path.read_text().splitlines()
    ]
    export_path.write_text("\r\n".join(map(",".join, lines)))
    assert medallion.raw_to_gold(spark, lake_dir)["silver"] == ["payments"]
    assert_complete(Lake(spark, lake_dir), awkward_dir)


def test_rerun_recovers_from_silver_failure(spark, lake_dir, awkward_dir):
    export_path = Path(lake_dir, "0_raw/payments.csv")
    write_csv(
        export_path, "payments", [*awkward.PAYMENTS, ("o1", 40_000, "boleto", 1, 7.0)]
    )
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="does not fit smallint"
    ):
        medallion.raw_to_gold(spark, lake_dir)

    write_csv(export_path, "payments", awkward.PAYMENTS)
    medallion.raw_to_gold(spark, lake_dir)
    assert_complete(Lake(spark, lake_dir), awkward_dir)


def test_readable_table_without_valid_receipt_is_rebuilt(spark, lake_dir):
    Path(lake_dir, "2_silver/reviews/_receipt.json").write_text("")
    written = medallion.raw_to_gold(spark, lake_dir)
    assert written == {
        "bronze": [],
        "silver": ["reviews"],
        "gold": ["deliveries_reviews"],
    }


def test_kpis_use_rebuilt_silver_when_gold_is_stale(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    write_csv(
        Path(lake_dir, "0_raw/payments.csv"), "payments", [("o1", 1, "boleto", 1, 7.0)]
    )
    medallion.load_bronze(lake.raw, lake.bronze)
    medallion.build_silver(lake.bronze, lake.silver)
    assert_same_rows(kpi.average_cart(spark, lake_dir), [(1, 7, 7.0)])


def test_lake_totals_and_build_summary(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    table_filter = "table_name IN ('payments', 'sales', 'translation')"
    expected_totals = [
        ("bronze", "payments", 15, 3, Decimal("108.91")),
        ("bronze", "translation", 3, 0, None),
        ("silver", "payments", 15, 4, Decimal("108.91")),
        ("gold", "sales", 12, 3, Decimal("87.91")),
    ]
    assert_same_rows(inventory.lake_totals(lake).filter(table_filter), expected_totals)

    summary = inventory.build_summary(
        lake, {"bronze": [], "silver": [], "gold": ["sales"]}
    )
    expected_summary = [
        ("bronze", "payments", 15, 14, True),
        ("bronze", "translation", 3, 3, True),
        ("silver", "payments", 15, 13, True),
        ("gold", "sales", 12, 10, False),
    ]
    assert_same_rows(summary.filter(table_filter), expected_summary)


def test_control_totals_for_each_column_type(spark):
    schema = (
        "t string, n smallint, m decimal(10,2), b boolean, at timestamp_ntz, x double"
    )
    rows = [
        (
            "a😀 ",
            32767,
            Decimal("0.01"),
            True,
            awkward.at("1970-01-02 00:00:01.9"),
            1.0,
        ),
        (
            None,
            32767,
            Decimal("-1.00"),
            False,
            awkward.at("1970-01-01 00:00:00.9"),
            2.0,
        ),
        (),
    ]
    tables = {"kinds": make_df(spark, schema, rows)}
    assert_same_rows(
        inventory.column_totals({"gold": tables}).drop(
            "layer", "table_name", "row_count"
        ),
        [
            ("t", 2, 3, None),
            ("n", 1, 65534, None),
            ("m", 1, Decimal("-0.99"), None),
            ("b", 1, 1, None),
            ("at", 1, 86_401, None),
            ("x", 1, None, 1.5),
        ],
    )
    totals = (
        inventory.text_totals(tables)
        .filter("column_name IN ('t', 'at')")
        .drop("table_name")
    )
    assert_same_rows(
        totals, [("t", 1, "string", 3, 2, 3), ("at", 5, "timestamp", 3, 1, None)]
    )


def test_bucketed_silver_has_same_rows_and_joins_without_shuffle(
    spark, lake_dir, awkward_dir
):
    written = medallion.raw_to_gold(spark, lake_dir, buckets=3)
    assert written["silver"] == list(ORDER_TABLES)
    assert_complete(Lake(spark, lake_dir), awkward_dir)
    assert not spark.catalog.listTables()

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        revenue = kpi.item_revenue_monthly(spark, lake_dir)
        assert "hashpartitioning(order_id" not in final_plan(revenue)
        assert_same_rows(
            revenue, expected_rows(sql_for(kpi.item_revenue_monthly), awkward_dir)
        )


def test_layer_reports_are_written_to_lake(spark, lake_dir, awkward_dir):
    lake = Lake(spark, lake_dir)
    layer_reports.report_on_bronze(lake.bronze, lake.reports)
    layer_reports.report_on_cleaning(lake.bronze, lake.reports)

    checks = quality.null_counts, quality.duplicate_rows, quality.repeated_zips
    for query in (quality.table_overview, *checks):
        expected = expected_rows(sql_for(query), awkward_dir)
        assert_same_rows(lake.reports.read(query.__name__), expected)
    zip_keys = lake.reports.read("join_keys").filter("key_name = 'zip_code_prefix'")
    assert_same_rows(
        zip_keys.select("table_name"), zip(["customers", "sellers", "geolocation"])
    )


def test_silver_build_returns_control_totals_for_all_columns(spark, medium_dir):
    expected = []
    for name in SILVER_TABLES:
        columns, rows = run_sql(sql_for(getattr(plans, f"silver_{name}")), medium_dir)
        types = dict(result_types(f"plans.silver_{name}"))
        for column, values in zip(columns, zip(*rows)):
            data_type = types[column].removesuffix("_ntz")
            total = cents_total(
                value for value in values if isinstance(value, int | Decimal)
            )
            expected.append(
                (name, column, data_type, len(rows), values.count(None), total)
            )
    assert_same_rows(silver_build(spark, medium_dir), expected)
